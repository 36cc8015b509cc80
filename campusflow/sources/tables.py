"""Reading the stored tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy: the jobs select columns and filter afterwards, and Catalyst pushes both
into the Parquet scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over one stored table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Named access to the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
