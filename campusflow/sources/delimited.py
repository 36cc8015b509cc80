"""Delimited files and fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def schema_of(ddl: str) -> StructType:
    st = _parse_datatype_string(ddl)
    if not isinstance(st, StructType):
        raise ValueError(ddl)
    return st


def conform_to(df: DataFrame, ddl: str) -> DataFrame:
    """The declared columns of ``df``, cast to the declared types."""
    st = schema_of(ddl)
    missing = [f.name for f in st.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def read_csv_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The records of CSV files with a header line, every field as text, unchanged.

    Quoted fields may hold commas, doubled quotes and line breaks. Empty fields are NULL.
    ``file`` is the name of the record's file. A record with too few or too many fields
    has its whole text in ``broken_record``, which is NULL for the others.
    """
    schema = schema_of(", ".join(f"`{name}` string" for name in [*fields, "broken_record"]))
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("columnPruning", False).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "broken_record").csv(path)
            .withColumn("file", F.col("_metadata.file_name")))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of CSV with a header that keeps every value as it is.

    Only fields with commas, quotes or line breaks are quoted; outer spaces stay,
    and empty and missing values are empty fields.
    """
    return (df.write.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .option("lineSep", "\n").option("emptyValue", "").option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv_per_key(df: DataFrame, path: str, key: str, order: list[str]) -> None:
    """One sorted CSV file for each value of ``key``, in a folder named after it.

    Many tasks write at once; each sorts the rows of its own keys and writes one file after the other.
    """
    csv_writer(df.repartition(key).sortWithinPartitions(key, *order)).partitionBy(key).csv(path)
