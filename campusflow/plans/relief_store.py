"""Stored daily reliefs and the log of reliefs that were mailed.

The reliefs are a table of versions. A version lists, for every day in it, the load whose
rows count, so the next one replaces or drops days by listing them anew or not at all,
while the files of untouched days are shared. Readers see the last version that was
written completely. One job at a time may write. Layout below the folder:

    versions/   version, relief_date, load, date_modified: the days of each version
    reliefs/    the rows of all loads, partitioned by relief_date
    email_log/  relief_date, class_code, relief_code, run: each relief once

Files that no version you still need refers to can be removed by hand.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.operators.maintenance import delete_where

KEEP_DAYS = 365

_VERSIONS = "version long, load string, date_modified timestamp_ntz, relief_date date"
_RELIEFS = ("period_number int, class_code string, absent_code string, relief_code string, relief_staff_id bigint, "
            "relief_name string, relief_email string, load string, relief_date date")
_EMAILS = "class_code string, relief_code string, run string, relief_date date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, created without rows if there is none."""
    empty = spark.createDataFrame([], schema).write.mode("ignore")
    (empty if schema == _VERSIONS else empty.partitionBy("relief_date")).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _append(rows: DataFrame, path: str) -> None:
    rows.repartition("relief_date").write.mode("append").partitionBy("relief_date").parquet(path)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """The days of the last version."""
    versions = _stored(spark, f"{folder}/versions", _VERSIONS)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == last)


def store_reliefs(rows: DataFrame, folder: str, days: DataFrame, run_ts: dt.datetime, as_of: dt.date,
                  keep_days: int = KEEP_DAYS) -> None:
    """Write the next version: the reliefs of ``days`` (one column, relief_date) become ``rows``,
    and days that are ``keep_days`` days old or older on ``as_of`` are no longer part of it.

    A day without rows then has no reliefs. Other days keep their files.
    """
    spark, load, days = rows.sparkSession, uuid.uuid4().hex, days.distinct()
    _append(rows.withColumn("load", F.lit(load)), f"{folder}/reliefs")
    before = _current(spark, folder)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    listed = before.join(days, "relief_date", "left_anti").select("load", "date_modified", "relief_date").unionByName(
        days.select(F.lit(load).alias("load"), F.lit(run_ts).cast("timestamp_ntz").alias("date_modified"), "relief_date"))
    # Written last, in one file: until then, readers see the earlier version.
    (delete_where(listed, F.datediff(F.lit(as_of), "relief_date") >= keep_days)
     .select(F.lit(version).cast("long").alias("version"), "load", "date_modified", "relief_date")
     .coalesce(1).write.mode("append").parquet(f"{folder}/versions"))


def stored_reliefs(spark: SparkSession, folder: str) -> DataFrame:
    """The reliefs of the last version, with the time they were loaded."""
    days = _current(spark, folder).drop("version")
    return _stored(spark, f"{folder}/reliefs", _RELIEFS).join(days, ["relief_date", "load"]).drop("load")


def log_emails(reliefs: DataFrame, folder: str, day: dt.date) -> DataFrame:
    """Log the reliefs of ``day`` that are not in the log yet, and return them.

    A relief is a date, a class and a relief teacher; missing codes equal each other.
    """
    spark, path, run = reliefs.sparkSession, f"{folder}/email_log", uuid.uuid4().hex
    logged = _stored(spark, path, _EMAILS).filter(F.col("relief_date") == F.lit(day)).alias("logged")
    today = (reliefs.filter(F.col("relief_date") == F.lit(day))
             .select("relief_date", "class_code", "relief_code").distinct().alias("today"))
    same = [F.col(f"today.{c}").eqNullSafe(F.col(f"logged.{c}")) for c in ("class_code", "relief_code")]
    _append(today.join(logged, same, "left_anti").withColumn("run", F.lit(run)), path)
    return (spark.read.schema(_EMAILS).parquet(path).filter((F.col("relief_date") == F.lit(day)) & (F.col("run") == run))
            .select("relief_date", "class_code", "relief_code"))
