"""Loading the bus operator's archive: one CSV file a day, read record by record.

Every record ends up in one of two tables. The loaded ones are typed and partitioned
by boarding date; the rejected ones keep their text and the name of their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.session import work_path
from campusflow.sources.delimited import read_csv_records

FIELDS = ["student_id", "name", "trip", "stop", "boarding_ts", "price"]
FILE_NAME = r"BusExport_(\d{4}\.\d{2}\.\d{2})\.csv"


def _file_date(path: str) -> F.Column:
    """The date in the file's name; missing when the name has none."""
    return F.try_to_timestamp(F.nullif(F.regexp_extract(path, FILE_NAME, 1), F.lit("")), F.lit("yyyy.MM.dd")).cast("date")


def parse_boardings(records: DataFrame) -> DataFrame:
    """Typed boardings; ``fits`` tells whether the record had all fields and each fits its type.

    Only the student may be missing. A price with more than two decimals doesn't fit.
    """
    student, at, price = (F.col(c).try_cast(t) for c, t in
                          (("student_id", "bigint"), ("boarding_ts", "timestamp_ntz"), ("price", "decimal(10,2)")))
    fits = (F.col("broken_record").isNull() & (student.isNotNull() | F.col("student_id").isNull()) & at.isNotNull()
            & price.eqNullSafe(F.col("price").try_cast("decimal(30,12)")) & price.isNotNull())
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("name", "trip", "stop")]
    return records.select("file", _file_date("file").alias("file_date"), fits.alias("fits"), student.alias("student_id"), *texts,
                          at.alias("boarding_ts"), price.alias("price"),
                          F.coalesce("broken_record", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in FIELDS])).alias("record"))


def load_bus_archive(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """Load all files of ``archive`` into ``folder``/boardings and ``folder``/rejected.

    Returns one row per file, also for files without records: file_date, n_records, n_loaded,
    n_rejected, n_riders, fares, first_boarding, last_boarding. Repeated records count each time.
    """
    parsed_path = work_path(spark, "parsed_boardings")
    parse_boardings(read_csv_records(spark, archive, FIELDS)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    loaded = parsed.filter("fits").select("file_date", *FIELDS, F.to_date("boarding_ts").alias("boarding_date"))
    # Rebalancing gives each boarding date few files, and a very large one several tasks.
    loaded.hint("rebalance", "boarding_date").write.partitionBy("boarding_date").parquet(f"{folder}/boardings")
    parsed.filter("not fits").select("file", "file_date", "record").write.parquet(f"{folder}/rejected")
    rides = [F.when(F.col("fits"), F.col(c)) for c in ("student_id", "price", "boarding_ts")]
    counts = parsed.groupBy("file").agg(
        F.count("*").alias("n_records"), F.count_if("fits").alias("n_loaded"), F.count_if(~F.col("fits")).alias("n_rejected"),
        F.count_distinct(rides[0]).alias("n_riders"), F.sum(rides[1]).cast("decimal(20,2)").alias("fares"),
        F.min(rides[2]).alias("first_boarding"), F.max(rides[2]).alias("last_boarding"))
    files = spark.read.format("binaryFile").load(archive).select(F.element_at(F.split("path", "/"), -1).alias("file"))
    return files.join(counts, "file", "left").select(
        _file_date("file").alias("file_date"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_records", "n_loaded", "n_rejected", "n_riders")],
        "fares", "first_boarding", "last_boarding")
