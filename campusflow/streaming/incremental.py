"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint below the session's shared checkpoint folder, and writes to a
sink that is exactly-once across restarts:

* append-only results go to the Parquet file sink, whose commit log makes a
  replayed micro-batch invisible;
* results that change (averages, a day's reliefs) are kept as one folder of changes
  for each batch, written by ``foreachBatch``. A batch reads and writes its own rows
  only, and readers combine the changes. Replaying batch ``n`` after a failure writes
  folder ``n`` again instead of applying it twice;
* reminders, which depend on everything seen that day, are kept as snapshots:
  batch ``n`` writes version ``n`` from version ``n - 1``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from campusflow.plans import trends
from campusflow.plans.reliefs import latest_files, load_reliefs
from campusflow.sources import xml


def _stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(writer, available_now: bool = True) -> None:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_absences(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """In-force absence events, each written once.

    Superseded rows are dropped as they arrive; events are unique by
    event_seq, and any redelivered copy is dropped by keyed deduplication.
    """
    ev = _stream(spark, landing, schema, files_per_batch)
    cur = (ev.filter(F.col("superseded_by").isNull())
           .select("event_seq", "student_id", "event_date", "event_type")
           .dropDuplicates(["event_seq"]))
    _run(cur.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append"))


BOARDING_KEY = ["student_id", "name", "trip", "stop", "boarding_ts", "price"]


def deduplicated_boardings(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                           files_per_batch: int = 1) -> None:
    """Each boarding once, although every daily file repeats earlier rows.

    Deduplication is keyed on the whole boarding (NULL rider ids compare
    equal); the keys are held in the state store, spread over the shuffle
    partitions.
    """
    b = _stream(spark, landing, schema, files_per_batch)
    out = b.select(*BOARDING_KEY).dropDuplicates(BOARDING_KEY)
    _run(out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append"))


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Complete snapshot versions below ``root``, through the Hadoop file
    system API so that shared and object-store folders work as well."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete snapshot below ``root`` (empty when none)."""
    v = _versions(spark, root)
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(root, f"v{v[-1]}"))


def batch_changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The changes of all complete batches below ``root``, with their ``batch``."""
    paths = [os.path.join(root, f"v{v}") for v in _versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema + ", batch int")
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d+)/[^/]*$", 1).cast("int")
    return spark.read.schema(schema).parquet(*paths).withColumn("batch", batch)


def _previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    v = [x for x in _versions(spark, root) if x < batch_id]
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(root, f"v{v[-1]}"))


SUMS_SCHEMA = "student_id bigint, file_year int, term int, category string, total bigint, n bigint"
AVERAGE_COLUMNS = ["student_id", "file_year", "term", "category", "avg_score"]


def term_averages(spark: SparkSession, landing: str, schema: StructType, snapshots: str, checkpoint: str,
                  files_per_batch: int = 1) -> None:
    """Per student, term and category sums kept current as results arrive.

    Each batch adds up its own scored rows and stores these sums. Late rows count like
    any other, and no state store or earlier sum is needed; see :func:`current_averages`.
    """
    r = _stream(spark, landing, schema, files_per_batch)
    scored = trends.normalize_scores(trends.valid_results(r)).filter(F.col("score").isNotNull())
    rows = scored.select("student_id", "file_year", "term", "score",
                         F.explode(F.array(F.col("category"), F.lit("Overall"))).alias("category"))

    def add(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("student_id", "file_year", "term", "category")
         .agg(F.sum(trends.tenths(F.col("score"))).alias("total"), F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(os.path.join(snapshots, f"v{batch_id}")))

    _run(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def current_averages(spark: SparkSession, snapshots: str) -> DataFrame:
    """The averages over all results that arrived so far."""
    sums = (batch_changes(spark, snapshots, SUMS_SCHEMA).groupBy("student_id", "file_year", "term", "category")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    return sums.select("student_id", "file_year", "term", "category",
                       trends.half_up_mean(F.col("total"), F.col("n")).alias("avg_score"))


DAY_SCHEMA = "relief_date date, received_ts timestamp_ntz, file_id bigint"
RELIEF_SCHEMA = ("relief_date date, period_number int, class_code string, absent_code string, relief_code string,"
                 " relief_staff_id bigint, relief_name string, relief_email string")


def organiser_reliefs(spark: SparkSession, landing: str, schema: StructType, timetable: DataFrame,
                      people: DataFrame, snapshots: str, quarantine: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Each day's reliefs from the latest organiser file received that day.

    A batch quarantines files that are not well-formed and loads its days from the last
    of the others. It stores the reliefs and, for each day, the file they come from;
    which batch counts for a day is decided on reading, see :func:`current_reliefs`.
    """
    files = _stream(spark, landing, schema, files_per_batch).filter(F.col("file_kind") == "organiser")

    def load(batch: DataFrame, batch_id: int) -> None:
        bad = os.path.join(quarantine, f"b{batch_id}")
        xml.unreadable(batch).select("file_id", "file_name").write.mode("overwrite").parquet(bad)
        good = batch.join(batch.sparkSession.read.parquet(bad), "file_id", "left_anti")
        load_reliefs(good, timetable, people).write.mode("overwrite").parquet(os.path.join(snapshots, "reliefs", f"v{batch_id}"))
        (latest_files(good).select(F.col("received_day").alias("relief_date"), "received_ts", "file_id")
         .write.mode("overwrite").parquet(os.path.join(snapshots, "days", f"v{batch_id}")))

    _run(files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def current_reliefs(spark: SparkSession, snapshots: str) -> DataFrame:
    """Every day's reliefs from the last file received for it so far."""
    last = (batch_changes(spark, os.path.join(snapshots, "days"), DAY_SCHEMA).groupBy("relief_date")
            .agg(F.max(F.struct("received_ts", "file_id", "batch"))["batch"].alias("batch")))
    return batch_changes(spark, os.path.join(snapshots, "reliefs"), RELIEF_SCHEMA).join(last, ["relief_date", "batch"]).drop("batch")


REMINDER_SCHEMA = ("class_date date, period_number int, class_code string, staff_id bigint,"
                   " start_ts timestamp_ntz, end_ts timestamp_ntz, issued_at timestamp_ntz")


def roll_reminders(spark: SparkSession, landing: str, schema: StructType, day, timetable: DataFrame,
                   student_classes: DataFrame, absence_events: DataFrame, people: DataFrame,
                   snapshots: str, checkpoint: str, delay_minutes: int = 15, files_per_batch: int = 1) -> None:
    """Missing-roll reminders issued as the day's period log arrives.

    Each micro-batch adds its log rows to the rows seen so far, takes the
    latest entry time as the clock (within ``day``), finds the classes whose
    roll is still missing at that moment and issues the reminders not issued
    before. A roll that arrives late stops later reminders but never recalls
    one already issued; each reminder is issued once.
    """
    import datetime as _dt

    from campusflow.plans.schedule import missing_rolls, pending_reminders

    log_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    rows = _stream(spark, landing, schema, files_per_batch).filter(F.col("log_date") == F.lit(day))
    end_of_day = _dt.datetime(day.year, day.month, day.day, 23, 59, 59)

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = _previous(s, os.path.join(snapshots, "log"), batch_id, log_schema).unionByName(batch)
        seen.write.mode("overwrite").parquet(os.path.join(snapshots, "log", f"v{batch_id}"))
        seen = s.read.parquet(os.path.join(snapshots, "log", f"v{batch_id}"))
        clock = seen.agg(F.max("entered_ts")).first()[0]
        issued = _previous(s, os.path.join(snapshots, "reminders"), batch_id, REMINDER_SCHEMA)
        if clock is None:
            issued.write.mode("overwrite").parquet(os.path.join(snapshots, "reminders", f"v{batch_id}"))
            return
        as_of = min(max(clock, _dt.datetime(day.year, day.month, day.day)), end_of_day)
        missing = missing_rolls(s, timetable, student_classes, absence_events, seen, as_of, delay_minutes)
        new = pending_reminders(missing, seen, people, issued).withColumn(
            "issued_at", F.lit(as_of).cast("timestamp_ntz"))
        issued.unionByName(new.select(*issued.columns)).write.mode("overwrite").parquet(
            os.path.join(snapshots, "reminders", f"v{batch_id}"))

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
