"""Validated ingestion: schema-checked loads that keep one copy of
re-exported rows, write accepted rows to a clean table and quarantine the
rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.functions import scales
from campusflow.session import work_path
from campusflow.sources.tables import Tables

RESULTS_SCHEMA = (
    "result_seq bigint, student_id bigint, file_year int, file_semester int, term int, year_level int,"
    " class_code string, class_description string, class_year_level int, assessment_code string,"
    " area_seq int, area_heading string, result_type string, result string,"
    " result_numeric decimal(16,2), entered_ts timestamp_ntz")

ABSENCE_SCHEMA = (
    "event_seq bigint, student_id bigint, event_date date, event_time int, event_type string, in_out string,"
    " reason_code string, comment string, superseded_by bigint, entered_ts timestamp_ntz")


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns, failing when one is missing."""
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    missing = [f.name for f in st.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def validate_results(results: DataFrame) -> DataFrame:
    """Results with ``status``: 'ok', 'bad_term', 'no_result' or 'unknown_value'.

    Copies sharing a result_seq collapse to one row first (they are equal). Rows are dealt
    out by result_seq before that: otherwise each task would first sort all it reads of the
    stored table, which is many times larger in memory than in its file.
    """
    one = conform(results, RESULTS_SCHEMA).repartition("result_seq").dropDuplicates(["result_seq"])
    rt, r = F.col("result_type"), F.col("result")
    unknown = ~scales.on_scale(rt, r) & ~rt.isin("Comment", "$Text")
    status = (F.when(F.col("term").isNull() | ~F.col("term").between(1, 4), "bad_term")
              .when(r.isNull() | (F.trim(r) == ""), "no_result")
              .when(unknown, "unknown_value").otherwise("ok"))
    return one.withColumn("status", status)


def validate_absences(absence_events: DataFrame) -> DataFrame:
    """Events with ``status``: 'ok', 'dangling_correction' or 'time_mismatch'.

    A correction link must point at another event of the same student; a time
    must be missing exactly for all-day absences.
    """
    ev = conform(absence_events, ABSENCE_SCHEMA)
    targets = ev.select(F.col("event_seq").alias("superseded_by"), F.col("student_id").alias("_target_student"),
                        F.lit(True).alias("_exists"))
    j = ev.join(targets, "superseded_by", "left")
    dangling = F.col("superseded_by").isNotNull() & ~(
        F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("_target_student") == F.col("student_id"))
        & (F.col("superseded_by") != F.col("event_seq")))
    mismatch = F.col("event_time").isNull() != (F.col("event_type") == "AllDayAbsence")
    status = F.when(dangling, "dangling_correction").when(mismatch, "time_mismatch").otherwise("ok")
    return j.withColumn("status", status).drop("_target_student", "_exists")


def split_and_write(df: DataFrame, path: str) -> DataFrame:
    """Writes accepted rows to ``path``/clean and the rest to ``path``/quarantine."""
    df = df.cache()
    df.filter(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(path + "/clean")
    df.filter(F.col("status") != "ok").write.mode("overwrite").parquet(path + "/quarantine")
    return df


def results_ingest_validate_job(spark: SparkSession, root: str) -> DataFrame:
    checked = split_and_write(validate_results(Tables(spark, root).results), work_path(spark, "results_ingest"))
    return checked.select("result_seq", "student_id", "status")


def absence_events_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    checked = split_and_write(validate_absences(Tables(spark, root).absence_events), work_path(spark, "absence_ingest"))
    return checked.select("event_seq", "student_id", "status")


RESULTS_INGEST_VALIDATE_SQL = f"""
WITH one AS (SELECT DISTINCT ON (result_seq) * FROM results ORDER BY result_seq)
SELECT o.result_seq, o.student_id, CASE
  WHEN o.term IS NULL OR o.term NOT BETWEEN 1 AND 4 THEN 'bad_term'
  WHEN o.result IS NULL OR trim(o.result) = '' THEN 'no_result'
  WHEN s.score IS NULL AND o.result_type NOT IN ('Comment', '$Text') THEN 'unknown_value'
  ELSE 'ok' END AS status
FROM one o LEFT JOIN {scales.scales_values_sql()} s USING (result_type, result)
"""

ABSENCE_EVENTS_INGEST_SQL = """
SELECT e.event_seq, e.student_id, CASE
  WHEN e.superseded_by IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM absence_events t WHERE t.event_seq = e.superseded_by AND t.student_id = e.student_id
      AND t.event_seq <> e.event_seq) THEN 'dangling_correction'
  WHEN (e.event_time IS NULL) <> (e.event_type = 'AllDayAbsence') THEN 'time_mismatch'
  ELSE 'ok' END AS status
FROM absence_events e
"""
