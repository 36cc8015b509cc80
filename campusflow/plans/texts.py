"""Text jobs: code parts and delimited text split into numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import codes
from campusflow.sources.tables import Tables


def code_parts(results: DataFrame) -> DataFrame:
    """Prefix and suffix of assessment codes around the first '_', the
    15-character class key and the two-digit year."""
    d = results.select("assessment_code", "class_code", "file_year").distinct()
    return d.select("assessment_code", "class_code", "file_year",
                    codes.prefix_before(F.col("assessment_code")).alias("prefix"),
                    codes.suffix_after(F.col("assessment_code")).alias("suffix"),
                    F.substring("class_code", 1, 15).alias("key15"),
                    codes.two_digit_year(F.col("file_year")).alias("yy"))


def split_to_rows(df: DataFrame, key: str, column: str, delimiter: str = " ") -> DataFrame:
    """One row per piece of ``column`` split on a literal delimiter, numbered
    from 1, empty pieces kept; NULL text gives no rows. Whole texts are split
    inside the task that holds the row."""
    pieces = df.filter(F.col(column).isNotNull()).select(
        key, F.posexplode(codes.split_literal(F.col(column), delimiter)).alias("pos", "value"))
    return pieces.select(key, (F.col("pos") + 1).cast("int").alias("seq"), "value")


def class_code_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return code_parts(Tables(spark, root).results)


def split_to_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Event comments split into words."""
    return split_to_rows(Tables(spark, root).absence_events, "event_seq", "comment", " ")


CLASS_CODE_PARTS_SQL = """
SELECT DISTINCT assessment_code, class_code, file_year,
  CASE WHEN strpos(assessment_code, '_') > 0 THEN substr(assessment_code, 1, strpos(assessment_code, '_') - 1)
       ELSE assessment_code END AS prefix,
  CASE WHEN strpos(assessment_code, '_') > 0 THEN substr(assessment_code, strpos(assessment_code, '_') + 1)
       ELSE '' END AS suffix,
  left(class_code, 15) AS key15, lpad(CAST(file_year % 100 AS VARCHAR), 2, '0') AS yy
FROM results
"""

SPLIT_TO_ROWS_SQL = """
SELECT event_seq, CAST(generate_subscripts(parts, 1) AS INT) AS seq, unnest(parts) AS value
FROM (SELECT event_seq, string_split(comment, ' ') AS parts FROM absence_events WHERE comment IS NOT NULL)
"""
