"""Semester reports: one document for each student, with their classes, teachers and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.plans.feeds import membership_results
from campusflow.session import work_path
from campusflow.sources.tables import Tables

SEMESTER = ["file_year", "file_semester"]
_RESULT = ["area_seq", "area_heading", "term", "result_type", "result"]


def semester_reports(rows: DataFrame) -> DataFrame:
    """Nest the rows of ``membership_results`` into one report per student and semester.

    A class stands in a report once, however often the student joined it, and so does a
    result. Classes without results have an empty list.
    """
    found = F.when(F.col("result_seq").isNotNull(), F.struct("area_seq", "result_seq", "area_heading", F.col("result_term").alias("term"), "result_type", "result"))
    ordered = F.array_sort(F.collect_set(found))
    per_class = rows.groupBy("student_id", *SEMESTER, "class_code").agg(
        F.max(F.struct("preferred", "surname", "year_level", "tutor")).alias("student"),
        F.max(F.struct("class_description", "staff_surname")).alias("class"),
        F.transform(ordered, lambda r: F.struct(*[r[c].alias(c) for c in _RESULT])).alias("results"))
    entry = F.struct("class_code", "class.class_description", "class.staff_surname", "results")
    return (per_class.groupBy("student_id", *SEMESTER)
            .agg(F.max("student").alias("student"), F.array_sort(F.collect_list(entry)).alias("classes"))
            .select("student_id", *SEMESTER, "student.*", "classes"))


def write_reports(reports: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per student below a folder for each year and semester, and read them back.

    Rows are brought together by semester first, so that each folder holds few files; a
    large semester is written by many tasks.
    """
    reports.hint("rebalance", *SEMESTER).write.partitionBy(*SEMESTER).json(path)
    return reports.sparkSession.read.schema(reports.schema).json(path).select(*reports.columns)


def semester_reports_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return write_reports(semester_reports(membership_results(t)), work_path(spark, "semester_reports"))


# Results are listed with a running number, since a report doesn't show their sequence.
SEMESTER_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT ON (result_seq) * FROM results), k AS (SELECT DISTINCT ON (class_code, file_year, file_semester) * FROM subject_classes),
m AS (SELECT DISTINCT student_id, file_year, file_semester, class_code FROM student_classes),
y AS (SELECT DISTINCT ON (student_id, file_year) * FROM student_years)
SELECT m.student_id, m.file_year, m.file_semester, p.preferred, p.surname, y.year_level, y.tutor, m.class_code,
       k.description AS class_description, s.surname AS staff_surname, r.area_seq, r.area_heading, r.term, r.result_type, r.result,
       CASE WHEN r.result_seq IS NOT NULL THEN row_number() OVER (
         PARTITION BY m.student_id, m.file_year, m.file_semester, m.class_code ORDER BY r.area_seq, r.result_seq) - 1 END AS place
FROM m JOIN y USING (student_id, file_year)
LEFT JOIN r ON r.student_id = m.student_id AND r.class_code = m.class_code AND r.file_year = m.file_year AND r.file_semester = m.file_semester
LEFT JOIN k ON k.class_code = m.class_code AND k.file_year = m.file_year AND k.file_semester = m.file_semester
LEFT JOIN people p ON p.person_id = m.student_id LEFT JOIN people s ON s.person_id = k.staff_id
"""
