"""Outbound feeds: the learning-platform enrolment feed (two rule sets), the
wide assessment table, and profile image export."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.operators.rules import first_match
from campusflow.plans import params
from campusflow.plans.schedule import enrollment_status
from campusflow.sources.tables import Tables


@dataclass
class CourseRules:
    """How class codes become course ids, sections and terms.

    How long a course runs follows from its year level: one semester by default,
    the whole year for ``full_year_levels``, and two years for class codes that
    match ``two_year_patterns``, counted from the first of ``two_year_levels``.
    A school's exceptions are data: ``exceptions`` lists (condition, course id)
    pairs, looked at first. ``shared_levels`` share one course per subject and
    keep the class code as section. Codes in ``excluded`` are left out, and
    classes matching ``teachers_only`` list no students.
    """
    full_year_levels: tuple[int, ...] = (12,)
    two_year_levels: tuple[int, int] = (11, 12)
    two_year_patterns: tuple[str, ...] = ()
    shared_levels: tuple[int, ...] = ()
    exceptions: tuple[tuple[dict, str], ...] = ()
    excluded: tuple[str, ...] = ()
    teachers_only: tuple[str, ...] = ()

    def course_ids(self) -> list[tuple[dict, str]]:
        long = {"any": [{"level": self.full_year_levels}, {"like": self.two_year_patterns}]}
        return [*self.exceptions, (long, "{class_code}_{yy}"),
                ({"level": self.shared_levels}, "{subject}_{yy}_S{sem}")]

    def sections(self) -> list[tuple[dict, str]]:
        return [({"level": self.shared_levels}, "{class_code}")]

    def terms(self) -> list[tuple[dict, str]]:
        first, second = ({"all": [{"like": self.two_year_patterns}, {"level": [level]}]} for level in self.two_year_levels)
        return [(first, "2Y_{year}"), (second, "2Y_{prev_year}"), ({"level": self.full_year_levels}, "FY_{year}")]


# Today every class is a course of its own; before, the middle years shared one
# course per subject and told classes apart by section.
CURRENT_RULES = CourseRules()
SECTION_RULES = CourseRules(shared_levels=(7, 8, 9))


def class_level(code: F.Column) -> F.Column:
    return F.substring(code, 1, 2).try_cast("int")


def course_enrollments(student_classes: DataFrame, student_years: DataFrame, timetable: DataFrame,
                       people: DataFrame, year: int, semester: int, as_of: dt.date,
                       rules: CourseRules = CURRENT_RULES) -> DataFrame:
    """Students in years 3-12 and teachers of academic classes, with an email,
    and their course id, section, term id and status, less exclusions."""
    person = people.select(F.col("person_id").alias("user_id"), F.col("occup_email").alias("email"),
                           F.col("given1").alias("first_name"), F.col("preferred").alias("preferred_name"),
                           F.col("surname").alias("last_name"))
    sc = student_classes.filter((F.col("file_year") == year) & (F.col("file_semester") == semester)
                                & (F.col("file_type") == "A"))
    sy = student_years.filter(F.col("file_year") == year).dropDuplicates(["student_id", "file_year"])
    status = (enrollment_status(sc, student_years, as_of, keep=("stop_date",)).distinct()
              .withColumnRenamed("status", "enrollment_status"))
    students = (status.join(sy.select("student_id", "year_level", "status"), "student_id")
                .filter(F.col("year_level").between(3, 12))
                .select(F.col("student_id").alias("user_id"), "class_code", "stop_date", "enrollment_status",
                        F.when(F.col("status") == "LEF", "deleted").otherwise("active").alias("user_status"),
                        F.lit("Student").alias("role")))
    academic = sc.select("class_code").distinct()
    teachers = (timetable.filter((F.col("file_year") == year) & (F.col("file_semester") == semester)
                                 & F.col("staff_id").isNotNull())
                .select(F.col("staff_id").alias("user_id"), "class_code").distinct()
                .join(academic, "class_code", "left_semi")
                .select("user_id", "class_code", F.lit(None).cast("date").alias("stop_date"),
                        F.lit("Active").alias("enrollment_status"), F.lit("active").alias("user_status"),
                        F.lit("Teacher").alias("role")))
    enrol = (students.unionByName(teachers).join(person, "user_id")
             .filter(F.col("email").isNotNull() & (F.col("email") != "")).distinct())
    code = F.col("class_code")
    if rules.teachers_only:
        only = first_match([({"like": rules.teachers_only}, "x")], None, code).isNotNull()
        enrol = enrol.filter(~(only & (F.col("role") == "Student")))
    if rules.excluded:
        enrol = enrol.filter(~code.isin(rules.excluded))
    lvl = class_level(code)
    enrol = enrol.withColumns({"yy": F.lit(f"{year % 100:02d}"), "year": F.lit(str(year)),
                               "prev_year": F.lit(str(year - 1)), "sem": F.lit(str(semester)),
                               "class_year_level": lvl, "subject": F.regexp_extract(code, r"^\d*\D*", 0)})
    out = enrol.select(
        F.lit(year).alias("file_year"), F.lit(semester).alias("file_semester"), "user_id", "email", "first_name",
        "preferred_name", "last_name", "user_status", "role", "class_code", "class_year_level", "stop_date",
        "enrollment_status",
        first_match(rules.course_ids(), "{class_code}_{yy}_S{sem}", code, lvl).alias("course_id"),
        F.when(F.col("role") == "Student", first_match(rules.sections(), "", code, lvl))
        .otherwise(F.lit("")).alias("course_section"),
        first_match(rules.terms(), "S{sem}_{year}", code, lvl).alias("term_id"))
    return out


def membership_results(t: Tables) -> DataFrame:
    """One wide row per class membership, assessment area of the class and result.

    The areas of a class are those any of its students has a result in, so a missing
    result shows as a row without one; a class without areas keeps one row for each
    membership. Memberships count in years in which the student is enrolled.
    """
    term, member = ["file_year", "file_semester"], ["student_id", "file_year", "file_semester", "class_code"]
    results = t.results.dropDuplicates(["result_seq"]).select(
        *member, "area_seq", F.col("term").alias("result_term"), "area_heading", "result_type", "result_seq", "result")
    areas = results.select(*term, "class_code", "area_seq").distinct()
    years = t.student_years.dropDuplicates(["student_id", "file_year"]).select("student_id", "file_year", "year_level", "tutor")
    classes = t.subject_classes.dropDuplicates(["class_code", *term]).select(
        "class_code", *term, F.col("description").alias("class_description"), "learning_area",
        F.col("normal_year_level").alias("class_year_level"), "staff_id")
    students = t.people.select(F.col("person_id").alias("student_id"), "preferred", "surname")
    staff = t.people.select(F.col("person_id").alias("staff_id"), F.col("surname").alias("staff_surname"))
    return (t.student_classes.select(*member, "start_date", "stop_date").join(years, ["student_id", "file_year"])
            .join(areas, [*term, "class_code"], "left").join(results, [*member, "area_seq"], "left")
            .join(classes, ["class_code", *term], "left").join(students, "student_id", "left").join(staff, "staff_id", "left"))


def assessment_results(t: Tables) -> DataFrame:
    """The rows of ``membership_results``; without a result's term, that of the first day in class stands in."""
    return membership_results(t).select(
        "student_id", "preferred", "surname", "file_year", "file_semester", "year_level", "tutor", "class_code", "start_date", "stop_date",
        "class_description", "learning_area", "class_year_level", "staff_id", "staff_surname",
        F.coalesce("result_term", F.quarter("start_date")).alias("term"), "area_seq", "area_heading", "result_type", "result_seq", "result")


ASSESSMENT_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT ON (result_seq) * FROM results), k AS (SELECT DISTINCT ON (class_code, file_year, file_semester) * FROM subject_classes),
y AS (SELECT DISTINCT ON (student_id, file_year) * FROM student_years),
a AS (SELECT DISTINCT class_code, file_year, file_semester, area_seq FROM r)
SELECT m.student_id, p.preferred, p.surname, m.file_year, m.file_semester, y.year_level, y.tutor, m.class_code, m.start_date, m.stop_date,
       k.description AS class_description, k.learning_area, k.normal_year_level AS class_year_level, k.staff_id, s.surname AS staff_surname,
       CAST(coalesce(r.term, quarter(m.start_date)) AS INT) AS term, a.area_seq, r.area_heading, r.result_type, r.result_seq, r.result
FROM student_classes m JOIN y USING (student_id, file_year)
LEFT JOIN a ON a.class_code = m.class_code AND a.file_year = m.file_year AND a.file_semester = m.file_semester
LEFT JOIN r ON r.student_id = m.student_id AND r.class_code = m.class_code AND r.file_year = m.file_year AND r.file_semester = m.file_semester AND r.area_seq = a.area_seq
LEFT JOIN k ON k.class_code = m.class_code AND k.file_year = m.file_year AND k.file_semester = m.file_semester
LEFT JOIN people p ON p.person_id = m.student_id LEFT JOIN people s ON s.person_id = k.staff_id
"""


def export_blobs(requests: DataFrame, blobs: DataFrame, key: str, blob: str, out_dir: str,
                 suffix: str = ".jpg") -> DataFrame:
    """Writes each requested key's blob to ``out_dir``/<key><suffix> from the
    executors and returns (key, status, path): the number of bytes written,
    0 when there is no blob, -1 when the write failed. ``out_dir`` is a folder or
    URI that every executor can write to."""
    import pyarrow as pa
    from pyarrow.fs import FileSystem

    joined = requests.select(key).distinct().join(blobs.select(key, blob), key, "left")
    folder = "file://" + out_dir.removeprefix("file:") if out_dir.startswith(("/", "file:/")) and "://" not in out_dir else out_dir

    def write(batches):
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for b in batches:
            keys, status, paths = b.column(key).to_pylist(), [], []
            for k, data in zip(keys, b.column(blob).to_pylist()):
                path = None if data is None else f"{root}/{k}{suffix}"
                size = 0
                if path:
                    try:
                        with store.open_output_stream(path) as out:
                            out.write(data)
                        size = len(data)
                    except OSError:
                        size = -1
                status.append(size)
                paths.append(path)
            yield pa.RecordBatch.from_arrays([b.column(key), pa.array(status, pa.int64()),
                                              pa.array(paths, pa.string())], names=[key, "status", "path"])

    return joined.mapInArrow(write, f"{key} {joined.schema[key].dataType.simpleString()}, status bigint, path string")


# ---------------------------------------------------------------- bindings


def _semester_now(t: Tables) -> tuple[int, int, dt.date]:
    d = params.latest_roll_day(t.period_log)
    return d.year, (1 if d.month <= 6 else 2), d


def course_enrollments_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, s, d = _semester_now(t)
    return course_enrollments(t.student_classes, t.student_years, t.class_timetable, t.people, y, s, d, CURRENT_RULES)


def course_enrollments_feed_2020_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, s, d = _semester_now(t)
    return course_enrollments(t.student_classes, t.student_years, t.class_timetable, t.people, y, s, d, SECTION_RULES)


def assessment_results_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return assessment_results(Tables(spark, root))
