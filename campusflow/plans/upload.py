"""A semester's upload to the learning platform: courses, users and enrolments.

Classes are gathered into courses: some subjects run over a whole year or over two,
and then share a course with the classes of other semesters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.operators.maintenance import exclude_values
from campusflow.plans import params
from campusflow.plans.schedule import enrollment_status
from campusflow.session import work_path
from campusflow.sources.delimited import csv_writer
from campusflow.sources.tables import Tables

COURSE = ["course_id", "term_id"]


def course_columns(year: int, semester: int) -> list[F.Column]:
    """course_id and term_id of a class code."""
    code, yy = F.col("class_code"), f"_{year % 100:02d}"

    def like(*patterns: str) -> F.Column:
        found = F.lit(False)
        for pattern in patterns:
            found = found | code.ilike(pattern)
        return found

    course = (F.when(like("%11%TOK%"), F.lit(f"11TOK{yy}")).when(like("12%", "%11%IB%"), F.concat(code, F.lit(yy)))
              .otherwise(F.concat(code, F.lit(f"{yy}_S{semester}"))))
    term = (F.when(like("%12%IB%", "%12%TOK%"), f"2Y_{year - 1}").when(like("%11%IB%", "%11%TOK%"), f"2Y_{year}")
            .when(like("12%"), f"FY_{year}").otherwise(f"S{semester}_{year}"))
    return [course.alias("course_id"), term.alias("term_id")]


def upload_members(t: Tables, year: int, semester: int, as_of: dt.date, excluded: DataFrame | None = None) -> DataFrame:
    """One row per class, person and role to upload, with the class's course.

    Music tuition, study classes and classes without a learning area are left out, and so
    are the ``excluded`` class codes (one column); a missing code among them could be any
    class and excludes all. Everyone needs a school email; students are those assessed in
    years 3 to 12.
    """
    def this_term(df: DataFrame) -> DataFrame:
        return df.filter((F.col("file_year") == year) & (F.col("file_semester") == semester))

    classes = (this_term(t.subject_classes).dropDuplicates(["class_code"])
               .filter((F.col("learning_area") != "MT") & ~F.col("description").ilike("study%")))
    if excluded is not None:
        classes = exclude_values(classes, "class_code", excluded)
    levels = t.student_years.filter((F.col("file_year") == year) & F.col("year_level").between(3, 12)).select("student_id")
    students = (enrollment_status(this_term(t.student_classes).filter("file_type = 'A'"), t.student_years, as_of)
                .join(levels, "student_id", "left_semi").groupBy("class_code", F.col("student_id").alias("person_id"))
                .agg(F.max(F.col("status") == "Active").alias("active")).withColumn("role", F.lit("student")))
    teachers = (this_term(t.class_timetable).filter("staff_id is not null")
                .select("class_code", F.col("staff_id").alias("person_id"), F.lit(True).alias("active"), F.lit("teacher").alias("role")).distinct())
    users = t.people.filter(F.trim("occup_email") != "").select("person_id")
    return (students.unionByName(teachers).join(users, "person_id", "left_semi")
            .join(classes.select("class_code", "description", *course_columns(year, semester)), "class_code"))


def course_enrolments(members: DataFrame) -> DataFrame:
    """One row per course, person and role; active if any membership in the course is."""
    return members.groupBy(*COURSE, "person_id", "role").agg(F.max("active").alias("active"))


def course_counts(members: DataFrame) -> DataFrame:
    """One row per course: its classes, teachers, active and deleted students."""
    student = F.col("role") == "student"
    people = course_enrolments(members).groupBy(*COURSE).agg(
        F.count_if(~student).alias("n_teachers"), F.count_if(student & F.col("active")).alias("n_active"),
        F.count_if(student & ~F.col("active")).alias("n_deleted"))
    classes = members.groupBy(*COURSE).agg(F.count_distinct("class_code").alias("n_classes"))
    return classes.join(people, COURSE).select(*COURSE, "n_classes", "n_teachers", "n_active", "n_deleted")


def write_upload(members: DataFrame, people: DataFrame, folder: str) -> None:
    """Write courses, users and enrolments as CSV. All three come from the same members,
    so every enrolment names a user and a course that are there."""
    users = people.select(F.col("person_id").alias("user_id"), F.trim("occup_email").alias("email"),
                          F.trim(F.coalesce("preferred", "given1")).alias("first_name"), F.trim("surname").alias("last_name"))
    enrolled = course_enrolments(members).select(*COURSE, F.col("person_id").alias("user_id"), "role",
                                                 F.when(F.col("active"), "active").otherwise("deleted").alias("status"))
    csv_writer(members.groupBy(*COURSE).agg(F.min("description").alias("name"))).csv(f"{folder}/courses")
    csv_writer(users.join(enrolled, "user_id", "left_semi")).csv(f"{folder}/users")
    csv_writer(enrolled).csv(f"{folder}/enrolments")


def learning_platform_upload_job(spark: SparkSession, root: str) -> DataFrame:
    """The upload for the semester of the latest school day."""
    t = Tables(spark, root)
    day = params.latest_roll_day(t.period_log)
    path = work_path(spark, "upload_members")
    upload_members(t, day.year, 1 if day.month <= 6 else 2, day).write.parquet(path)
    members = spark.read.parquet(path)
    write_upload(members, t.people, work_path(spark, "learning_platform"))
    return course_counts(members)


_D = params.LATEST_ROLL_DAY_SQL
LEARNING_PLATFORM_UPLOAD_SQL = f"""
WITH p AS (SELECT d, year(d) AS y, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS s FROM (SELECT {_D} AS d)),
k AS (SELECT DISTINCT class_code AS c, upper(class_code) AS u, y, s, d FROM subject_classes, p
      WHERE file_year = y AND file_semester = s AND learning_area <> 'MT' AND NOT starts_with(lower(description), 'study')),
m AS (
  SELECT k.*, x.student_id AS id, 'student' AS role,
         CASE WHEN left(c, 2) IN ('11', '12') AND month(x.stop_date) >= 10 AND month(d) IN (10, 11, 12, 1) THEN true
              WHEN x.stop_date <= d OR EXISTS (SELECT 1 FROM student_years l WHERE l.student_id = x.student_id AND l.file_year = y AND l.status = 'LEF') THEN false
              ELSE true END AS active
  FROM k JOIN student_classes x ON x.class_code = c AND x.file_year = y AND x.file_semester = s AND x.file_type = 'A'
  WHERE EXISTS (SELECT 1 FROM student_years l WHERE l.student_id = x.student_id AND l.file_year = y AND l.year_level BETWEEN 3 AND 12)
  UNION ALL
  SELECT k.*, x.staff_id, 'teacher', true FROM k JOIN class_timetable x ON x.class_code = c AND x.file_year = y AND x.file_semester = s),
n AS (
  SELECT *, lpad(CAST(y % 100 AS VARCHAR), 2, '0') AS yy FROM m JOIN people ON person_id = id WHERE trim(occup_email) <> ''),
r AS (
  SELECT CASE WHEN u LIKE '%11%TOK%' THEN '11TOK_' || yy WHEN u LIKE '12%' OR u LIKE '%11%IB%' THEN c || '_' || yy ELSE c || '_' || yy || '_S' || s END AS course_id,
         CASE WHEN u LIKE '%12%IB%' OR u LIKE '%12%TOK%' THEN '2Y_' || (y - 1) WHEN u LIKE '%11%IB%' OR u LIKE '%11%TOK%' THEN '2Y_' || y
              WHEN u LIKE '12%' THEN 'FY_' || y ELSE 'S' || s || '_' || y END AS term_id, c, id, role, active FROM n)
SELECT course_id, term_id, count(DISTINCT c) AS n_classes, count(DISTINCT id) FILTER (role = 'teacher') AS n_teachers,
       count(DISTINCT id) FILTER (role = 'student' AND active) AS n_active,
       count(DISTINCT id) FILTER (role = 'student') - count(DISTINCT id) FILTER (role = 'student' AND active) AS n_deleted
FROM r GROUP BY course_id, term_id
"""
