"""Parents' interviews that are still to be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import contact as ct
from campusflow.sources.tables import Tables

PAIR = ["cycle_code", "student_id", "staff_id"]


def class_teachers(slots: DataFrame, student_classes: DataFrame, subject_classes: DataFrame) -> DataFrame:
    """(cycle_code, student_id, staff_id): whom each student should meet in a cycle of interviews.

    These are the teachers of the classes the student is in on the cycle's first day, as
    far as they take part in the cycle.
    """
    term = ["file_year", "file_semester"]
    cycles = (slots.groupBy("cycle_code").agg(F.min("session_date").alias("day"))
              .withColumns({"file_year": F.year("day").cast("int"), "file_semester": cal.semester("day")}))
    taught = subject_classes.filter("staff_id is not null").select("class_code", *term, "staff_id").distinct()
    attending = student_classes.join(cycles, term).filter(
        (F.col("start_date") <= F.col("day")) & (F.col("stop_date").isNull() | (F.col("stop_date") > F.col("day"))))
    return (attending.join(taught, ["class_code", *term]).select(*PAIR).distinct()
            .join(slots.select("cycle_code", "staff_id"), ["cycle_code", "staff_id"], "left_semi"))


def family_bookings(slots: DataFrame, contacts: DataFrame) -> DataFrame:
    """(student_id, time_start): when a student, or someone who shares a parent with them, has an interview.

    Times are gathered by parent, so siblings are never paired with one another.
    """
    booked = slots.filter("student_id is not null").select("student_id", "time_start").distinct()
    parents = contacts.filter("parent_flag").select("student_id", "contact_id").distinct()
    by_parent = booked.join(parents, "student_id").select("contact_id", "time_start").distinct()
    return booked.unionByName(by_parent.join(parents, "contact_id").select("student_id", "time_start")).distinct()


def interviews_to_book(slots: DataFrame, student_classes: DataFrame, subject_classes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each class teacher a family has not booked, the times open to both, and the number to call first."""
    missing = class_teachers(slots, student_classes, subject_classes).join(slots.select(*PAIR), PAIR, "left_anti")
    open_slots = slots.filter("available_flag and student_id is null").select("cycle_code", "staff_id", "time_start")
    busy = family_bookings(slots, contacts).withColumn("busy", F.lit(True))
    possible = F.when(F.col("busy").isNull(), F.col("time_start"))
    phones = (contacts.filter((ct.strip_blanks(F.col("call_priority")) == "1") & (ct.strip_blanks(F.col("phone")) != ""))
              .groupBy("student_id").agg(F.min("phone").alias("phone")))
    return (missing.join(open_slots, ["cycle_code", "staff_id"], "left").join(busy, ["student_id", "time_start"], "left")
            .groupBy(*PAIR).agg(F.count(possible).alias("n_open"), F.min(possible).alias("first_open"))
            .join(phones, "student_id", "left").select(*PAIR, "n_open", "first_open", "phone"))


def interview_follow_up_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interviews_to_book(t.interview_slots, t.student_classes, t.subject_classes, t.contacts)


FOLLOW_UP_SQL = """
WITH cycle AS (SELECT cycle_code, min(session_date) AS d FROM interview_slots GROUP BY ALL),
pair AS (
  SELECT DISTINCT c.cycle_code, m.student_id, k.staff_id FROM cycle c
  JOIN student_classes m ON m.file_year = year(c.d) AND m.file_semester = CASE WHEN month(c.d) <= 6 THEN 1 ELSE 2 END
   AND m.start_date <= c.d AND (m.stop_date IS NULL OR m.stop_date > c.d)
  JOIN subject_classes k ON k.class_code = m.class_code AND k.file_year = m.file_year AND k.file_semester = m.file_semester
  WHERE EXISTS (SELECT 1 FROM interview_slots s WHERE s.cycle_code = c.cycle_code AND s.staff_id = k.staff_id)
    AND NOT EXISTS (SELECT 1 FROM interview_slots s WHERE s.cycle_code = c.cycle_code AND s.staff_id = k.staff_id AND s.student_id = m.student_id)),
family AS (
  SELECT DISTINCT a.student_id, b.student_id AS other FROM contacts a JOIN contacts b USING (contact_id) WHERE a.parent_flag AND b.parent_flag
  UNION SELECT student_id, student_id FROM interview_slots WHERE student_id IS NOT NULL),
busy AS (SELECT DISTINCT f.student_id, s.time_start FROM family f JOIN interview_slots s ON s.student_id = f.other),
free AS (
  SELECT p.*, s.time_start FROM pair p JOIN interview_slots s USING (cycle_code, staff_id)
  WHERE s.available_flag AND s.student_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM busy b WHERE b.student_id = p.student_id AND b.time_start = s.time_start))
SELECT p.cycle_code, p.student_id, p.staff_id, count(f.time_start) AS n_open, min(f.time_start) AS first_open,
       (SELECT min(phone) FROM contacts c WHERE c.student_id = p.student_id AND trim(phone) <> ''
        AND replace(replace(call_priority, ' ', ''), chr(9), '') = '1') AS phone
FROM pair p LEFT JOIN free f ON f.cycle_code = p.cycle_code AND f.student_id = p.student_id AND f.staff_id = p.staff_id GROUP BY ALL
"""
