"""Enrolment feed rules, the wide assessment table and blob export."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from campusflow.plans import feeds
from tests.oracle import assert_same_rows


def _tables(spark, codes):
    sc = spark.createDataFrame([(1, 2024, 2, "A", "s", c, True, dt.date(2024, 7, 1), None) for c in codes],
                               "student_id long, file_year int, file_semester int, file_type string, campus string,"
                               " class_code string, assessable_flag boolean, start_date date, stop_date date")
    sy = spark.createDataFrame([(1, 2024, 11, "ACT")], "student_id long, file_year int, year_level int, status string")
    tt = spark.createDataFrame([(2024, 2, c, 9) for c in codes],
                               "file_year int, file_semester int, class_code string, staff_id long")
    # Made-up people for the test.
    people = spark.createDataFrame([(1, "s1@x", "Ann", None, "Lee"), (9, "t9@x", "Bo", None, "Ng")],
                                   "person_id long, occup_email string, given1 string, preferred string, surname string")
    return sc, sy, tt, people


def test_course_rules(spark):
    # Class codes are made up for the test.
    sc, sy, tt, people = _tables(spark, ["12XYZ01", "07XYZ02", "11TWO1", "12TWO1", "STAFFROOM"])
    rules = feeds.CourseRules(two_year_patterns=("%TWO%",), teachers_only=("STAFF%",))
    new = {(r.class_code, r.role): r for r in
           feeds.course_enrollments(sc, sy, tt, people, 2024, 2, dt.date(2024, 8, 1), rules).collect()}
    found = {code: (r.course_id, r.term_id) for (code, role), r in new.items() if role == "Student"}
    assert found == {"12XYZ01": ("12XYZ01_24", "FY_2024"), "07XYZ02": ("07XYZ02_24_S2", "S2_2024"),
                     "11TWO1": ("11TWO1_24", "2Y_2024"), "12TWO1": ("12TWO1_24", "2Y_2023")}
    assert ("STAFFROOM", "Teacher") in new
    old = {(r.class_code, r.role): r for r in
           feeds.course_enrollments(sc, sy, tt, people, 2024, 2, dt.date(2024, 8, 1), feeds.SECTION_RULES).collect()}
    assert (old["07XYZ02", "Student"].course_id, old["07XYZ02", "Student"].course_section) == ("07XYZ_24_S2", "07XYZ02")
    assert old["07XYZ02", "Teacher"].course_section == ""


def test_repeated_membership_keeps_its_own_status(spark):
    sc, sy, tt, people = _tables(spark, ["07XYZ02"])
    twice = sc.unionByName(sc.withColumn("stop_date", F.lit(dt.date(2024, 7, 10))))
    out = feeds.course_enrollments(twice, sy, tt, people, 2024, 2, dt.date(2024, 8, 1)).filter("role = 'Student'")
    assert {(r.stop_date, r.enrollment_status) for r in out.collect()} == {(None, "Active"), (dt.date(2024, 7, 10), "Deleted")}
    assert out.count() == 2


def test_feed_jobs_run(spark, sf_mid):
    for job in (feeds.course_enrollments_feed_job, feeds.course_enrollments_feed_2020_job):
        out = job(spark, sf_mid)
        assert out.count() > 0 and {r.role for r in out.select("role").distinct().collect()} == {"Student", "Teacher"}


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_wide_results_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(feeds.assessment_results_wide_job(spark, root), root, feeds.ASSESSMENT_RESULTS_SQL) > 0


def test_wide_results_of_small_classes(spark):
    day = dt.date(2024, 5, 1)
    t = SimpleNamespace(
        student_classes=spark.createDataFrame([(i, 2024, 1, c, day, None) for i, c in [(1, "A"), (2, "A"), (1, "B"), (9, "A")]],
            "student_id long, file_year int, file_semester int, class_code string, start_date date, stop_date date"),
        student_years=spark.createDataFrame([(1, 2024, 8, "T"), (1, 2024, 8, "T"), (2, 2024, 8, "T")],
                                            "student_id long, file_year int, year_level int, tutor string"),
        results=spark.createDataFrame([(5, 1, 2024, 1, "A", 1, 3, "Essay", "x", "B+"), (5, 1, 2024, 1, "A", 1, 3, "Essay", "x", "B+"),
                                       (6, 2, 2024, 1, "A", None, 4, "Talk", "x", "A")],
            "result_seq long, student_id long, file_year int, file_semester int, class_code string, term int, area_seq int, "
            "area_heading string, result_type string, result string"),
        subject_classes=spark.createDataFrame([("A", 2024, 1, "Art", "AR", 8, 7)], "class_code string, file_year int, file_semester int, "
                                              "description string, learning_area string, normal_year_level int, staff_id long"),
        people=spark.createDataFrame([(1, "Al", "Lee"), (7, "Bo", "Day")], "person_id long, preferred string, surname string"))
    got = {(r.student_id, r.class_code, r.area_seq, r.term, r.result, r.staff_surname) for r in feeds.assessment_results(t).collect()}
    assert got == {(1, "A", 3, 1, "B+", "Day"), (1, "A", 4, 2, None, "Day"), (2, "A", 3, 2, None, "Day"), (2, "A", 4, 2, "A", "Day"),
                   (1, "B", None, 2, None, None)}


def test_export_blobs(spark, tmp_path):
    req = spark.createDataFrame([(1,), (2,), (2,)], "person_id long")
    blobs = spark.createDataFrame([(1, bytearray(b"\x89PNG"))], "person_id long, photo binary")
    out = {r.person_id: r for r in feeds.export_blobs(req, blobs, "person_id", "photo", str(tmp_path)).collect()}
    assert out[1].status == 4 and open(out[1].path, "rb").read() == b"\x89PNG"
    assert out[2].status == 0 and out[2].path is None
    assert sorted(os.listdir(tmp_path)) == ["1.jpg"]
