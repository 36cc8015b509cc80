"""Backtest of trend flags, outbreaks, semester reports and interviews to book."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from campusflow.plans import backtest, interviews, outbreaks, report_cards
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
@pytest.mark.parametrize("job, sql", [
    (backtest.trend_flags_backtest_job, backtest.BACKTEST_SQL),
    (outbreaks.outbreak_clusters_job, outbreaks.OUTBREAK_SQL),
    (interviews.interview_follow_up_job, interviews.FOLLOW_UP_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_reports_hold_every_result(spark, request, which):
    root = request.getfixturevalue(which)
    reports = report_cards.semester_reports_job(spark, root)
    codes = F.transform("classes", lambda c: c["class_code"])
    assert reports.filter(codes != F.array_sort(codes)).isEmpty()
    student = [c for c in reports.columns if c != "classes"]
    flat = (reports.select(*student, F.inline("classes")).select("*", F.posexplode_outer("results"))
            .select(*student, "class_code", "class_description", "staff_surname", "col.*", F.col("pos").alias("place")))
    assert assert_same_rows(flat, root, report_cards.SEMESTER_REPORTS_SQL) > 0


def test_reports_are_json_documents(spark, tmp_path):
    # Students and results made up for the test. The student left class B and came back.
    schema = ("student_id long, file_year int, file_semester int, class_code string, preferred string, surname string, year_level int, tutor string, "
              "class_description string, staff_surname string, area_seq int, result_seq long, area_heading string, result_term int, result_type string, result string")
    who = ("Al", None, 8, "8T")
    rows = [(1, 2024, 1, "B", *who, "Maths", "Lee", 2, 5, "Tests", None, "Grade", "A"),
            (1, 2024, 1, "B", *who, "Maths", "Lee", 2, 5, "Tests", None, "Grade", "A"),
            (1, 2024, 1, "B", *who, "Maths", "Lee", 1, 9, "Effort", 2, "Comment", 'Says "hi"\nTwice'),
            (1, 2024, 1, "A", *who, None, None, 1, None, None, None, None, None)]
    got = report_cards.write_reports(report_cards.semester_reports(spark.createDataFrame(rows, schema)), f"{tmp_path}/out")
    row, = got.collect()
    assert [c.class_code for c in row.classes] == ["A", "B"] and row.classes[0].results == [] and row.surname is None
    assert [tuple(r) for r in row.classes[1].results] == [
        (1, "Effort", 2, "Comment", 'Says "hi"\nTwice'), (2, "Tests", None, "Grade", "A")]
    file, = glob.glob(f"{tmp_path}/out/file_year=2024/file_semester=1/*.json")
    assert json.loads(open(file, encoding="utf-8").read())["student_id"] == 1


def test_a_low_term_is_confirmed_by_the_next(spark):
    scores = {1: [60, 62, 61, 63, 62, 64, 30, 31], 2: [60, 62, 61, 63, 62, 64, 30, 63], 3: [60] * 8, 4: [60, 62, 61, 63, 62, 64]}
    rows = [(s, 2020 + i // 4, 1 + i % 4, "Grade", float(v)) for s, values in scores.items() for i, v in enumerate(values)]
    averages = spark.createDataFrame(rows, "student_id long, file_year int, term int, category string, avg_score double")
    report = {(r.file_year, r.term): r for r in backtest.backtest_report(backtest.past_flags(averages)).collect()}
    assert set(report) == {(2021, 3), (2021, 4)}  # a constant series has no interval, six points are too few
    r = report[2021, 3]
    assert (r.n_series, r.n_low, r.n_high, r.outside_rate, r.n_low_next, r.n_low_confirmed) == (2, 2, 0, 1.0, 2, 1)
    assert report[2021, 4].n_low_next == 0


def test_outbreak_chains(spark):
    day = dt.date(2024, 3, 1)

    def on(n):
        return day + dt.timedelta(days=n)

    cases = spark.createDataFrame(
        [(1, 10, on(0)), (2, 20, on(5)), (3, 30, on(16)), (4, 20, on(14)), (5, None, on(0)), (6, 60, on(3)), (7, 60, on(14))],
        "case_id long, person_id long, test_date date")
    # 2 met 1; 4 is the same person as 2; 3 met 4; 6 and 7 lie 11 days apart; 7 met 5 too long ago.
    contacts = spark.createDataFrame([(1, on(0), 20), (4, on(13), 30), (4, on(14), 30), (5, on(0), 60)],
                                     "case_id long, contact_date date, student_id long")
    got = {r.case_id: (r.outbreak_id, r.n_cases, r.n_sources) for r in outbreaks.outbreaks(cases, contacts).collect()}
    assert got == {1: (1, 4, 0), 2: (1, 4, 1), 3: (1, 4, 1), 4: (1, 4, 0), 5: (5, 2, 0), 6: (5, 2, 1), 7: (7, 1, 0)}


def test_no_slot_while_a_sibling_is_seen(spark):
    nine, ten = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 10)
    slots = spark.createDataFrame(
        [("c", nine.date(), nine, 90, True, None), ("c", nine.date(), ten, 90, True, None), ("c", nine.date(), nine, 91, False, 2)],
        "cycle_code string, session_date date, time_start timestamp, staff_id long, available_flag boolean, student_id long")
    classes = spark.createDataFrame([(i, 2024, 1, c, dt.date(2024, 1, 1), None) for i in (1, 2, 3) for c in "AB"],
                                    "student_id long, file_year int, file_semester int, class_code string, start_date date, stop_date date")
    teachers = spark.createDataFrame([("A", 2024, 1, 90), ("B", 2024, 1, 91)], "class_code string, file_year int, file_semester int, staff_id long")
    # Phone numbers are made up.
    contacts = spark.createDataFrame([(1, 50, True, " 1\t", "02"), (2, 50, True, "2", "01"), (3, 51, True, "1", " ")],
                                     "student_id long, contact_id long, parent_flag boolean, call_priority string, phone string")
    got = {(r.student_id, r.staff_id): (r.n_open, r.first_open, r.phone)
           for r in interviews.interviews_to_book(slots, classes, teachers, contacts).collect()}
    assert got == {(1, 90): (1, ten, "02"), (2, 90): (1, ten, None), (3, 90): (2, nine, None),
                   (1, 91): (0, None, "02"), (3, 91): (0, None, None)}
