"""Tracing of registered cases: against SQL on stored tables, and on worked cases of each kind."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from types import SimpleNamespace

import pytest

from campusflow.plans import cases
from campusflow.sources.tables import Tables
from tests.oracle import assert_same_rows
from tests.plans import copied_to_all


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
@pytest.mark.parametrize("job, sql", [(cases.positive_case_contacts_job, cases.CASE_CONTACTS_SQL),
                                      (cases.trace_mailing_job, cases.TRACE_MAILING_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), root, sql) > 0


DAY = dt.date(2024, 3, 13)  # a Wednesday


@pytest.fixture(scope="module")
def school(spark):
    """A small school, made up for the tests: students 1 to 6, teacher 90, classes A (year 8), B, C and ROOM."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    slots = [("A", 2, 90, "R1"), ("B", 2, 91, " r1"), ("C", 3, 92, ""), ("FOCUS", 4, 93, "R9"), ("D", 4, 94, "R9")]
    return SimpleNamespace(
        class_timetable=table([(2024, 1, 3, p, c, s, r, 3600 * p, 3600 * p + 3000, True) for c, p, s, r in slots],
                              "file_year int, file_semester int, day_number int, period_number int, class_code string, staff_id long, "
                              "room string, time_from int, time_to int, attendance_flag boolean"),
        student_classes=table([(i, 2024, 1, c, None) for i, c in [(1, "A"), (2, "A"), (3, "B"), (4, "C"), (5, "FOCUS"), (6, "D"), (7, "A")]],
                              "student_id long, file_year int, file_semester int, class_code string, stop_date date"),
        student_years=table([(i, 2024, 12 if i == 5 else 8, "LEF" if i == 7 else "ACT", "H", "T") for i in range(1, 8)],
                            "student_id long, file_year int, year_level int, status string, house string, tutor string"),
        subject_classes=table([("A", 2024, 1, "Maths", 8, 95), ("FOCUS", 2024, 1, "Focused Study", 12, None), ("D", 2024, 1, "Drama", 9, 90)],
                              "class_code string, file_year int, file_semester int, description string, normal_year_level int, staff_id long"),
        absence_events=table([(2, DAY, "AllDayAbsence", None, None)],
                             "student_id long, event_date date, event_type string, event_time int, superseded_by long"),
        bus_boardings=table([(1, "Hill", dt.datetime(2024, 3, 12, 8)), (4, "Hill", dt.datetime(2024, 3, 12, 8)),
                             (None, "Hill", dt.datetime(2024, 3, 12, 8)), (6, "Hill", dt.datetime(2024, 3, 10, 8))],
                            "student_id long, trip string, boarding_ts timestamp_ntz"))


def trace(spark, school, rows, **options):
    df = spark.createDataFrame(rows, "case_id long, person_id long, year_level int, test_date date")
    return {tuple(r) for r in cases.trace_cases(df, school, **options).collect()}


def test_each_kind_of_case(spark, school):
    student, teacher, level = (10, 1, None, DAY), (11, 90, None, DAY), (12, None, 8, DAY)
    # 3 shared the room, 2 was absent, 7 has left, 4 took the same bus the day before.
    assert trace(spark, school, [student]) == {(10, DAY, 3), (10, dt.date(2024, 3, 12), 4)}
    # The teacher is responsible for D. 5 sits in the same room, but in year 12 and supervised study.
    assert trace(spark, school, [teacher]) == {(11, DAY, 6)}
    assert trace(spark, school, [level]) == {(12, DAY, 1), (12, DAY, 3)}
    together = trace(spark, school, [student, teacher, level])
    assert together == {(10, DAY, 3), (10, dt.date(2024, 3, 12), 4), (11, DAY, 6), (12, DAY, 3)}  # 1 is isolated already


def test_isolation_ends_after_ten_days(spark, school):
    level = (12, None, 8, DAY)
    for days, isolated in ((0, True), (10, True), (11, False), (-1, False)):
        got = trace(spark, school, [level, (1, 3, None, DAY - dt.timedelta(days=days))])
        assert ((12, DAY, 3) not in got) == isolated


def test_periods_changed_by_hand(spark, school):
    def slot(period, code):
        return spark.createDataFrame([(10, DAY, period, code)], "case_id long, class_date date, period_number int, class_code string")

    got = trace(spark, school, [(10, 1, None, DAY)], removed=slot(2, "B"), added=slot(3, "C"))
    assert got == {(10, DAY, 4), (10, dt.date(2024, 3, 12), 4)}


def test_a_rerun_logs_nothing_new(spark, sf_small, tmp_path):
    t, folder = Tables(spark, sf_small), str(tmp_path)
    contacts = cases.trace_cases(t.positive_cases, t).cache()
    half = contacts.filter("case_id % 2 = 0")
    first = cases.record_trace(half, t, folder).count()
    assert 0 < first == half.count()
    assert cases.record_trace(contacts, t, folder).count() == contacts.count() - first
    assert cases.record_trace(contacts, t, folder).count() == 0


def test_one_report_for_each_case(spark, tmp_path):
    # Made-up names and addresses for the test.
    rows = [(1, "b@x", 'Ann "Al" Lee', "Cy, Di"), (1, "a@x", " Bo", "Cy\nDi"), (2, "c@x", "", None), (1, "d@x", "Bo", "Al")]
    df = spark.createDataFrame(rows, "case_id long, contact_email string, parent_names string, student_names string")
    cases.write_csv_per_key(df, str(tmp_path / "out"), "case_id", ["student_names", "parent_names"])
    for case in (1, 2):
        file, = glob.glob(f"{tmp_path}/out/case_id={case}/part-*.csv")
        got = list(csv.reader(open(file, encoding="utf-8", newline="")))
        mine = sorted((r[1:] for r in rows if r[0] == case), key=lambda r: (r[2] or "", r[1]))
        assert got == [["contact_email", "parent_names", "student_names"], *[[v or "" for v in r] for r in mine]]


def test_latest_case(spark, sf_small, tmp_path):
    got = cases.latest_case_job(spark, sf_small, str(tmp_path))
    last = Tables(spark, sf_small).positive_cases.orderBy("entered_ts", ascending=False).first().case_id
    assert {r.case_id for r in got.collect()} <= {last}
    assert [r.case_id for r in spark.read.parquet(f"{tmp_path}/case_log").collect()] == [last]


def test_memberships_are_not_copied_to_every_machine(spark, sf_small):
    t = Tables(spark, sf_small)
    assert "stop_date" not in copied_to_all(cases.parents_to_notify(cases.trace_cases(t.positive_cases, t), t))
