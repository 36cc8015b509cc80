"""Timetables on dates, presence, missing rolls and reminders."""

from __future__ import annotations

import datetime as dt

import pytest

from campusflow.plans import attendance, schedule
from tests.oracle import assert_same_rows
from tests.plans import copied_to_all

CASES = [
    (schedule.schedule_expansion_job, schedule.SCHEDULE_EXPANSION_SQL),
    (schedule.class_spans_daily_job, schedule.CLASS_SPANS_DAILY_SQL),
    (schedule.class_spans_envelope_job, schedule.CLASS_SPANS_ENVELOPE_SQL),
    (schedule.current_class_memberships_job, schedule.CURRENT_CLASS_MEMBERSHIPS_SQL),
    (schedule.current_absence_events_job, schedule.CURRENT_ABSENCE_EVENTS_SQL),
    (schedule.daily_absence_summary_job, schedule.DAILY_ABSENCE_SUMMARY_SQL),
    (schedule.student_presence_by_period_job, schedule.STUDENT_PRESENCE_BY_PERIOD_SQL),
    (schedule.missing_class_rolls_job, schedule.MISSING_CLASS_ROLLS_SQL),
    (schedule.roll_reminders_pending_job, schedule.ROLL_REMINDERS_PENDING_SQL),
    (schedule.events_within_class_spans_job, schedule.EVENTS_WITHIN_CLASS_SPANS_SQL),
    (schedule.staff_identity_resolution_job, schedule.STAFF_IDENTITY_RESOLUTION_SQL),
    (schedule.school_level_classification_job, schedule.SCHOOL_LEVEL_CLASSIFICATION_SQL),
    (schedule.enrollment_status_job, schedule.ENROLLMENT_STATUS_SQL),
    (schedule.class_role_roster_job, schedule.CLASS_ROLE_ROSTER_SQL),
    (schedule.roll_completion_rates_job, schedule.ROLL_COMPLETION_RATES_SQL),
    (attendance.student_attendance_rates_job, attendance.STUDENT_ATTENDANCE_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    n = assert_same_rows(job(spark, sf_mid), sf_mid, sql)
    # One day's reminders can be empty at this scale; every other job has rows.
    assert n > 0 or job is schedule.roll_reminders_pending_job


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def _timetable(spark, rows):
    return spark.createDataFrame(
        [(i, 2024, 1, 3, p, c, 7, "R1", 3600 * (8 + p), 3600 * (8 + p) + 3000, True) for i, (p, c) in enumerate(rows)],
        "timetable_seq long, file_year int, file_semester int, day_number int, period_number int, class_code string,"
        " staff_id long, room string, time_from int, time_to int, attendance_flag boolean")


def test_spans_islands_and_envelope(spark):
    tt = _timetable(spark, [(1, "A"), (3, "A"), (4, "A"), (1, "B"), (2, "B"), (5, "B"), (6, "B"), (2, "B")])
    day = dt.date(2024, 3, 13)  # a Wednesday
    isl = sorted((r.class_code, r.first_period, r.last_period) for r in schedule.class_spans(spark, tt, day).collect())
    assert isl == [("A", 1, 1), ("A", 3, 4), ("B", 1, 2), ("B", 5, 6)]
    env = sorted((r.class_code, r.first_period, r.last_period)
                 for r in schedule.class_spans(spark, tt, day, mode="envelope").collect())
    assert env == [("A", 1, 4), ("B", 1, 6)]
    first = [r for r in schedule.class_spans(spark, tt, day).collect() if r.first_period == 3][0]
    assert first.start_ts == dt.datetime(2024, 3, 13, 11, 0) and first.end_ts == dt.datetime(2024, 3, 13, 12, 50)


def test_one_present_student_keeps_the_class(spark):
    day = dt.datetime(2024, 3, 13, 13, 0)
    tt = _timetable(spark, [(1, "07MAT01A"), (2, "07MAT01A")])
    sc = spark.createDataFrame([(1, 2024, 1, "07MAT01A", None, None), (2, 2024, 1, "07MAT01A", None, None)],
                               "student_id long, file_year int, file_semester int, class_code string,"
                               " start_date date, stop_date date")
    ev_schema = ("event_seq long, student_id long, event_date date, event_time int, event_type string,"
                 " in_out string, superseded_by long")
    log = spark.createDataFrame([], "log_seq long, kind string, log_date date, period_number int, class_code string")
    both_away = spark.createDataFrame([(1, 1, day.date(), None, "AllDayAbsence", None, None),
                                       (2, 2, day.date(), 8 * 3600, "SignOut", "Out", None)], ev_schema)
    assert schedule.missing_rolls(spark, tt, sc, both_away, log, day).count() == 0
    one_back = spark.createDataFrame([(1, 1, day.date(), None, "AllDayAbsence", None, None),
                                      (2, 2, day.date(), 8 * 3600, "SignOut", "Out", 3),
                                      (3, 2, day.date(), 8 * 3600, "Late", "In", None)], ev_schema)
    assert schedule.missing_rolls(spark, tt, sc, one_back, log, day).count() == 1


def test_attendance_rate_of_a_late_student(spark):
    first, last = dt.date(2024, 3, 13), dt.date(2024, 3, 20)  # Wednesdays
    tt = _timetable(spark, [(1, "A"), (2, "A")])
    sc = spark.createDataFrame([(1, 2024, 1, "A", dt.date(2024, 1, 1), None), (1, 2024, 1, "A", dt.date(2024, 2, 1), None),
                                (2, 2024, 1, "A", dt.date(2024, 1, 1), first)],
                               "student_id long, file_year int, file_semester int, class_code string, start_date date, stop_date date")
    years = spark.createDataFrame([(1, 2024, 9)], "student_id long, file_year int, year_level int")
    events = spark.createDataFrame([(1, first, 10 * 3600, "SignIn", None)],
                                   "student_id long, event_date date, event_time int, event_type string, superseded_by long")
    log = spark.createDataFrame([("calendar", first, None, None, "W_D1"), ("calendar", first, None, None, "$T2_W1"),
                                 ("cancellation", last, 2, "A", None)],
                                "kind string, log_date date, period_number int, class_code string, calendar_code string")
    rows = attendance.attendance_rates(spark, tt, sc, years, events, log).collect()
    assert [tuple(r) for r in rows] == [(1, 2024, 2, 3, 2, pytest.approx(2 / 3))]
    assert attendance.attendance_rates(spark, tt, sc, years, events, log.limit(0)).count() == 0


def test_memberships_are_not_copied_to_every_machine(spark, sf_small):
    copied = copied_to_all(attendance.student_attendance_rates_job(spark, sf_small))
    assert "log_date" in copied or "class_date" in copied  # the days are few
    assert "stop_date" not in copied and "year_level" not in copied
