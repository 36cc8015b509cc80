"""Calendars: spines, attributes, the in-session flag and slot labels."""

from __future__ import annotations

import datetime as dt

import pytest

from campusflow.plans import calendars
from tests.oracle import assert_same_rows

CASES = [
    (calendars.school_day_spine_job, calendars.SCHOOL_DAY_SPINE_SQL),
    (calendars.academic_calendar_attributes_job, calendars.ACADEMIC_CALENDAR_ATTRIBUTES_SQL),
    (calendars.attendance_calendar_job, calendars.ATTENDANCE_CALENDAR_SQL),
    (calendars.slot_time_labels_job, calendars.SLOT_TIME_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert assert_same_rows(job(spark, sf_mid), sf_mid, sql) > 0


def test_spine_forms(spark):
    one = calendars.school_day_spine(spark, dt.date(2024, 3, 3), dt.date(2024, 3, 3)).collect()
    assert [(r.day_date, r.day_number) for r in one] == [(dt.date(2024, 3, 3), 0)]
    by_anchor = calendars.school_day_spine(spark, anchor=dt.date(2024, 3, 9), days=7)
    assert by_anchor.count() == 7
    assert min(r.day_date for r in by_anchor.collect()) == dt.date(2024, 3, 3)
    with pytest.raises(ValueError):
        calendars.school_day_spine(spark)
    with pytest.raises(ValueError):
        calendars.school_day_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 2), anchor=dt.date(2024, 1, 2), days=1)


def test_attendance_state(spark):
    rows = [(1, "calendar", dt.date(2024, 1, 29), "T1_D1"), (2, "calendar", dt.date(2024, 2, 1), "PH_D0"),
            (3, "calendar", dt.date(2024, 2, 1), "PH_D1"), (4, "calendar", dt.date(2024, 2, 3), "PH_D1"),
            (5, "calendar", dt.date(2024, 2, 6), "EVT")]
    log = spark.createDataFrame(rows, "log_seq long, kind string, log_date date, calendar_code string")
    out = {r.day_date: r for r in calendars.attendance_calendar(spark, log, dt.date(2024, 1, 28),
                                                                 dt.date(2024, 2, 7)).collect()}
    assert out[dt.date(2024, 1, 28)].attendance == 0          # Sunday
    assert out[dt.date(2024, 1, 29)].attendance == 1
    assert out[dt.date(2024, 2, 1)].attendance == 0           # off wins on the same date
    assert out[dt.date(2024, 2, 2)].attendance == 0
    assert out[dt.date(2024, 2, 3)].attendance == 0           # Saturday marker sets the state
    assert out[dt.date(2024, 2, 5)].attendance == 1
    assert out[dt.date(2024, 2, 1)].calendar_codes == ["PH_D0", "PH_D1"]
    assert out[dt.date(2024, 2, 7)].calendar_codes == []
