"""Rows at the edge of a rule: flat series, missing times, addresses without a country, long chains."""

from __future__ import annotations

import datetime as dt

from campusflow.operators.graph import connected_components
from campusflow.plans import households, schedule
from pyspark.sql import functions as F


def test_valid_address_without_country_ignores_the_spouse(spark):
    address = "struct<valid_flag:boolean,country_code:string>"
    people = spark.createDataFrame([(1, 2, (True, None)), (2, 1, (True, "NZ")), (3, 2, (False, "AU")), (4, None, None)],
                                   f"person_id long, spouse_id long, address {address}")
    assert {r.person_id: r.country for r in households.address_countries(people).collect()} == {1: None, 4: None}


def test_sign_in_without_time_keeps_the_student(spark):
    day = dt.date(2024, 8, 5)
    timetable = spark.createDataFrame([(1, 2024, 2, 1, 2, "10XYZ1", 7, "R1", 32400, 36000, True)],
                                      "timetable_seq long, file_year int, file_semester int, day_number int, period_number int,"
                                      " class_code string, staff_id long, room string, time_from int, time_to int, attendance_flag boolean")
    classes = spark.createDataFrame([(s, 2024, 2, "A", "s", "10XYZ1", True, dt.date(2024, 7, 1), None) for s in (1, 2)],
                                    "student_id long, file_year int, file_semester int, file_type string, campus string,"
                                    " class_code string, assessable_flag boolean, start_date date, stop_date date")
    events = spark.createDataFrame([(1, 1, day, None, "SignIn", "In", None), (2, 2, day, 40000, "SignIn", "In", None)],
                                   "event_seq long, student_id long, event_date date, event_time int, event_type string,"
                                   " in_out string, superseded_by long")
    years = spark.createDataFrame([(1, 2024, 10, "ACT"), (2, 2024, 10, "ACT")],
                                  "student_id long, file_year int, year_level int, status string")
    present = schedule.presence_by_period(spark, timetable, classes, events, years, day)
    assert [r.student_id for r in present.collect()] == [1]


def test_chain_of_a_thousand_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 1001)]


def test_reminders_are_issued_once(spark, tmp_path):
    day = dt.date(2024, 8, 5)
    missing = spark.createDataFrame(
        [(day, "10XYZ1", 2, 3, 7, dt.datetime(2024, 8, 5, 9), dt.datetime(2024, 8, 5, 11))],
        "class_date date, class_code string, first_period int, last_period int, staff_id long, start_ts timestamp, end_ts timestamp")
    missing = missing.select(*schedule.SPAN_COLUMNS, *[c for c in missing.columns if c not in schedule.SPAN_COLUMNS])
    log = spark.createDataFrame([], "kind string, log_date date, class_code string, period_number int, teacher_code string,"
                                    " relief_teacher_code string")
    people = spark.createDataFrame([(7, "ABC", True)], "person_id long, staff_code string, staff_active boolean")
    path = str(tmp_path / "log")
    assert schedule.issue_reminders(missing, log, people, path).count() == 2
    assert schedule.issue_reminders(missing, log, people, path).count() == 0
