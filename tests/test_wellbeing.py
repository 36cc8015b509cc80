"""The wellbeing monitor: against SQL on stored tables, and on worked series."""

from __future__ import annotations

import pytest

from campusflow.plans import wellbeing
from tests.oracle import assert_same_rows
from tests.plans import copied_to_all, plan_lines


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(wellbeing.student_wellbeing_monitor_job(spark, root), root, wellbeing.WELLBEING_SQL) > 0


def test_attendance_is_one_more_category(spark):
    rates = spark.createDataFrame([(1, 2024, 1, 3, 2), (2, 2024, 1, 8, 8)], "student_id long, file_year int, term int, expected long, attended long")
    assert {tuple(r) for r in wellbeing.attendance_averages(rates).collect()} == {
        (1, 2024, 1, "Attendance", 66.67), (2, 2024, 1, "Attendance", 100.0)}


def test_flags_of_worked_series(spark):
    terms = [(2022 + i // 4, 1 + i % 4) for i in range(8)]
    series = {(1, "Attendance"): [97, 98, 96, 98, 97, 96, 98, 60],  # stays away in the last term
              (2, "Attendance"): [100] * 8,  # never changes
              (3, "Grade"): [60, 62, 61, 63, 62, 64, 63, 30], (3, "Attendance"): [95, 96] * 4}
    rows = [(s, y, t, c, float(v)) for (s, c), values in series.items() for (y, t), v in zip(terms, values)]
    years = spark.createDataFrame([(1, 2023, "ACT"), (2, 2023, "ACT"), (3, 2023, "LEF")], "student_id long, file_year int, status string")
    averages = spark.createDataFrame(rows, "student_id long, file_year int, term int, category string, avg_score double")
    got = {(r.student_id, r.category): r for r in wellbeing.wellbeing_flags(averages, years, 2023, 4).collect()}
    assert got[1, "Attendance"].margin_flag == "LOW" and got[1, "Attendance"].n_low == 1
    assert all(student != 3 for student, _ in got)  # has left, but counts for the percentiles
    flat = got.get((2, "Attendance"))
    assert flat is None or (flat.beta == 0 and flat.margin_flag is None)


def test_memberships_are_not_copied_to_every_machine(spark, sf_small):
    assert "stop_date" not in copied_to_all(wellbeing.student_wellbeing_monitor_job(spark, sf_small))


def test_tables_are_not_read_again_for_every_use_of_the_series(spark, sf_small):
    steps = [step for _, step in plan_lines(wellbeing.student_wellbeing_monitor_job(spark, sf_small))]
    assert sum("FileScan" in step for step in steps) == 1  # the students' years
