"""Trend models: worked examples and agreement with independent SQL."""

from __future__ import annotations

import numpy as np
import pytest
from campusflow.plans import trends
from tests.oracle import assert_same_rows

CASES = [
    (trends.grading_scale_normalize_job, trends.GRADING_SCALE_NORMALIZE_SQL),
    (trends.valid_results_filter_job, trends.VALID_RESULTS_SQL),
    (trends.results_through_period_job, trends.RESULTS_THROUGH_PERIOD_SQL),
    (trends.category_average_with_overall_job, trends.CATEGORY_AVERAGE_SQL),
    (trends.dense_term_series_job, trends.DENSE_TERM_SERIES_SQL),
    (trends.linear_model_per_key_job, trends.LINEAR_MODEL_PER_KEY_SQL),
    (trends.prediction_interval_flags_job, trends.PREDICTION_INTERVAL_FLAGS_SQL),
    (trends.slope_percentile_flags_job, trends.SLOPE_PERCENTILE_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert assert_same_rows(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_trend_flags_of_worked_series(spark):
    # Seven-point grades of made-up students: 1 drops at the end, 2 climbs, 3 has left, 4 has too few terms.
    series = {1: "5656565" + "1", 2: "11223344", 3: "77665544", 4: "555"}
    rows = [(s * 100 + i, s, 2022 + i // 4, 1 + i % 4, 9, "$MYPGrade", grade)
            for s, grades in series.items() for i, grade in enumerate(grades, 8 - len(grades))]
    results = spark.createDataFrame(rows, "result_seq long, student_id long, file_year int, term int, class_year_level int, "
                                          "result_type string, result string")
    years = spark.createDataFrame([(s, 2023, 9, "LEF" if s == 3 else "ACT") for s in series],
                                  "student_id long, file_year int, year_level int, status string")
    got = {(r.student_id, r.category): r for r in trends.trend_flags(results, years, 2023, 4).collect()}
    assert set(got) == {(s, c) for s in (1, 2) for c in ("Grade", "Overall")}
    dropped, climbing = got[1, "Grade"], got[2, "Grade"]
    assert (dropped.actual, dropped.margin_flag, dropped.trend_flag) == (0.0, "LOW", "LOW")
    line = np.polyfit(range(25, 32), [0, 0, 16.6, 16.6, 33.3, 33.3, 49.9], 1)
    assert (climbing.n, climbing.beta, climbing.trend_flag) == (7, pytest.approx(line[0], abs=0.01), "HIGH")
    assert climbing.margin_flag is None and climbing.lower < 49.9 < climbing.upper

    one = trends.trend_flags(results, years, 2023, 4, entity=2)  # percentiles still come from everyone
    assert {tuple(r) for r in one.collect()} == {tuple(r) for k, r in got.items() if k[0] == 2}
    detail = trends.trend_flags(results, years, 2023, 4, entity=2, detailed=True).filter("category = 'Grade'").orderBy("x").collect()
    assert [r.x for r in detail] == list(range(1, 33)) and {r.beta for r in detail} == {climbing.beta}
    assert [r.avg_score for r in detail] == [None] * 24 + [0.0, 0.0, 16.6, 16.6, 33.3, 33.3, 49.9, 49.9]
