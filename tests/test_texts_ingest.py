"""Code parts, splitting, validated ingestion and approximate quantiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusflow.plans import ingest, texts, trends
from campusflow.sources.tables import Tables
from tests.oracle import assert_same_rows, duckdb_rows
from tests.plans import plan_lines

CASES = [
    (texts.class_code_parts_job, texts.CLASS_CODE_PARTS_SQL),
    (texts.split_to_rows_job, texts.SPLIT_TO_ROWS_SQL),
    (ingest.results_ingest_validate_job, ingest.RESULTS_INGEST_VALIDATE_SQL),
    (ingest.absence_events_ingest_job, ingest.ABSENCE_EVENTS_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_split_keeps_empty_pieces_and_literal_delimiters(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "a,,b"), (2, None), (3, "x&<y&<"), (4, "p.q")], "k long, t string")
    got = sorted(tuple(r) for r in texts.split_to_rows(df, "k", "t", ",").collect())
    assert (1, 1, "a") in got and (1, 2, "") in got and (1, 3, "b") in got and not [g for g in got if g[0] == 2]
    amp = sorted(tuple(r) for r in texts.split_to_rows(df.filter("k = 3"), "k", "t", "&<").collect())
    assert amp == [(3, 1, "x"), (3, 2, "y"), (3, 3, "")]
    dot = sorted(tuple(r) for r in texts.split_to_rows(df.filter("k = 4"), "k", "t", ".").collect())
    assert dot == [(4, 1, "p"), (4, 2, "q")]


def test_quantiles_within_rank_error(spark, sf_mid):
    out = {(r.result_type, r.file_year, r.term): r for r in trends.approx_score_quantiles_job(spark, sf_mid).collect()}
    scored = trends.normalize_scores(spark.read.parquet(f"{sf_mid}/results.parquet")).filter("score IS NOT NULL")
    groups = scored.groupBy("result_type", "file_year", "term").agg(
        F.sort_array(F.collect_list(F.col("score").cast("double"))).alias("v")).collect()
    assert groups and len(groups) == len(out)
    for g in groups:
        r = out[(g.result_type, g.file_year, g.term)]
        n = len(g.v)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            ranks = [i for i, v in enumerate(g.v) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_results_are_dealt_out_before_copies_are_dropped(spark, sf_small):
    steps = [step for _, step in plan_lines(ingest.validate_results(Tables(spark, sf_small).results))]
    spread = next(i for i, s in enumerate(steps) if s.startswith("Exchange hashpartitioning(result_seq"))
    assert any("Aggregate" in s for s in steps[:spread]) and not any("Aggregate" in s for s in steps[spread:])
