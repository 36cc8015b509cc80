"""The hash tree: balance, movement after a change of weights, and places within shards."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.llm import sharding


def shards_of(spark, tree, rows=20_000):
    return [r[0] for r in spark.range(rows).select(sharding.choose_shard(F.col("id"), tree)).collect()]


def test_weights_decide_the_shares(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 3.0}, "a2": {2: 2.0}}, "b": {"b1": {3: 4.0, 4: 0.0}}}
    got = Counter(shards_of(spark, tree))
    for shard, weight in {0: 1, 1: 3, 2: 2, 3: 4}.items():
        assert got[shard] == pytest.approx(20_000 * weight / 10, rel=0.1)
    assert got[4] == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    for shard in (8, 9, 10):
        grown = sharding.with_shard(tree)
        moved = [(a, b) for a, b in zip(shards_of(spark, tree), shards_of(spark, grown)) if a != b]
        assert {b for _, b in moved} == {shard}
        assert len(moved) == pytest.approx(20_000 / (shard + 1), rel=0.1)
        tree = grown


def test_a_changed_weight_moves_rows_only_across_its_own_subtrees(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 1.0}, "a2": {2: 1.0, 3: 1.0}}, "b": {"b1": {4: 1.0, 5: 1.0}, "b2": {6: 1.0}}}
    heavier = {**tree, "a": {**tree["a"], "a1": {0: 2.0, 1: 1.0}}}
    moved = {(a, b) for a, b in zip(shards_of(spark, tree), shards_of(spark, heavier)) if a != b}
    assert moved and all(b <= 3 for _, b in moved)  # nothing moves within or into region b
    assert all(b == 0 for a, b in moved if a <= 1) and all(b <= 1 for a, b in moved if a in (2, 3))


def test_slots_have_no_gaps(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 2)
    tree = sharding.even_tree(3)
    rows = odd_docs.unionByName(spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit("ü").alias("text"), F.lit("h").alias("hash"), F.lit(1).alias("row"), F.lit(1).alias("n_chars")))
    got = sharding.assign_shards(rows, tree, grown=sharding.with_shard(tree)).collect()
    assert len(got) == 511
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in rows.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    empty = sharding.assign_shards(no_docs, tree)
    assert empty.count() == 0 and empty.schema["slot"].dataType.simpleString() == "bigint"


def test_written_shards_hold_every_row(spark, odd_docs, tmp_path):
    tree = sharding.even_tree(4)
    sharding.write_shards(odd_docs, str(tmp_path / "out"), tree, shard_col="row")
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(r.doc_id for r in back.collect()) == Counter(r.doc_id for r in odd_docs.collect())
    assert back.filter(F.col("row") != sharding.choose_shard(F.col("doc_id"), tree)).count() == 0


def test_a_tree_without_weight_is_refused(spark):
    with pytest.raises(ValueError):
        sharding.choose_shard(F.lit(1), {"a": {"b": {0: 0.0}}})
