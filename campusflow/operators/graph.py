"""Connected components over an undirected edge list.

Alternating large-star and small-star steps: every node hands its larger
neighbours, then its smaller ones, to the least node it knows, until each
component is a star around its least node. The number of rounds grows with the
logarithm of a component's length, so long chains need few of them.

A step is one aggregation (combined before the shuffle, so a hub does not
gather its neighbours in one task) and one join that adaptive execution can
split. Each round is written to the session's shared checkpoint folder; a lost
executor repeats that round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from campusflow.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.filter(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """``a`` is the larger end of every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter(F.col("a") != F.col("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the least node id in the component."""
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = ends.checkpoint()
    stars = ends.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
