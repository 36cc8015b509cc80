"""Table maintenance on immutable snapshots.

Each operator takes the current snapshot and the incoming rows and returns
the next snapshot (and, where useful, the changed rows). The caller writes
the next snapshot to a new location; nothing is rewritten in place, so a
failed run leaves the previous snapshot intact and a rerun is idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keyed upsert: for keys in both, ``columns`` take the source values
    (NULLs included); other columns keep the target's. Source keys not in the
    target are inserted whole. Keys must be unique on each side."""
    src = source.select(*target.columns).withColumn("_src", F.lit(True))
    tgt = target.withColumn("_tgt", F.lit(True))
    j = tgt.alias("t").join(src.alias("s"), keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("s._src"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._tgt"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return j.select(*out)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct source keys not in the target, compared null-safely."""
    new = source.select(*keys).distinct().alias("n")
    old = target.select(*keys).alias("t")
    cond = [F.col(f"n.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    return new.join(old, cond, "left_anti")


def append_numbered(target: DataFrame, new_keys: DataFrame, seq: str) -> DataFrame:
    """New rows numbered contiguously after the target's greatest ``seq``.

    Distributed numbering: each row's position inside its partition comes
    from ``monotonically_increasing_id`` and each partition's offset from a
    table of per-partition counts (one row per partition), so no task sees
    more than its own partition.
    """
    top = target.agg(F.coalesce(F.max(seq), F.lit(0)).alias("_top"))
    tagged = (new_keys.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid").crossJoin(F.broadcast(top))
            .select(*new_keys.columns, (F.col("_top") + F.col("_off") + pos + 1).cast("bigint").alias(seq)))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``df`` without the rows for which ``condition`` is true; rows for which it is unknown (NULL) stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def exclude_values(df: DataFrame, column: str, excluded: DataFrame) -> DataFrame:
    """The rows whose ``column`` is surely not among the values of ``excluded`` (its first column).

    A missing value on either side could be any value: one in ``excluded`` leaves no row at
    all, and rows without a value go unless ``excluded`` is empty. Neither side is gathered
    in one place; only two counts are.
    """
    values = excluded.select(F.col(excluded.columns[0]).alias("_excluded"))
    state = values.agg(F.count("*").alias("_n"), F.count_if(F.col("_excluded").isNull()).alias("_unknown"))
    certain = (F.col("_n") == 0) | ((F.col("_unknown") == 0) & F.col(column).isNotNull())
    return (df.join(values, F.col(column) == F.col("_excluded"), "left_anti")
            .crossJoin(F.broadcast(state)).filter(certain).drop("_n", "_unknown"))


def suppress_recent(candidates: DataFrame, log: DataFrame, key: str, date_col: str, as_of, days: int = 10) -> DataFrame:
    """Candidates without a log row dated within ``days`` days up to ``as_of``."""
    recent = log.filter((F.col(date_col) <= F.lit(as_of))
                        & (F.datediff(F.lit(as_of), F.col(date_col)) <= days)).select(key).distinct()
    return candidates.join(recent, key, "left_anti")


def apply_overrides(contacts: DataFrame, additions: DataFrame, removals: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(adjusted set, audit rows): removals leave, additions join (an addition
    wins over a removal); audit rows are 'added' for additions not already in
    the set and 'removed' for removals that were in it and not added."""
    c = contacts.select(key).distinct()
    a = additions.select(key).distinct()
    r = removals.select(key).distinct()
    adjusted = c.join(r, key, "left_anti").unionByName(a).distinct()
    added = a.join(c, key, "left_anti").withColumn("action", F.lit("added"))
    removed = r.join(c, key, "left_semi").join(a, key, "left_anti").withColumn("action", F.lit("removed"))
    return adjusted, added.unionByName(removed)


def append_once(rows: DataFrame, path: str, keys: list[str], by: str) -> DataFrame:
    """Append the distinct ``keys`` of ``rows`` that the log at ``path`` doesn't hold yet, and return them.

    Missing values equal each other. The log is partitioned by the date ``by``, so only the
    days of ``rows`` are read. It is created when missing; a run that fails adds nothing.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    new = rows.select(*keys).distinct()
    stored = new.limit(0).withColumn("run", F.lit(run))
    stored.write.mode("ignore").partitionBy(by).parquet(path)
    log = spark.read.schema(stored.schema).parquet(path)
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"log.{k}")) for k in keys]
    missing = new.alias("new").join(log.alias("log"), same, "left_anti").withColumn("run", F.lit(run))
    missing.repartition(by).write.mode("append").partitionBy(by).parquet(path)
    return spark.read.schema(stored.schema).parquet(path).filter(F.col("run") == run).select(*keys)
