"""Documents dealt to shards by a hash tree of regions, racks and shards.

A document descends the tree. At each level every child draws a number from the
hash of the document's id and the child's name; a child of twice the weight wins
twice as often. A draw depends on nothing but that child, so when weights change
inside one rack, documents only move into or out of the region and rack whose
weight changed, and all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from campusflow.llm.common import staged

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Slots are counted in blocks of up to 2**16 stored rows.
BLOCK_BITS = 16


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region{rack // racks_per_region}", {})
        region.setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own.

    No weight of the earlier regions changes, so documents move into the new
    shard only. In an existing rack it would also draw documents to its neighbours.
    """
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"region of shard {shard}": {f"rack of shard {shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def choose_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` reaches in ``tree``. Children without weight get nothing."""
    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a weight above 0")
    return _descend(key, tree, "")


def _descend(key: Column, node: dict, path: str) -> Column:
    children = {name: child for name, child in node.items() if _weight(child) > 0}
    draws = []
    for i, (name, child) in enumerate(children.items()):
        # The smallest of exponential draws whose rates are the weights.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        draw = -F.ln((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(_weight(child)))
        draws.append(F.struct(draw.alias("draw"), F.lit(i if isinstance(child, dict) else name).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    below = [_descend(key, child, f"{path}/{name}") for name, child in children.items() if isinstance(child, dict)]
    if not below:
        return winner
    chosen = below[-1]
    for i, shard in enumerate(below[:-1]):
        chosen = F.when(winner == i, shard).otherwise(chosen)
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text",
                  grown: Tree | None = None) -> DataFrame:
    """One row per document: its shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and 1 for its end), text_crc32,
    shard, slot (0, 1, 2... within each shard) and grown_shard, the shard under the
    tree ``grown`` (null without one). Only the id and the tree decide the shard, so
    rows that share an id, or have none, share a shard. A null text has the size 1
    and the checksum of an empty one. Other columns of ``docs`` are not read.

    Slots are counted in blocks of stored rows: however many documents a shard
    gets, no task numbers more than one block of them at a time.
    """
    key = docs[f"`{id_col}`"]
    text = F.coalesce(docs[f"`{text_col}`"], F.lit("")).cast("binary")
    row = F.monotonically_increasing_id()
    placed = staged(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        choose_shard(key, tree).alias("shard"), (choose_shard(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        row.alias("row")), "placed")
    placed = placed.withColumn("block", F.shiftright("row", BLOCK_BITS))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
               .select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return (placed.withColumn("place", place).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, tree: Tree, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Store ``docs`` below ``path``, one folder for each shard, without a shuffle.

    A column of ``docs`` named ``shard_col`` is replaced.
    """
    docs.withColumn(shard_col, choose_shard(docs[f"`{id_col}`"], tree)).write.partitionBy(shard_col).parquet(path)
