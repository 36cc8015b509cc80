"""The prefix trie of conversations: which openings are shared, and what sharing saves.

Conversations that start with the same turns share a path of nodes. The trie is
built in bursts. Every conversation waits in a container under the trie's root;
a container that holds too many turns bursts: the turns that all its
conversations share become a trie head, and its conversations move to new
containers by their next turn. The remaining containers are small. Each is
sorted and swept once into its nodes, many containers side by side, and the
totals of the heads are added up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campusflow.llm.common import ship_package, staged

#: A container with more turns than this bursts, unless one conversation fills it.
CONTAINER_TURNS = 2_000
#: Range of conversation ids that travel in one row to the task that hashes them.
PACKED_IDS = 512
ID_BYTES = 16

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
_PATHS = "conv_id long, n_convs long, ends_sha256 string, path binary, sizes array<int>"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per conversation: ``path``, a 16-byte digest of role and text for each turn
    in order, and ``sizes``, the code points of each text.

    Turns are ordered by their number, null first, then by role and a digest. A null role
    or text counts as empty; rows without a conversation id are left out. Only digests
    are gathered, so a conversation takes 20 bytes a turn.
    """
    role, text = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(turns[f"`{conv_col}`"].cast("long").alias("conv_id"), F.struct(
        turns[f"`{turn_col}`"].alias("turn"), role.alias("role"),
        F.md5(F.concat_ws(":", F.char_length(role), role, text).cast("binary")).alias("id"), F.char_length(text).alias("size")).alias("t"))
    return (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.size").alias("sizes")))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conversation, how many it has, and the
    SHA-256 of their ids, ascending and joined by commas.

    Ids are first joined in ranges, so the task that hashes a very common path reads
    few rows, one after another, and never holds all ids.
    """
    packed = (paths.groupBy(F.sha2("path", 256).alias("key"), F.floor(F.col("conv_id") / PACKED_IDS).alias("range"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
              .select("key", "range", F.col("ids")[0].alias("conv_id"), F.size("ids").alias("n"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "path", "sizes"))

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        sha, n = hashlib.sha256(first["ids"].encode()), first["n"]
        for row in rows:
            sha.update(b"," + row["ids"].encode())
            n += row["n"]
        yield {**first, "n_convs": n, "ends_sha256": sha.hexdigest()}

    return _map_groups(packed, "key", "range", digest, _PATHS)


def _map_groups(df: DataFrame, key: str, order: str, function: Callable[[Iterator[dict]], Iterable[dict]], returns: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, which it reads one by one in order."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 1000) for row in batch.slice(start, 1000).to_pylist())
        made = (new for _, group in groupby(rows, itemgetter(key)) for new in function(group))
        while held := list(islice(made, 5000)):
            yield pa.RecordBatch.from_pylist(held, schema)

    return df.repartition(key).sortWithinPartitions(key, order).mapInArrow(run, returns)


def _start(depth: Column) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(F.col("path"), F.lit(1), depth * ID_BYTES)


def _shared_turns(a: str, b: str) -> Column:
    """How many turns two paths share from their start."""
    turn = f"substring({{}}, {ID_BYTES} * i + 1, {ID_BYTES})"
    return F.expr(f"array_position(transform(sequence(0, length({a}) div {ID_BYTES}), "
                  f"i -> {turn.format(a)} = {turn.format(b)} and length({turn.format(a)}) > 0), false) - 1").cast("int")


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Deal paths to containers of at most ``limit`` turns.

    Returns the paths with their container (``box``), the depth of its first node
    (``top``) and the head above it; the heads of each burst, each a run of nodes from
    depth ``top`` to ``branch``; and the paths that end at a head.
    """
    spark = paths.sparkSession
    heads = [spark.createDataFrame([("", None, 0, 0, [])], "head string, above string, top int, branch int, sizes array<int>")]
    ended = [paths.filter(F.size("sizes") == 0).withColumn("head", F.lit(""))]
    waiting = paths.filter(F.size("sizes") > 0).withColumns({"head": F.lit(""), "top": F.lit(1)})
    settled = []
    while True:
        waiting = waiting.withColumn("box", F.sha2(_start(F.col("top")), 256))
        full = staged(waiting.groupBy("box").agg(F.count("*").alias("n"), F.sum(F.size("sizes")).alias("turns"))
                      .filter((F.col("turns") > limit) & (F.col("n") > 1)).select("box"), "full_containers")
        if full.isEmpty():
            settled.append(waiting)
            break
        settled.append(waiting.join(full, "box", "left_anti"))
        moving = waiting.join(full, "box")
        burst = staged(moving.groupBy("box", "head", "top").agg(
            F.min("path").alias("low"), F.max("path").alias("high"), F.min_by("sizes", "path").alias("sizes")).select(
            F.col("box").alias("head"), F.col("head").alias("above"), "top", _shared_turns("low", "high").alias("branch"), "sizes"),
            "trie_heads")
        heads.append(burst)
        moved = staged(moving.drop("head", "top").join(burst.select(F.col("head").alias("box"), "branch"), "box")
                       .withColumnsRenamed({"box": "head"}).withColumn("top", F.col("branch") + 1), "burst_paths")
        ended.append(moved.filter(F.size("sizes") == F.col("branch")).drop("branch", "top"))
        waiting = moved.filter(F.size("sizes") > F.col("branch")).drop("branch")
    return _union(settled), heads, _union(ended)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def sweep(rows: Iterable[dict], top: int) -> list[dict]:
    """The nodes from depth ``top`` on of the paths in ``rows``, which are distinct and in order.

    Parents come before their children. Nodes of depth ``top`` have no parent_conv_id.
    """
    nodes: list[dict] = []
    parents: list[int] = []
    last, branch = b"", []  # the nodes of the path read last, from depth ``top``
    for row in rows:
        path, shared = row["path"], 0
        while shared < len(last) and last[shared:shared + ID_BYTES] == path[shared:shared + ID_BYTES]:
            shared += ID_BYTES
        del branch[max(shared // ID_BYTES - top + 1, 0):]
        for depth in range(top + len(branch), len(path) // ID_BYTES + 1):
            parents.append(branch[-1] if branch else -1)
            branch.append(len(nodes))
            nodes.append({"conv_id": row["conv_id"], "depth": depth, "parent_conv_id": None, "n_convs": 0, "n_children": 0,
                          "n_leaves": 0, "saved_tokens": 0, "ends_sha256": _NO_ENDS, "size": row["sizes"][depth - 1]})
        end = nodes[branch[-1]]
        end["n_convs"], end["ends_sha256"] = row["n_convs"], row["ends_sha256"]
        last = path
    for node, parent in zip(reversed(nodes), reversed(parents)):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if parent >= 0:
            above = nodes[parent]
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                above[total] += node[total]
    for node, parent in zip(nodes, parents):
        if parent >= 0:
            node["parent_conv_id"] = nodes[parent]["conv_id"]
    return nodes


def _sweep_containers(paths: DataFrame) -> DataFrame:
    """The nodes of all containers; the first node of each names its ``head``."""
    def nodes(rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        for node in sweep(chain([first], rows), first["top"]):
            yield {**node, "head": first["head"] if node["depth"] == first["top"] else None}

    return _map_groups(paths, "box", "path", nodes, _NODES + ", head string")


def _head_nodes(heads: list[DataFrame], nodes: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes of all heads, from the last burst up to the root, each with its ``head`` and the head ``above``."""
    totals = [F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
              F.max("ends_sha256").alias("ends_sha256")]
    child = [F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")]
    below = staged(nodes.filter("head is not null").select("head", "conv_id", "n_convs", *child).unionByName(
        ended.select("head", "conv_id", "n_convs", *[F.lit(0).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
                     "ends_sha256")).groupBy("head").agg(*totals), "below_heads")
    made = []
    for level in reversed(heads):
        text = F.aggregate(F.slice("sizes", F.greatest("depth", F.lit(1)), F.col("branch") - F.col("depth") + 1),
                           F.lit(0).cast("long"), lambda total, size: total + size)
        at_branch = F.col("depth") == F.col("branch")
        level = staged(
            level.join(below, "head").withColumn("depth", F.explode(F.sequence("top", "branch"))).select(
                "head", "above", "top", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs",
                F.when(at_branch, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
                F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.when(F.col("branch") > 0, text).otherwise(0)).alias("saved_tokens"),
                F.when(at_branch & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(_NO_ENDS).alias("ends_sha256")),
            "head_nodes")
        made.append(level)
        tops = level.filter("depth = top and above is not null").select(F.col("above").alias("head"), "conv_id", "n_convs", *child)
        below = below.unionByName(tops).groupBy("head").agg(*totals)
    return _union(made)


def conversation_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", members: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node of the conversations' prefix trie.

    A node of depth d stands for a distinct sequence of d turns (role and text) that some
    conversation starts with; the root (depth 0) belongs to all. ``members`` may name, in
    ``conv_col``, conversations that exist without any turn. Turns are ordered and nulls
    treated as in :func:`conversation_paths`; a turn stored twice counts twice. Without
    conversations there is no node.

    Returns conv_id (the smallest conversation through the node), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (code points of text in the node's subtree
    that need not be processed again) and ends_sha256 (of the ids of the conversations
    that end at the node).
    """
    ship_package(turns.sparkSession)
    paths = conversation_paths(turns, conv_col, turn_col, role_col, text_col)
    if members is not None:
        alone = members.select(members[f"`{conv_col}`"].cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        paths = alone.join(paths, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))
    settled, heads, ended = _burst(staged(_distinct_paths(paths), "conversation_paths"), container_turns)
    nodes = staged(_sweep_containers(settled), "trie_nodes")
    top = _head_nodes(heads, nodes, ended)
    above = top.groupBy("head").agg(F.min("conv_id").alias("above_conv_id"))
    found = [c.split()[0] for c in _NODES.split(", ")]
    tops = nodes.filter("head is not null").join(above, "head").withColumn("parent_conv_id", F.col("above_conv_id"))
    inner = top.join(above.withColumnRenamed("head", "above"), "above", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above_conv_id")))
    return _union([nodes.filter("head is null").select(found), tops.select(found), inner.select(found)])
