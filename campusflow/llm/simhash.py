"""Near duplicates by SimHash fingerprints within a few bits of each other.

Pairs within ``t`` bits are found by the generalised pigeonhole principle. The
64 bits are grouped into parts, correlated bits together, and each part i gets a
threshold t_i (-1: not looked at) with sum(t_i) = t - parts + 1. Two
fingerprints within t bits are then within t_i bits on at least one part.
Which number of parts and which thresholds are cheapest is worked out by
dynamic programming on the expected number of candidates, estimated from the bit
statistics of all fingerprints.

Fingerprints that agree on a part, less t_i masked bits, share a key. Candidates
with equal keys are verified together; a key shared by many fingerprints is
split by the same principle over the bits it leaves open, so no group is ever
compared whole and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import keep_rows, map_texts, number_rows, ship_package, staged
from campusflow.operators.graph import connected_components

SHINGLE = 3
MAX_BITS = 2
VERIFIED_TOGETHER = 1000
SEED = 42

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a whole text, as a signed 64-bit integer.

    Words are lower-cased (A-Z). A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(plain)]
    digest = xxhash.xxh64_intdigest
    ends = ends[shingle - 1:] or ends[-1:]
    hashes = np.array([digest(plain[a:b], SEED) for a, b in zip(starts, ends)], "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lane, minlength=256) @ _BITS for lane in hashes.T])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column("fp").to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(4096)
    for cell, n in cells.collect():
        out[cell] = n
    return out.reshape(64, 64)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of like size, correlated bits together."""
    ones = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    linked = np.abs(both / max(total, 1) - np.outer(ones, ones)) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < -(-(len(free) + len(group)) // left):
            best = max(free, key=lambda bit: linked[bit, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds with the given sum and the least total cost; costs[i][t + 1] is that of t on part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                if spent + t not in reached or cost + more < reached[spent + t][0]:
                    reached[spent + t] = (cost + more, [*chosen, t])
        best = reached
    return best[budget]


def plan_masks(both: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree under at least one of them."""
    ones = np.diag(both) / max(total, 1)
    differ = 2 * ones * (1 - ones)
    plans = []
    for parts in range(1, max_bits + 4):
        groups = group_bits(both, total, parts)
        costs = []
        for group in groups:
            chance = np.zeros(max_bits + 1)  # of exactly 0, 1, ... differing bits
            chance[0] = 1
            for bit in group:
                chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
                chance[0] *= 1 - differ[bit]
            pairs = total * (total - 1) / 2 * np.cumsum(chance)
            costs.append([0.0, *(total * comb(len(group), t) + pairs[t] for t in range(max_bits + 1))])
        plans.append((*allocate(costs, max_bits - parts + 1), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    masks = []
    for group, t in zip(groups, thresholds):
        if t >= 0:
            masks += [sum(1 << b for b in group if b not in out) for out in combinations(group, t)]
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def split_open_bits(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` shares of the bits that it leaves open."""
    rest = [bit for bit in range(64) if not mask >> bit & 1]
    return [_signed(mask & (1 << 64) - 1 | sum(1 << bit for bit in rest[part::parts])) for part in range(parts)]


def local_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join what is connected among a few distinct fingerprints: each to the least one of its set."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label, len(prints)).min(axis=1)
        if (least == label).all():
            break
        label = least
    return [(int(prints[i]), int(prints[j])) for i, j in enumerate(label.tolist()) if i != j]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    spark = prints.sparkSession
    masks = plan_masks(_bit_counts(prints), prints.count(), max_bits)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("prints")
            values, edges = group.values.to_numpy(), group.offsets.to_numpy().tolist()
            links = [link for a, b in zip(edges, edges[1:]) for link in local_links(values[a:b], max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])

    found = []
    level = prints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    while True:
        keyed = level.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size")).filter("size > 1")
        keyed = staged(keyed.join(sizes, ["mask", "value"]), "fingerprint_keys")
        groups = (keyed.filter(F.col("size") <= VERIFIED_TOGETHER).groupBy("mask", "value")
                  .agg(F.collect_list("fp").alias("prints")).select("prints"))
        found.append(groups.mapInArrow(verify, "src long, dst long"))
        crowded = keyed.filter(F.col("size") > VERIFIED_TOGETHER)
        open_masks = [row.mask for row in crowded.select("mask").distinct().collect()]
        if not open_masks:
            break
        wider = spark.createDataFrame([(m, w) for m in open_masks for w in split_open_bits(m, max_bits + 1)],
                                      "mask long, wider long")
        level = crowded.join(F.broadcast(wider), "mask").select("fp", F.col("wider").alias("mask"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and its group of near duplicates.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; a group is everything reachable over links, named by its smallest id.
    Null texts count as empty, empty texts share fingerprint 0, repeated rows
    each get their row.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    marked = _fingerprints(docs, {id_col: "doc_id"}, text_col, shingle)
    named, names = _components(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    groups = named.join(names, "component").select("fp", F.col("best").alias("component_id"))
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(docs: DataFrame, keep: dict[str, str], text_col: str, shingle: int) -> DataFrame:
    return staged(map_texts(docs, text_col, keep, "fp long", lambda texts: [[fingerprint(text, shingle) for text in texts]]),
                  "fingerprints")


def _components(classes: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The component of each fingerprint ``fp``, and the least ``first`` of each component as ``best``."""
    classes = staged(classes, "fingerprint_classes")
    linked = connected_components(link_fingerprints(classes, max_bits)).withColumnRenamed("node", "fp")
    named = classes.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    return named, named.groupBy("component").agg(F.min("first").alias("best"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near duplicates.

    That of the smallest id stays, the first one if several have it. A row without
    an id stays only if no row of its group has one.
    """
    numbered, key = number_rows(docs, "numbered_documents")
    marked = _fingerprints(numbered, {id_col: "doc_id", key: "row"}, text_col, SHINGLE)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    _, names = _components(marked.groupBy("fp").agg(first.alias("first")), MAX_BITS)
    return keep_rows(numbered, key, names.select("best.row"))
