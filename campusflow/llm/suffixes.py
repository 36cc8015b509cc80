"""Removal of byte passages that occur more than once.

A passage of ``length`` bytes repeats when two suffixes of the corpus share it.
Only suffixes that start at anchors whose first bytes repeat are sorted (see
``windows``). Every task sorts those it reads and sends them as front-coded runs:
each suffix without the bytes it shares with the one before. Suffixes that start
alike meet in one shard, where a loser tree merges the runs. It keeps, for every
suffix, how much it shares with the last one put out, and compares only the bytes
after that.

In the merged order, suffixes that share a given number of bytes stand together.
With the bytes before the anchors, kept beside the suffixes, that decides for each
window around an anchor whether it occurs again.

Windows that occur twice in one text are settled where the text is read, and only the
first of them is looked for elsewhere. A short phrase repeated over and over thus
doesn't give an anchor for each of its copies.

An anchor that very many suffixes share would fill one shard. Those suffixes are
never gathered: hashes of ever finer ranges around the anchor decide which windows
occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import blocks, map_texts, ship_package, staged
from campusflow.llm.windows import RangeHash, anchors, letter_terms, repeated, spots, with_keys

LENGTH = 400
ANCHOR = 64
FEW = 40  # suffixes that are compared one by one; more are matched by hashes
CROWD = 1000  # suffixes of one anchor that may meet in a shard
PARTS = 7  # that a range of windows is cut into

_RUN = "shard int, doc_ids array<long>, places array<int>, shared array<int>, rests array<binary>, lefts array<binary>"
_SPANS = "doc_id long, start int, end int"


def shared_bytes(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    size = min(len(a), len(b)) - known
    x, y = a[known:known + size], b[known:known + size]
    if x == y:
        return known + size
    differing = (int.from_bytes(x) ^ int.from_bytes(y)).bit_length()
    return known + size - (differing + 7) // 8


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Bytes that each string shares with the one before, and the rest of it."""
    shared = [0, *map(shared_bytes, ordered, ordered[1:])][:len(ordered)]
    return shared, [text[n:] for text, n in zip(ordered, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded sorted runs with a loser tree.

    Gives (run, index, bytes shared with the previous string, string) in order.
    """
    k = len(runs)
    heads: list[bytes | None] = [rests[0] if rests else None for _, rests in runs]
    shared, at = [0] * k, [0] * k  # shared: of a head with the last string put out, or with the head it lost to

    def play(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_bytes(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][common:common + 1] <= heads[b][common:common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    losers, best = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        best[node], losers[node] = play(best[2 * node], best[2 * node + 1])
    winner = best[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield winner, at[winner], shared[winner], heads[winner]
        lengths, rests = runs[winner]
        at[winner] += 1
        if at[winner] < len(rests):
            shared[winner] = lengths[at[winner]]
            heads[winner] = heads[winner][:shared[winner]] + rests[at[winner]]
        else:
            heads[winner] = None
        node = (winner + k) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(common: list[int], sizes: list[int], lefts: list[bytes], length: int, anchor: int) -> list[tuple[int, int, int]]:
    """Spans of bytes around neighbouring suffixes whose windows occur more than once.

    ``common`` holds the bytes that each suffix shares with the one before,
    ``sizes`` the lengths of the suffixes and ``lefts`` the bytes before them.
    Gives (suffix, start, end) relative to the suffix.
    """
    n, most = len(sizes), length - anchor
    if n <= FEW:
        spans, reverse = set(), [left[::-1] for left in lefts]
        for i in range(n):
            right = sizes[i]
            for j in range(i + 1, n):
                right = min(right, common[j])
                left = shared_bytes(reverse[i], reverse[j])
                if left + right >= length:
                    spans |= {(i, -left, right), (j, -left, right)}
        return list(spans)
    padded = np.frombuffer(b"".join(left[::-1].ljust(most, b"\0") for left in lefts), np.uint8).reshape(n, most)
    terms, before = letter_terms(padded), np.array([len(left) for left in lefts])
    hashes = np.zeros(n, np.uint64)
    found = np.zeros((n, most + 2), bool)
    common_, sizes_ = np.array(common), np.array(sizes)
    for back in range(most + 1):  # a window starts ``back`` bytes before its anchor
        if back:
            hashes = hashes + terms[:, back - 1]
        usable = np.flatnonzero((before >= back) & (sizes_ >= length - back))
        if len(usable) > 1:
            alike = np.cumsum(common_ < length - back).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            keys = (hashes ^ alike)[usable]
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            found[usable[order[1:][same]], back] = found[usable[order[:-1][same]], back] = True
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0)
    (suffix, first), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return list(zip(suffix.tolist(), (1 - after).tolist(), (length - first).tolist()))


def look_for_anchors(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows, and the spans of those that it holds more than once.

    Gives hashes, places and ends; the end of an anchor is 0. Of equal windows only the
    first has its anchor among them.
    """
    starts, hashed = np.arange(max(0, len(text) - anchor + 1)), RangeHash(text)
    hashes = hashed(starts, starts + anchor)
    of_window = anchors(hashes, length - anchor + 1)
    found, edges = np.unique(of_window), np.zeros(0, np.int64)
    if len(np.unique(hashes[found])) < len(found):  # equal windows have equal anchors
        windows = starts[:len(of_window)]
        _, first, which, count = np.unique(hashed(windows, windows + length), return_index=True, return_inverse=True, return_counts=True)
        found = np.unique(of_window[first])
        edges = np.flatnonzero(np.diff(count[which] > 1, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2] + length - 1
    return (np.concatenate((hashes[found], np.zeros(len(begins), np.uint64))), np.concatenate((found, begins)),
            np.concatenate((np.zeros(len(found), np.int64), ends)))


def _runs(rows: DataFrame, length: int, anchor: int, shards: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at repeated anchors."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            dealt: dict[int, list] = {}
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                at = np.array(places, np.int64)
                for place, shard in zip(places, (RangeHash(text)(at, at + anchor) % np.uint64(shards)).tolist()):
                    dealt.setdefault(shard, []).append(
                        (text[place:place + length], text[max(0, place - length + anchor):place], doc_id, place))
            rows = []
            for shard, suffixes in dealt.items():
                suffixes.sort()
                # Of equal surroundings, two are enough to show that they repeat;
                # the others are known to and travel without their bytes.
                kept = [s for i, s in enumerate(suffixes) if i < 2 or s[:2] != suffixes[i - 2][:2]]
                rows.append((shard, [s[2] for s in kept], [s[3] for s in kept], *front_code([s[0] for s in kept]),
                             [s[1] for s in kept]))
                for i in range(2, len(suffixes)):
                    if suffixes[i][:2] == suffixes[i - 2][:2]:
                        right, left, doc_id, place = suffixes[i]
                        if len(left) + len(right) >= length:
                            rows.append((doc_id % shards, [doc_id], [place - len(left)], [len(left) + len(right)], None, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    list(zip(*rows)) or [[]] * 6,
                    (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                     pa.list_(pa.binary()), pa.list_(pa.binary())))],
                ["shard", "doc_ids", "places", "shared", "rests", "lefts"])

    return rows.mapInArrow(sort, _RUN)


def _merge_shard(length: int, anchor: int):
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        spans = [(r["doc_ids"][0], r["places"][0], r["places"][0] + r["shared"][0]) for r in rows if r["rests"] is None]
        runs = [r for r in rows if r["rests"] is not None]
        group: list[tuple[int, int, int, int]] = []

        def close() -> None:
            if len(group) > 1:
                lefts = [runs[run]["lefts"][i] for run, i, _, _ in group]
                for which, start, end in repeated_spans([g[2] for g in group], [g[3] for g in group], lefts, length, anchor):
                    run, i = group[which][:2]
                    place = runs[run]["places"][i]
                    spans.append((runs[run]["doc_ids"][i], place + start, place + end))
            group.clear()

        for run, i, common, suffix in merge_runs([(r["shared"], r["rests"]) for r in runs]):
            if common < anchor:
                close()
            group.append((run, i, common, len(suffix)))
        close()
        return pa.table([pa.array([s[k] for s in spans], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                        ["doc_id", "start", "end"])

    return merge


def _crowded_spans(docs: DataFrame, places: DataFrame, length: int, anchor: int) -> DataFrame:
    """Spans of repeated windows around anchors, given by document in ``places``, that many suffixes share.

    Windows are told apart by how far before their anchor they start, and looked at in
    ranges. If the bytes that all windows of a range have in common don't repeat, none of
    the windows does; if the bytes that they cover together repeat, all of them do. Only
    ranges between the two are cut further, so most anchors need a few hashes.
    """
    reach = length - anchor
    around = F.transform("places", lambda place: F.struct(
        place.alias("anchor"), F.least(place, F.lit(reach)).alias("before"),
        F.substring("text", F.greatest(place - reach, F.lit(0)) + 1, F.least(place, F.lit(reach)) + length).alias("around")))
    rows = staged(docs.join(places, "doc_id").select("doc_id", F.inline(around)), "crowded_anchors")
    state = rows.withColumn("ranges", F.array(F.struct(F.lit(0).alias("low"), F.lit(reach).alias("high"))))
    width, spans = reach + 1, []
    while width:
        part = -(-width // PARTS)

        def probes(whole):
            """What to look for: all that the windows of a range cover, and what those of each part share."""
            low, high = whole["low"], whole["high"]
            parts = F.transform(F.sequence(low, high, F.lit(part)), lambda first: F.struct(
                first.alias("low"), F.least(first + part - 1, high).alias("high")))
            shared = F.transform(F.filter(parts, lambda p: F.greatest(p["low"], F.col("before") + length - F.octet_length("around"))
                                          <= F.least(p["high"], F.col("before"))),
                                 lambda p: F.struct(p["low"].alias("low"), p["high"].alias("high"), F.lit(False).alias("whole"),
                                                    (F.col("before") - p["low"]).alias("at"), (length - p["high"] + p["low"]).alias("size")))
            covered = F.struct(low.alias("low"), high.alias("high"), F.lit(True).alias("whole"),
                               (F.col("before") - high).alias("at"), (length + high - low).alias("size"))
            fits = (F.col("before") >= high) & (F.col("before") - low + length <= F.octet_length("around"))
            return F.when(fits, F.array_append(shared, covered)).otherwise(shared)

        found = staged(state.select("doc_id", "anchor", "before", "around", F.inline(F.flatten(F.transform("ranges", probes)))).select(
            F.xxhash64(F.substring("around", F.col("at") + 1, F.col("size")), "size").alias("hash"), "doc_id",
            (F.col("anchor") - F.col("before") + F.col("at")).alias("place"), "anchor", "low", "high", "whole"), "range_hashes")
        piece = F.struct("low", "high")
        seen = staged(repeated(found).groupBy("doc_id", "anchor").agg(
            F.collect_set(F.when(F.col("whole"), piece)).alias("done"), F.collect_set(F.when(~F.col("whole"), piece)).alias("parts"))
            .select("doc_id", "anchor", "done", F.filter("parts", lambda p: ~F.exists(
                "done", lambda d: (d["low"] <= p["low"]) & (p["high"] <= d["high"]))).alias("ranges")), "repeated_ranges")
        last = part == 1
        settled = F.concat("done", "ranges") if last else F.col("done")
        spans.append(seen.select("doc_id", "anchor", F.inline(settled)).select(
            "doc_id", (F.col("anchor") - F.col("high")).alias("start"), (F.col("anchor") - F.col("low") + length).alias("end")))
        state = rows.join(seen.filter(F.size("ranges") > 0).select("doc_id", "anchor", "ranges"), ["doc_id", "anchor"])
        width = 0 if last else part
    return reduce(DataFrame.unionByName, spans)


def repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, shards: int | None = None,
                   crowd: int = CROWD) -> DataFrame:
    """(doc_id, spans): the byte spans covered by passages of ``length`` bytes that occur more than once."""
    spark = docs.sparkSession
    ship_package(spark)
    shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    looked = staged(spots(docs, lambda text: look_for_anchors(text, length, anchor), more=("end",)), "anchors")
    found = repeated(looked.filter("end = 0").drop("end"), crowd)
    places = staged(found.groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("place"))).alias("places"),
        F.collect_set(F.when(F.col("crowded"), F.col("place"))).alias("crowded")), "repeated_anchors")
    rows = docs.join(places.drop("crowded").filter(F.size("places") > 0), "doc_id").dropDuplicates(["doc_id"])
    spans = _runs(rows, length, anchor, shards).groupBy("shard").applyInArrow(_merge_shard(length, anchor), _SPANS)
    spans = spans.unionByName(looked.filter("end > 0").select("doc_id", F.col("place").alias("start"), "end"))
    crowded = places.filter(F.size("crowded") > 0).select("doc_id", F.col("crowded").alias("places"))
    if not crowded.isEmpty():
        spans = spans.unionByName(_crowded_spans(docs, crowded, length, anchor))
    return staged(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated_spans")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Whole texts without the bytes covered by ``length`` bytes that also start anywhere else.

    Texts are taken as UTF-8; passages never reach over the end of a text, and
    all copies go, the first one too. Null texts count as empty. Rows equal in
    id and text are one document.

    Returns doc_id, n_bytes, n_removed, n_spans, kept (binary: a cut can fall
    inside a character) and kept_sha256.
    """
    rows = with_keys(docs, id_col, text_col)
    marked = rows.join(repeated_bytes(rows.drop("id"), length), "doc_id", "left").select("id", "spans", "text")

    def cut(texts: list[bytes], marks: list[list[dict] | None]) -> list[list]:
        out = []
        for text, spans in zip(texts, marks):
            kept, at, gone = [], 0, 0
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            for start, end in merged:
                kept.append(text[at:start])
                at, gone = end, gone + end - start
            left = b"".join([*kept, text[at:]])
            out.append((len(text), gone, len(merged), left, hashlib.sha256(left).hexdigest()))
        return [list(column) for column in zip(*out)]

    return map_texts(marked, "text", {"id": "doc_id"},
                     "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string", cut, also="spans")
