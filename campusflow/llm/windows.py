"""Hashes of byte ranges, and a first look for content that occurs twice.

Shared by the two operators that find repeated passages. Sending every window of
a corpus to find equal ones would move many times the corpus. Both therefore look
at anchors first: in each window, the place whose short range has the least hash.
Equal windows have equal anchors, so a window can only repeat if its anchor does,
and anchors are a small, content-defined share of all places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import blocks, id_key, ship_package, staged

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(6).integers(0, 2**63, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < count:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate((known, known * step))
    _powers[base] = known
    return known[:count]


def letter_terms(letters: np.ndarray) -> np.ndarray:
    """What each byte adds to the hash of its row; sums over a row's first bytes are hashes of them."""
    return _LETTERS[letters] * _power(_BASE, letters.shape[-1])


class RangeHash:
    """64-bit hashes of any byte ranges of a text, from one pass over it."""

    def __init__(self, text: bytes):
        terms = letter_terms(np.frombuffer(text, np.uint8))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * _power(_INVERSE, len(self._sums))[starts]
        raw = (raw ^ (raw >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return raw ^ (raw >> np.uint64(29))


def anchors(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For every ``reach`` neighbouring hashes, the place of the first least one."""
    count = len(hashes) - reach + 1
    if count < 1:
        return np.zeros(0, np.int64)
    # Place in the low bits: the first of equal values is the least. Minima of
    # doubled spans, then of two spans that overlap to the full reach.
    shift = np.uint64(len(hashes).bit_length())
    least = (hashes >> shift << shift) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[reach - span:reach - span + count])
    return (least & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)


def spots(docs: DataFrame, function: Callable[..., tuple[np.ndarray, ...]], extra: str | None = None,
          more: tuple[str, ...] = ()) -> DataFrame:
    """Rows (hash, doc_id, place) for the hashes and places that ``function`` finds in each text.

    With ``extra``, the function also takes that column's value. ``more`` names further
    whole numbers that it gives for each place.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = [batch.column("text").to_pylist(), *([batch.column(extra).to_pylist()] if extra else [])]
            found = [function(*row) for row in zip(*columns)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(hashes) for hashes, *_ in found])
            hashes, *numbers = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.uint64).view(np.int64)), pa.array(ids), *[pa.array(n.astype(np.int32)) for n in numbers]],
                ["hash", "doc_id", "place", *more])

    return docs.mapInArrow(find, ", ".join(["hash long, doc_id long, place int", *[f"{name} int" for name in more]]))


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, id, text): texts as bytes, with a key ``doc_id`` for each distinct id and text.

    All rows without an id have one id, the least. Keys are in the order of the ids,
    and are the ids themselves where none has several texts.
    """
    rows = docs.select(id_key(docs[id_col]).alias("id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    digest = F.xxhash64("text")
    if rows.groupBy("id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).filter("low != high").isEmpty():
        return rows.select(F.col("id").alias("doc_id"), "id", "text")
    rows = rows.withColumn("digest", digest)
    keys = staged(rows.select("id", "digest").distinct().orderBy("id", "digest")
                  .withColumn("doc_id", F.monotonically_increasing_id()), "text_keys")
    return staged(rows.join(keys, ["id", "digest"]).select("doc_id", "id", "text"), "keyed_texts")


def places_by_document(found: DataFrame, name: str) -> DataFrame:
    """(doc_id, places): the places of each document in one array, stored."""
    return staged(found.groupBy("doc_id").agg(F.collect_set("place").alias("places")), name)


def per_hash(found: DataFrame, facts: DataFrame, name: str) -> DataFrame:
    """``found`` joined with ``facts``, which has one row for some of its hashes.

    The facts are stored first. Both sides then come straight from a shuffle, so
    adaptive execution can split the partition of a very common hash. They are never
    broadcast, as they grow with the corpus.
    """
    return found.join(staged(facts, name).hint("merge"), "hash")


def repeated(found: DataFrame, crowd: int | None = None) -> DataFrame:
    """The spots whose hash occurs at two different ones.

    With ``crowd``, the column ``crowded`` tells whether more than so many have the hash.
    """
    spot = F.struct("doc_id", "place")
    facts = [F.min(spot).alias("low"), F.max(spot).alias("high")]
    if crowd is not None:
        facts.append((F.count("*") > crowd).alias("crowded"))
    twice = found.groupBy("hash").agg(*facts).filter("low != high")
    return per_hash(found, twice.drop("low", "high"), "repeated_hashes")
