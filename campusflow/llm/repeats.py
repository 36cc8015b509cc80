"""Removal of word passages that occurred before.

Level-wise doubling: windows of half the length are looked at first, and only
where they repeat are they extended to twice that length and looked at again.
At the levels below the last, the anchors of the windows are enough to tell which
ones can survive, and the last level settles the survivors exactly: of equal
windows, all but the first are removed.

The places that survive a level are joined back to the documents by id, so
nothing is gathered in one task but the places of one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import map_texts
from campusflow.llm.windows import RangeHash, anchors, per_hash, places_by_document, repeated, spots, with_keys

WINDOW = 20
FIRST_LEVEL = 10


def word_windows(text: bytes, length: int) -> tuple[int, np.ndarray]:
    """The number of words, and a hash of every ``length`` consecutive ones."""
    words = text.split()
    if len(words) < length:
        return len(words), np.zeros(0, np.uint64)
    plain = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(plain)]))
    return len(words), RangeHash(plain)(starts[:len(words) - length + 1], ends[length - 1:])


def survivors(text: bytes, places: list[int] | None, length: int, window: int) -> np.ndarray:
    """First words of the windows whose anchor, a passage of ``length`` words, is in ``places``."""
    _, hashes = word_windows(text, length)
    return np.flatnonzero(np.isin(anchors(hashes, window - length + 1), places or []))


def repeated_words(docs: DataFrame, window: int = WINDOW, first_level: int = FIRST_LEVEL) -> DataFrame:
    """(doc_id, places): first words of the windows that also start earlier."""
    rows, below = docs.withColumn("places", F.lit(None).cast("array<int>")), 0
    level = min(first_level, window)
    while level < window:
        def look(text: bytes, places: list[int] | None, level: int = level, below: int = below):
            _, hashes = word_windows(text, level)
            found = anchors(hashes, window - level + 1)
            found = np.unique(found[survivors(text, places, below, window)] if below else found)
            return hashes[found], found

        alive = repeated(spots(rows, look, "places")).select("doc_id", "place")
        rows = docs.join(places_by_document(alive, "repeated_passages"), "doc_id")
        level, below = 2 * level, level

    def settle(text: bytes, places: list[int] | None):
        _, hashes = word_windows(text, window)
        alive = survivors(text, places, below, window) if below else np.arange(len(hashes))
        return hashes[alive], alive

    last = spots(rows, settle, "places")
    spot = F.struct("doc_id", "place")
    first = last.groupBy("hash").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).filter("first != last")
    later = per_hash(last, first.drop("last"), "first_passages").filter(spot > F.col("first"))
    return places_by_document(later.select("doc_id", "place"), "later_passages")


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Whole texts without the words covered by a window that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Words are separated by ASCII white space; the kept ones are joined by single
    spaces. Null texts have no words. Rows equal in id and text are one document.
    Those without an id count as the first; different texts of one id have a fixed order.

    Returns doc_id, n_words, n_removed, kept_text, kept_sha256.
    """
    rows = with_keys(docs, id_col, text_col)
    marked = rows.join(repeated_words(rows.drop("id"), window), "doc_id", "left").select("id", "places", "text")

    def cut(texts: list[bytes | None], marks: list[list[int] | None]) -> list[list]:
        out = []
        for text, places in zip(texts, marks):
            words = text.split()
            if places:
                covered = np.zeros(len(words) + window + 1, np.int64)
                starts = np.array(places, np.int64)
                starts = starts[starts < len(words)]
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:len(words)] == 0).tolist()]
            else:
                kept = words
            plain = b" ".join(kept)
            out.append((len(words), len(words) - len(kept), plain, hashlib.sha256(plain).hexdigest()))
        return [list(column) for column in zip(*out)]

    return map_texts(marked, "text", {"id": "doc_id"}, "n_words long, n_removed long, kept_text string, kept_sha256 string",
                     cut, also="places")
