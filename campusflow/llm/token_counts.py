"""Tokens per section of a document.

A document is encoded once and whole. Its token spans are then joined with the
spans of its sections: both lie in order, so each token finds its section by
binary search. A token that crosses a boundary goes to the section that holds
most of its characters, and to the earlier one if they hold the same number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import map_texts
from campusflow.llm.tokens import encode_texts, token_sizes


def line_starts(text: str) -> np.ndarray:
    """Each line, with the line end that closes it, is a section."""
    starts = [0]
    while at := text.find("\n", starts[-1]) + 1:
        starts.append(at)
    return np.array(starts if starts[-1] < len(text) or len(starts) == 1 else starts[:-1])


def token_spans(text: bytes, ids: bytes, sizes: np.ndarray) -> np.ndarray:
    """First and last-plus-one character of every token of a whole text.

    The tokens of a byte-level BPE spell the text, so their sizes give their
    bytes; a character split between tokens lies in the spans of all of them.
    """
    ends = np.cumsum(sizes[np.frombuffer(ids, "<u4")])
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    if len(text) and not text.isascii():
        character = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80) - 1
        starts, ends = character[starts], character[ends - 1] + 1
    return np.stack((starts, ends), axis=1)


def assign(spans: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether the token crosses a boundary."""
    first = np.searchsorted(starts, spans[:, 0], "right") - 1
    last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
    section = first.copy()
    for at in np.flatnonzero(first != last):
        inner = [spans[at, 0], *starts[first[at] + 1:last[at] + 1], spans[at, 1]]
        section[at] = first[at] + int(np.argmax(np.diff(inner)))
    return section, first != last


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 section_starts: Callable[[str], np.ndarray] = line_starts) -> DataFrame:
    """One row for each section of each document.

    ``section_starts`` gives the ascending first characters of the sections,
    which cover the text without gaps. A null or empty text is one empty section;
    repeated rows are counted each.

    Returns doc_id, section (from 0), start and end (characters), n_tokens and
    n_crossing, the tokens among them that reach into another section.
    """
    def count(texts: list[bytes | None]) -> list[list]:
        sizes, out = token_sizes(tokenizer), []
        for raw, ids in zip(texts, encode_texts(texts, tokenizer)):
            text = (raw or b"").decode()
            starts = section_starts(text)
            section, crossing = assign(token_spans(raw or b"", ids, sizes), starts)
            out.append(list(zip(range(len(starts)), starts.tolist(), [*starts[1:].tolist(), len(text)],
                                np.bincount(section, minlength=len(starts)).tolist(),
                                np.bincount(section[crossing], minlength=len(starts)).tolist())))
        return [[[dict(zip(_FIELDS, row)) for row in rows] for rows in out]]

    counted = map_texts(docs, text_col, {id_col: "doc_id"},
                        "sections array<struct<section:int,start:int,end:int,n_tokens:int,n_crossing:int>>", count)
    return counted.select("doc_id", F.inline("sections"))


_FIELDS = ("section", "start", "end", "n_tokens", "n_crossing")
