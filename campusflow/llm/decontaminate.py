"""Removal of benchmark passages from documents.

The benchmark items are normalised to words and joined into one generalised
suffix automaton. Each document streams its words through it, which gives the
longest item passage ending at every word. Wherever that length reaches the
window, the words of the match are marked.

The automaton is broadcast. Items are cut into blocks of at most
``BLOCK_WORDS`` words, one automaton each, so what is sent at once stays bounded
however many items there are; a document is streamed through every block.
"""

from __future__ import annotations

import hashlib
import numpy as np
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import map_texts, ship_package

WINDOW = 10
MAX_COVERAGE = 0.8
BLOCK_WORDS = 500_000

# Words are runs of digits, letters a-z and bytes of non-ASCII characters.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class PassageIndex:
    """A generalised suffix automaton over the words of several items.

    ``windows[state]`` lists (length, item) for windows that end in the state: a
    window is ``size`` consecutive words of an item, or a shorter item whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min((min(size, len(codes)) for _, codes in coded), default=size)
        found: list[set] = [set() for _ in self.next]
        for item, codes in coded:
            span = min(size, len(codes))
            state = matched = 0
            for code in codes:
                state, matched = self.step(state, matched, code)
                if matched >= span:
                    found[self.suffix_state(state, span)].add((span, item))
        self.windows = [tuple(sorted(x)) for x in found]
        # The nearest state up the suffix links, itself included, that has windows.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            up = self.nearest[self.link[state]] if state else -1
            self.nearest[state] = state if self.windows[state] else up

    def _extend(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._add({}, self.length[last] + 1)
        at = last
        while at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            known = self.next[at][code]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, code, known)
        return new

    def _add(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, code: int, known: int) -> int:
        part = self._add(dict(self.next[known]), self.length[at] + 1)
        self.link[part] = self.link[known]
        self.link[known] = part
        while at >= 0 and self.next[at].get(code) == known:
            self.next[at][code] = part
            at = self.link[at]
        return part

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """State and length of the longest passage that ends with ``code``."""
        following = self.next
        while state and code not in following[state]:
            state = self.link[state]
            matched = self.length[state]
        if code in following[state]:
            return following[state][code], matched + 1
        return 0, 0

    def suffix_state(self, state: int, length: int) -> int:
        """The state that holds the suffix of ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of words inside windows, and the items they belong to."""
        get = self.vocabulary.get
        codes = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        # Only runs of known words as long as the shortest window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([-1], codes, [-1])) >= 0))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = matched = 0
            for at, code in enumerate(codes[start:end].tolist(), start + 1):
                state, matched = self.step(state, matched, code)
                above = self.nearest[state] if matched >= self.shortest else -1
                longest = 0
                while above >= 0:
                    for length, item in self.windows[above]:
                        if length <= matched:
                            longest = max(longest, length)
                            items.add(item)
                    above = self.nearest[self.link[above]] if above else -1
                if longest:
                    if spans and at - longest <= spans[-1][1]:
                        spans[-1] = (min(spans[-1][0], at - longest), at)
                    else:
                        spans.append((at - longest, at))
        return spans, items


def _indexes(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[PassageIndex]:
    """One automaton for each block of items, in order of their ids."""
    out: list[PassageIndex] = []
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[text_col].alias("text"))
    for row in rows.orderBy("item").toLocalIterator():
        words = words_of((row.text or "").encode())
        if block and size + len(words) > BLOCK_WORDS:
            out.append(PassageIndex(block, window))
            block, size = [], 0
        block.append((row.item or "", words))
        size += len(words)
    return [*out, PassageIndex(block, window)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` less the bytes from the first to the last word of each span."""
    plain = np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], plain, [False]))))
    starts, ends = edges[::2], edges[1::2]
    out, at = [], 0
    for a, b in spans:
        out.append(text[at:starts[a]])
        at = ends[b - 1]
    return b"".join([*out, text[at:]])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  keep: dict[str, str] | list[str] | None = None) -> DataFrame:
    """Mark benchmark passages in whole documents.

    A word is hit when it lies in ``window`` consecutive words that also occur
    in an item, or in a whole item that is shorter. Null and empty texts have no
    words and no hits; repeated rows each get their row; repeated items count
    once for each id; without items nothing is hit.

    Returns the id as doc_id (or the columns named in ``keep``), n_words, n_hit,
    items (sorted ids), items_sha256 and clean_text, the text without the hit
    spans.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    shared = [sc.broadcast(index) for index in _indexes(benchmark, item_col, item_text_col, window)]

    def search(texts: list[bytes | None]) -> list[list]:
        rows = []
        for text in texts:
            words = words_of(text)
            spans, found = [], set()
            for index in shared:
                more, which = index.value.search(words)
                spans += more
                found |= which
            spans, items = _merged(spans), sorted(found)
            rows.append((len(words), sum(b - a for a, b in spans), items,
                         hashlib.sha256(",".join(items).encode()).hexdigest(),
                         _without(text, spans) if spans else text))
        return [list(column) for column in zip(*rows)]

    return map_texts(docs, text_col, keep or {id_col: "doc_id"},
                     "n_words long, n_hit long, items array<string>, items_sha256 string, clean_text string", search)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    A document of which passages cover more than ``max_coverage`` of the words is
    dropped whole. Columns keep their names and order.
    """
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    found = find_passages(docs, benchmark, text_col=text_col, window=window, keep=names)
    return found.filter(F.col("n_hit") <= max_coverage * F.col("n_words")).select(
        *[F.col("clean_text" if c == text_col else new).alias(c) for c, new in names.items()])
