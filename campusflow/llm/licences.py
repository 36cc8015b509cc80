"""Licence notices in documents.

Linear classifiers over hashed words and word pairs tell whether a piece of a
paragraph states a licence, and of which family. They are trained on variations of
known notices against pieces of the corpus, and their scores are calibrated on
variations held back. Long paragraphs are scored in overlapping windows, so a notice
counts as much there as on a line of its own. What is found is compared with the
notices themselves: what reads like a licence but matches no notice is reported as
``unknown``.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import map_texts
from campusflow.llm.features import NORM, word_features
from campusflow.llm.quality import Ftrl, sigmoid

BITS = 16
MAX_DOCUMENTS = 400
MAX_PARAGRAPHS = 3000
VARIATIONS = 120
MIN_SIMILARITY = 0.5
WINDOWS = (12, 24, 48)  # words; each starts a quarter of its length after the one before
ANY = "any licence"
_BREAK = word_features(b"\n", BITS)[1][0]

# Text with these words may state a licence that is not listed, so it is no example of other text.
_CUES = re.compile(r"licen[cs]e|copyright|all rights|permission|redistribut|public domain", re.IGNORECASE)

# Usual short notices by which works state their licence.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "Released under the AGPL License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD License."],
    "CC0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License.",
            "Released under the GPL License."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted."],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "Released under the LGPL License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Released under the MPL License."],
    "all-rights-reserved": ["All rights reserved."],
} | {f"CC-{short}": [f"Licensed under CC {short} 4.0.",
                     f"This work is licensed under a Creative Commons {name} 4.0 International License."]
     for short, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                         "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}


def _pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words; numbers are alike, as versions of a licence are one family."""
    words = ["#" if w.isdigit() else w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()]
    return set(zip(words, words[1:])) or {(w, "") for w in words}


def similarity(paragraph: str, notices: list[str]) -> float:
    """The largest share of a notice's word pairs that the paragraph holds."""
    held = _pairs(paragraph)
    return max((len(pairs & held) / len(pairs) for pairs in map(_pairs, notices) if pairs), default=0.0)


def telling_pairs(notices: dict[str, list[str]]) -> dict[str, list[tuple[set, set]]]:
    """For each notice of a family its word pairs, and those that no other family's notices have."""
    every = {family: set().union(*map(_pairs, known)) for family, known in notices.items()}
    return {family: [(_pairs(n), _pairs(n) - set().union(*(p for f, p in every.items() if f != family))) for n in known]
            for family, known in notices.items()}


def match(held: set[tuple[str, str]], known: list[tuple[set, set]]) -> float:
    """Like :func:`similarity`, for notices of which at least half the telling pairs are held; else 0."""
    return max((len(pairs & held) / len(pairs) for pairs, own in known if own and 2 * len(own & held) >= len(own)), default=0.0)


def _cut(line: str, rng: np.random.Generator) -> list[str]:
    """A short line whole, or a piece of a long one for each window length."""
    words = line.split()
    if len(words) <= WINDOWS[0]:
        return [line]
    return [" ".join(words[at:at + size]) for size in WINDOWS for at in [int(rng.integers(max(1, len(words) - size + 1)))]]


def _piece(single: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, float]:
    """The distinct features of a piece of text, and the value that each has."""
    return np.unique(np.concatenate((single, pairs))), NORM / np.sqrt(max(len(single) + len(pairs), 1))


def _row(text: str) -> tuple[np.ndarray, np.ndarray]:
    index, value = _piece(*word_features(text.encode(), BITS)[1:])
    return np.concatenate(([0], index)), np.concatenate(([1.0], np.full(len(index), value)))


def _unseen(count: int, rng: np.random.Generator) -> list[str]:
    """Texts of random letters, so that words the corpus sample lacks don't count as a licence."""
    return [" ".join("".join(map(chr, rng.integers(97, 123, int(rng.integers(2, 9))))) for _ in range(int(rng.integers(1, WINDOWS[1]))))
            for _ in range(count)]


def windows(breaks: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, start and end of the pieces to score among ``count`` words, of which ``breaks`` are line breaks."""
    first, last = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [count]))
    short = (last > first) & (last - first <= WINDOWS[-1])
    starts, ends = [first[short]], [last[short]]
    for size in WINDOWS:
        long = last - first > size
        at = np.concatenate((np.arange(0, max(0, count - size + 1), size // 4), first[long], last[long] - size))
        at = at[np.searchsorted(breaks, at) == np.searchsorted(breaks, at + size)]
        starts.append(at)
        ends.append(at + size)
    start, end = np.concatenate(starts), np.concatenate(ends)
    return np.searchsorted(breaks, start), start, end


def _variations(notice: str, other: list[str], count: int, rng: np.random.Generator) -> list[str]:
    """The notice with words left out, in other cases, and with words of other paragraphs around it."""
    out = [notice]
    while len(out) < count:
        words = [w for w in notice.split() if rng.random() > 0.08]
        text = " ".join(words)
        text = text.upper() if rng.random() < 0.1 else text.lower() if rng.random() < 0.2 else text
        if other and rng.random() < 0.4:
            around = other[rng.integers(len(other))].split()[:int(rng.integers(1, WINDOWS[1]))]
            text = f"{text} {' '.join(around)}" if rng.random() < 0.5 else f"{' '.join(around)} {text}"
        out.append(text)
    return out


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by logistic regression on held-back rows."""
    unit = max(float(np.abs(margins).max(initial=0)), 1e-9)
    slope, offset, x = 1.0, 0.0, margins / unit
    for _ in range(steps):
        error = sigmoid(slope * x + offset) - labels
        slope -= 4 * float((error * x).mean())
        offset -= 4 * float(error.mean())
    return slope / unit, offset


def train_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id",
                   text_col: str = "text", max_documents: int = MAX_DOCUMENTS) -> dict[str, tuple[np.ndarray, float, float]]:
    """Weights, slope and offset for each licence family, and for ``ANY``.

    Paragraphs of at most ``max_documents`` documents, chosen by a hash of their
    id, stand for text that states no licence; pieces that are close to a notice or
    speak of licences are left out.
    """
    ids = docs.select(docs[id_col].alias("id")).orderBy(F.xxhash64("id")).limit(max_documents)
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(ids), "id", "left_semi")
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).limit(MAX_PARAGRAPHS).collect()
    every = [n for family in notices.values() for n in family]
    rng = np.random.default_rng(7)
    pieces = sorted({piece for line in sorted({r.line or "" for r in lines}) for piece in _cut(line, rng)})
    plain = [piece for piece in pieces if not _CUES.search(piece) and similarity(piece, every) < 0.3]
    texts = [(None, t) for t in plain]
    for family, known in notices.items():
        texts += [(family, t) for notice in known for t in _variations(notice, plain, VARIATIONS, rng)]
    texts += [(None, t) for t in _unseen(len(texts) - len(plain), rng)]
    rows = [(family, *_row(t)) for family, t in texts]
    order = rng.permutation(len(rows))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    models = {}
    for family in (ANY, *notices):
        wanted = np.array([f is not None if family == ANY else f == family for f, _, _ in rows], float)
        model = Ftrl(1 << BITS)
        for _ in range(3):
            for at in used:
                model.learn(rows[at][1], rows[at][2], wanted[at])
        w = model.weights(slice(None))
        margins = np.array([w[rows[at][1]] @ rows[at][2] for at in held])
        models[family] = (w, *calibrate(margins, wanted[held]))
    return models


def find_licences(docs: DataFrame, models: dict[str, tuple[np.ndarray, float, float]],
                  notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each paragraph that states a licence.

    Paragraphs are lines. Null and empty texts have none; repeated rows are
    scanned each.

    Returns doc_id, paragraph (from 0), licence (a family or ``unknown``),
    probability and similarity to the closest notice of the family.
    """
    families = [f for f in models if f != ANY]
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.stack([models[f][0] for f in (ANY, *families)]), np.array([models[f][1:] for f in (ANY, *families)])))
    known = telling_pairs(notices)

    def scan(texts: list[bytes | None]) -> list[list]:
        weights, scale = shared.value
        out = []
        for text in texts:
            words, single, pairs = word_features(text or b"", BITS)
            found: dict[int, dict] = {}
            out.append(found)
            if not words:
                continue
            breaks = np.flatnonzero(single == _BREAK)
            breaks = breaks[[words[at] == b"\n" for at in breaks.tolist()]] if len(breaks) else breaks
            line, start, end = windows(breaks, len(words))
            sums = np.concatenate(([0.0], np.cumsum(weights[0][single])))
            sums_of_pairs = np.concatenate(([0.0], np.cumsum(weights[0][pairs])))
            margins = weights[0][0] + NORM / np.sqrt(2 * (end - start) - 1) * (
                sums[end] - sums[start] + sums_of_pairs[end - 1] - sums_of_pairs[start])
            chances = sigmoid(scale[0, 0] * margins + scale[0, 1])
            hits = np.flatnonzero(chances >= 0.5)
            for at in hits[np.argsort(-chances[hits], kind="stable")].tolist():
                number, a, b = int(line[at]), int(start[at]), int(end[at])
                if number in found and found[number]["licence"] != "unknown":
                    continue
                # The sums count repeated words each time; what they find is scored again without repeats.
                index, value = _piece(single[a:b], pairs[a:b - 1])
                chance = float(sigmoid(scale[0, 0] * (weights[0][0] + value * weights[0][index].sum()) + scale[0, 1]))
                if chance < 0.5:
                    continue
                # A window may hold a part of the notice only, so the words around it are compared too.
                low = breaks[number - 1] + 1 if number else 0
                high = breaks[number] if number < len(breaks) else len(words)
                held = _pairs(b" ".join(words[max(low, a - WINDOWS[1]):min(high, b + WINDOWS[1])]).decode())
                close = {f: match(held, known[f]) for f in families}
                sure = [i for i, f in enumerate(families, 1) if close[f] >= MIN_SIMILARITY]
                if not sure and number in found:
                    continue
                ranks = {i: scale[i, 0] * (weights[i][0] + value * weights[i][index].sum()) + scale[i, 1] for i in sure}
                licence = families[max(sure, key=ranks.get) - 1] if sure else "unknown"
                found[number] = {"paragraph": number, "licence": licence, "probability": chance,
                                 "similarity": close.get(licence, max(close.values(), default=0.0))}
        return [[[found[number] for number in sorted(found)] for found in out]]

    found = map_texts(docs, text_col, {id_col: "doc_id"},
                      "found array<struct<paragraph:int,licence:string,probability:double,similarity:double>>", scan)
    return found.select("doc_id", F.inline("found"))
