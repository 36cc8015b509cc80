"""Hashed word n-gram features for linear text classifiers."""

from __future__ import annotations

import re
import zlib

import numpy as np

BITS = 18
NORM = 10.0

# Words keep no case; runs of other signs are words too, so layout and noise count.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+|\n")
_CAPITALS = re.compile(rb"[A-Z]{2,}")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Hash of each word, remembered; emptied when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = zlib.crc32(word)
        return code


_codes = _Codes()


def features(text: bytes | None, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of the hashed words, capital words and word pairs of a whole text.

    Values are square roots of counts, scaled to the length ``NORM``, so long and
    short texts weigh alike. Feature 0 is the constant 1; an empty text has only that.
    """
    raw = text or b""
    words = _WORDS.findall(raw.lower())
    if not words:
        return np.zeros(1, np.int64), np.ones(1)
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    pairs = codes[:-1] * np.uint64(31) + codes[1:] + np.uint64(1)
    repeats = np.full(int(np.count_nonzero(codes[:-1] == codes[1:])), 7, np.uint64)
    capitals = np.full(len(_CAPITALS.findall(raw)), 11, np.uint64)
    hashed = (np.concatenate((codes, pairs, repeats, capitals)) * _MIX) >> np.uint64(64 - bits)
    index, count = np.unique(hashed.astype(np.int64), return_counts=True)
    value = np.sqrt(count)
    return np.concatenate(([0], np.maximum(index, 1))), np.concatenate(([1.0], value * (NORM / np.sqrt(count.sum()))))


def word_features(text: bytes, bits: int = BITS) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a text, the index of each word, and that of each word with the next."""
    words = _WORDS.findall(text.lower())
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    single, pairs = (np.maximum((x * _MIX >> np.uint64(64 - bits)).astype(np.int64), 1)
                     for x in (codes, codes[:-1] * np.uint64(31) + codes[1:] + np.uint64(1)))
    return words, single, pairs
