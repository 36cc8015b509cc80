"""Encoding whole texts with a stored tokenizer, each distinct word once.

Byte-level and word-level BPE both split a text before they merge, so no token
crosses certain places. Texts are cut there, and every task remembers what the
tokenizer made of the pieces it has met. The result is that of encoding the
whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 600_000
#: Pieces handed to the tokenizer at once; what it returns takes far more memory than the ids.
ENCODED_AT_ONCE = 10_000

# White space other than single spaces and line ends takes the slower cut.
_UNUSUAL = re.compile("[\\t\\r\\x0b\\x0c\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\0]")
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_at_spaces(text: str) -> list[str]:
    """Cut a text where byte-level BPE starts a new word anyway.

    A piece stands for itself with a space before it, or for itself alone if it
    starts with a line end; after a leading NUL, the rest stands for itself.
    """
    if ("  " in text or " \n" in text or "\n " in text or "\n\n" in text or _UNUSUAL.search(text)):
        return ["\0" + piece for piece in _BETWEEN_WORDS.split(text)]
    pieces = text.replace("\n", " \n").split(" ")
    pieces[0] = "\0" + pieces[0]
    return pieces


def as_written(piece: str) -> str:
    """The part of the text that a piece of :func:`cut_at_spaces` stands for."""
    return piece[1:] if piece[:1] == "\0" else piece if piece[:1] == "\n" else " " + piece


class PieceMemory(dict):
    """Ids of pieces of text; emptied when it holds too many."""

    def __init__(self, path: str, written: Callable[[object], str]):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self._written = written

    def learn(self, pieces: Iterable) -> None:
        """Encode those of ``pieces`` that are new."""
        new = set(pieces).difference(self)
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = set(pieces)
        self.encode(list(new))

    def encode(self, new: list) -> None:
        for start in range(0, len(new), ENCODED_AT_ONCE):
            part = new[start:start + ENCODED_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([self._written(piece) for piece in part], add_special_tokens=False)
            self.update((piece, np.array(encoding.ids, "<u4").tobytes()) for piece, encoding in zip(part, found))


class ByteLevelMemory(dict):
    """Ids of the pieces that :func:`cut_at_spaces` gives, found when first asked for.

    Plain words go straight to the tokenizer's merges: a word of letters is not
    split further, and signs after it start a new word. Emptied when it holds too
    many pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self._signs: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        mark = piece[:1] if piece[:1] in ("\0", "\n") else ""
        word = piece[len(mark):].rstrip(_SIGNS)
        if word.isalpha():
            merged = self.tokenizer.model.tokenize(_spelt(word if mark else " " + word))
            ids = array("I", [token.id for token in merged]).tobytes()
            signs = piece[len(mark) + len(word):]
            ids = (self._sign_ids("\n") if mark == "\n" else b"") + ids + (self._sign_ids(signs) if signs else b"")
        else:
            ids = self._encode(as_written(piece))
        self[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _sign_ids(self, signs: str) -> bytes:
        if signs not in self._signs:
            if len(signs) > 8:
                return self._encode(signs)
            self._signs[signs] = self._encode(signs)
        return self._signs[signs]


_SIGNS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{|}~"


def _spelt(word: str) -> str:
    """A word in the letters that byte-level tokenizers use for bytes."""
    return word.replace(" ", "\u0120") if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)


# Printable bytes stand for themselves, the others for the letters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


@lru_cache(maxsize=4)
def byte_level_memory(path: str) -> ByteLevelMemory:
    return ByteLevelMemory(path)


def encode_texts(texts: list[bytes | None], path: str) -> list[bytes]:
    """Ids of whole texts under a byte-level BPE, as little-endian unsigned 32-bit integers."""
    memory = byte_level_memory(path)
    cut = [cut_at_spaces((text or b"").decode()) for text in texts]
    return [b"".join(map(memory.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=4)
def token_sizes(path: str) -> np.ndarray:
    """Bytes of text behind each id of a byte-level BPE."""
    tokenizer = load_tokenizer(path)
    return np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], np.int64)
