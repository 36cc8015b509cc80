"""BPE encoding with reuse of text chunks, and decoding.

A rolling hash over the bytes cuts texts into chunks, so passages shared by
documents give equal chunks wherever they stand. A task encodes each distinct
chunk once. Only the tokens next to a cut can differ from those of the whole
text: the words on both sides of a join are put together again and encoded
anew, and where a chunk holds no word boundary the repair runs on through the
next ones. From the next word boundary on, tokens agree with those of the whole
text.

This holds for tokenizers that drop white space between words.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from campusflow.llm.common import map_texts
from campusflow.llm.tokens import PieceMemory, load_tokenizer

CHUNK_BITS = 8
REMEMBERED_CHUNKS = 30_000

# A fixed random number for each byte value.
_GEAR = np.random.default_rng(20).integers(0, 2**32, 256, np.uint32)


def cut_chunks(text: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    """Cut a text after each place where the hash of the last 16 bytes ends in zeros.

    Chunks average ``2 ** bits`` bytes.
    """
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for reach in (1, 2, 4, 8):
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    cuts = np.flatnonzero((rolling >> np.uint32(16 - bits)) & np.uint32((1 << bits) - 1) == 0) + 1
    edges = [0, *cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:]) if a < b]


class ChunkedEncoder:
    """Encodes texts by chunks; remembers words and chunks."""

    def __init__(self, path: str):
        self.words = PieceMemory(path, lambda word: word.decode())
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        cut = [cut_chunks(text.replace(b"\n", b" ")) for text in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        split = {chunk: chunk.split(b" ") for chunk in {c for chunks in cut for c in chunks} - self.chunks.keys()}
        joins = [self._joined_words(chunks, split) for chunks in cut]
        self.words.learn([w for words in split.values() for w in words[1:-1]] + [w for words in joins for w in words])
        ids = self.words.__getitem__
        for chunk, words in split.items():
            inner = b"".join(map(ids, words[1:-1]))
            self.chunks[chunk] = (words[0], inner, words[-1]) if len(words) > 1 else None
        out = []
        for chunks, repaired in zip(cut, joins):
            repaired = map(ids, repaired)
            parts = [next(repaired)]
            for chunk in chunks:
                if known := self.chunks[chunk]:
                    parts += (known[1], next(repaired))
            out.append(b"".join(parts))
        return out

    def _joined_words(self, chunks: list[bytes], split: dict[bytes, list[bytes]]) -> list[bytes]:
        """The word before the first word boundary of a text, those across its joins, and the last."""
        words, open_word = [], b""
        for chunk in chunks:
            parts = split.get(chunk)
            known = (parts[0], b"", parts[-1]) if parts and len(parts) > 1 else None if parts else self.chunks[chunk]
            if known:
                words.append(open_word + known[0])
                open_word = known[2]
            else:
                open_word += chunk
        return [*words, open_word]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkedEncoder:
    return ChunkedEncoder(path)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> list[str]:
    tokenizer = load_tokenizer(path)
    size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
    return [tokenizer.id_to_token(i) or "" for i in range(size)]


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of whole texts; ids are little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; repeated rows each get their row.
    """
    return map_texts(docs, text_col, {id_col: "doc_id"}, "ids binary",
                     lambda texts: [_encoder(tokenizer).encode([t or b"" for t in texts])])


def _decoded(ids: bytes | None, tokenizer: str) -> str:
    """The tokenizer has no decoding step of its own, so tokens are joined by spaces."""
    return " ".join(map(_vocabulary(tokenizer).__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer gives back for ``ids``; null ids give an empty text."""
    return map_texts(encoded, "ids", encoded.columns, "decoded string", lambda rows: [[_decoded(ids, tokenizer) for ids in rows]])


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) in one pass, with the rules of :func:`encode` and :func:`decode`."""
    def run(texts: list[bytes | None]) -> list[list]:
        ids = _encoder(tokenizer).encode([t or b"" for t in texts])
        return [ids, [_decoded(i, tokenizer) for i in ids]]

    return map_texts(docs, text_col, {id_col: "doc_id"}, "ids binary, decoded string", run)


def digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts and digests of ids and decoded texts, in one pass over the documents."""
    def run(texts: list[bytes | None]) -> list[list]:
        token = _vocabulary(tokenizer).__getitem__
        counts, ids_sha, text_sha = [], [], []
        for ids in _encoder(tokenizer).encode([t or b"" for t in texts]):
            numbers = np.frombuffer(ids, "<u4").tolist()
            counts.append(len(numbers))
            ids_sha.append(hashlib.sha256(ids).hexdigest())
            text_sha.append(hashlib.sha256(" ".join(map(token, numbers)).encode()).hexdigest())
        return [counts, ids_sha, text_sha]

    return map_texts(docs, text_col, {id_col: "doc_id"}, "n_tokens long, ids_sha256 string, decoded_sha256 string", run)
