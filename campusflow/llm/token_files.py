"""Compact files of token ids.

Ids are replaced by their frequency rank over the whole corpus, so that common
ids become small numbers, and stored in 1 to 4 bytes each. The byte counts lie
apart from the data, four to a control byte, which lets a reader turn them into
positions with one table lookup and decode a block without a loop.

Layout below ``path``:

    ranks/      (rank, id), one row for each id of the vocabulary
    documents/  shard, start (ids of the shard before this document), doc_id,
                count, control, data; shards and their rows in ascending doc_id

The files are written and read by Spark, so any store that it reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.common import blocks, map_texts, staged
from campusflow.llm.tokens import encode_texts, load_tokenizer

# Bytes taken by each of the four numbers that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_WEIGHTS = np.array([1, 4, 16, 64], np.uint8)
PACKED_AT_ONCE = 1_000_000  # bytes
_DOCUMENTS = "shard int, start long, doc_id long, count long, control binary, data binary"


def _cut(joined: bytes, sizes: np.ndarray) -> list[bytes]:
    """Cut bytes into pieces of the given sizes."""
    ends = np.cumsum(sizes).tolist()
    return [joined[start:end] for start, end in zip([0, *ends], ends)]


def _code_places(counts: np.ndarray) -> np.ndarray:
    """Where the codes of all documents' numbers stand, if each document fills whole control bytes."""
    unused = -counts % 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(unused) - unused, counts)


def pack_documents(numbers: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document.

    ``numbers`` are the unsigned 32-bit numbers of all documents, one after another.
    """
    numbers = numbers.astype("<u4")
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    controls = -(-counts // 4)
    codes = np.zeros((controls.sum(), 4), np.uint8)
    codes.reshape(-1)[_code_places(counts)] = more
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= more[:, None]]
    ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(more + np.int64(1))))[np.cumsum(counts)]
    return _cut((codes @ _WEIGHTS).astype(np.uint8).tobytes(), controls), _cut(data.tobytes(), np.diff(ends, prepend=0))


def unpack_documents(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The numbers of all documents that :func:`pack_documents` stored, one after another."""
    size = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].reshape(-1)[_code_places(counts)]
    start = np.cumsum(size) - size
    raw = np.frombuffer(b"".join([*data, b"\0\0\0"]), np.uint8)
    out = raw[start].astype(np.uint32)
    for more in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > more)
        out[longer] |= raw[start[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return out


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    (control,), (data,) = pack_documents(numbers, np.array([len(numbers)]))
    return control, data


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` stored."""
    return unpack_documents([control], [data], np.array([count]))


def _ranked_ids(encoded: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """All ids, the most frequent first, ties and unused ids by number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            every = b"".join(batch.column("ids").to_pylist())
            total += np.bincount(np.frombuffer(every, kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(vocabulary, np.int64)
    total[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return np.argsort(-total, kind="stable")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shards: int | None = None) -> None:
    """Encode whole texts and store their ids below ``path``, each text closed by ``end_id``.

    Documents are stored in ascending id order; rows without an id come first,
    and rows with equal ids follow each other. Null texts count as empty.
    """
    spark = docs.sparkSession
    vocabulary = max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    end = end_id.to_bytes(4, "little")

    def ids_of(texts: list[bytes | None]) -> list[list]:
        found = [ids + end for ids in encode_texts(texts, tokenizer)]
        every = np.frombuffer(b"".join(found), "<u4").astype(kind)
        return [_cut(every.tobytes(), np.array([len(ids) for ids in found]) // 4 * every.itemsize)]

    encoded = staged(map_texts(docs, text_col, {id_col: "doc_id"}, "ids binary", ids_of), "token_ids")
    order = _ranked_ids(encoded, vocabulary, kind)
    spark.createDataFrame(enumerate(order.tolist()), "rank int, id int").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.empty(vocabulary, np.uint32)
    rank[order] = np.arange(vocabulary)
    shared = spark.sparkContext.broadcast(rank)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in blocks(batches, PACKED_AT_ONCE, "ids"):
            every = batch.column("ids").to_pylist()
            counts = np.array([len(ids) for ids in every], np.int64) // np.dtype(kind).itemsize
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            control, data = pack_documents(shared.value[np.frombuffer(b"".join(every), kind)], counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts), batch.column(1), pa.array(counts), pa.array(control, pa.binary()),
                 pa.array(data, pa.binary())], ["shard", "start", "doc_id", "count", "control", "data"])

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (encoded.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("shard"), F.col("doc_id").cast("long"), "ids")
     .mapInArrow(place, _DOCUMENTS).write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as (doc_id, start, ids): ``ids`` are little-endian
    unsigned 32-bit integers and ``start`` counts the ids of all documents before."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")
    table = spark.sparkContext.broadcast(ranks["id"].to_numpy(np.uint32))
    rows = spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")
    sizes = rows.groupBy("shard").agg(F.sum("count").alias("n")).orderBy("shard").toPandas()
    before = spark.createDataFrame(zip(sizes["shard"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()),
                                   "shard int, before long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, PACKED_AT_ONCE, "data"):
            control, data, counts = (batch.column(name).to_pylist() for name in ("control", "data", "count"))
            numbers = unpack_documents(control, data, np.array(counts))
            ids = _cut(table.value[numbers].astype("<u4").tobytes(), 4 * np.array(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return (rows.join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "control", "data", "count")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
