"""The corpus operators applied to the stored tables.

Every function takes the session and the folder of the tables, reads whole
tables and returns one DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from campusflow.llm import bpe, decontaminate, exact, licences, quality, repeats, sharding, simhash, suffixes, token_counts, token_files, whitening
from campusflow.llm.tokens import tokenizer_path
from campusflow.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "documents")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(documents(spark, root))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_weights(spark: SparkSession, root: str, docs: DataFrame) -> np.ndarray:
    """A quality model learnt from the labelled documents outside the held-out fifth."""
    labels = _table(spark, root, "labels").filter(~_held_out(F.col("doc_id")))
    return quality.train_quality(docs, labels, label_col="quality")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    docs = documents(spark, root)
    scored = quality.score_quality(docs, quality_weights(spark, root, docs), keep={"doc_id": "doc_id"})
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    found = decontaminate.find_passages(documents(spark, root), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
                        (F.col("n_hit") > 0).alias("contaminated"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents as token files and list what the files hold."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(documents(spark, root), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    return bpe.digests(documents(spark, root), tokenizer_path("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(documents(spark, root))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without word passages that occurred before."""
    return repeats.remove_repeated_words(documents(spark, root)).drop("kept_text")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte passages that occur more than once."""
    return suffixes.remove_repeated_bytes(documents(spark, root)).drop("kept")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The paragraphs of all documents that state a licence."""
    docs = documents(spark, root)
    return licences.find_licences(docs, licences.train_licences(docs))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place, and the shard it would have with one more."""
    tree = sharding.even_tree(shards)
    placed = sharding.assign_shards(documents(spark, root), tree, grown=sharding.with_shard(tree))
    return placed.withColumn("law", F.lit("key"))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """Every embedding's place along each principal component, in units of its spread."""
    vectors = _table(spark, root, "embeddings")
    model = whitening.fit_whitening(vectors, components)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
