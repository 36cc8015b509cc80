"""Exact duplicates.

A few texts may make up a large part of a corpus, and a shuffle by digest would
send each of them to one task. The frequent digests are therefore found first
(Misra-Gries counters, combined over all partitions), their exact counts and
winners are computed with partial aggregation, and the winners are broadcast:
rows with a frequent digest are settled where they are read. All other digests
have bounded groups and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from campusflow.llm.common import keep_rows, number_rows, staged

SUPPORT = 0.001

EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS len,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
), w AS (
  SELECT text_sha256, count(*) AS group_size, arg_max(doc_id, (len, -doc_id)) AS keep_id FROM d GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM d JOIN w USING (text_sha256)
"""


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the longest original text, then the smallest id, then the first row."""
    return rows.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("length", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))).alias("best"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when they agree after all white space is deleted; a null
    text counts as empty, and empty texts equal each other. A digest in more
    than ``support`` of the rows is treated as frequent, so at most
    ``1 / support`` winners are broadcast. Rows repeated whole are copies like
    any other: one of them is kept. A row without an id stays only if no row of
    its group, among the longest, has one.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    return _marked(docs, F.monotonically_increasing_id(), id_col, text_col, support).drop("row")


def _marked(docs: DataFrame, row: Column, id_col: str, text_col: str, support: float) -> DataFrame:
    """The result of :func:`exact_duplicates` with the key ``row`` of each row."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = staged(docs.select(
        docs[id_col].alias("doc_id"),
        F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary"), 256).alias("text_sha256"),
        F.char_length(text).alias("length"),
        row.alias("row")), "digests")
    frequent = (rows.stat.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    hot = staged(_winners(rows.join(F.broadcast(frequent), "text_sha256", "left_semi")), "frequent_digests")
    marked = rows.join(F.broadcast(hot), "text_sha256", "left")
    settled = marked.filter(F.col("group_size").isNotNull())
    rest = marked.filter(F.col("group_size").isNull()).drop("group_size", "best")
    return settled.unionByName(rest.join(_winners(rest), "text_sha256")).select(
        "doc_id", (-F.col("best.id")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"), "text_sha256", "row")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` does not keep."""
    numbered, key = number_rows(docs, "numbered_texts")
    return keep_rows(numbered, key, _marked(numbered, F.col(key), id_col, text_col, SUPPORT).filter("kept"))
