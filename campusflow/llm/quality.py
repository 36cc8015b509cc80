"""Quality classifier: hashed word n-grams, logistic regression, FTRL updates.

Training reads labelled documents only, at most ``max_rows`` of them chosen by
a hash of their id. The choice is made among the labels and broadcast, so no other
text leaves the place where it is read. The chosen documents are dealt into shards
that train at the same time; the weights of the shards are averaged. The model is one vector of fixed size, so
scoring is a pass over the documents without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from campusflow.llm.common import map_texts, ship_package
from campusflow.llm.features import BITS, features

THRESHOLD = 0.3
MAX_ROWS = 16_000
SHARDS = 6


class Ftrl:
    """Follow-the-regularised-leader (proximal) updates of a logistic regression."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, index: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, index: np.ndarray, value: np.ndarray, label: float) -> None:
        w = self.weights(index)
        g = (sigmoid(w @ value) - label) * value
        n = self.n[index]
        self.z[index] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[index] = n + g * g


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def train_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "label",
                  id_col: str = "doc_id", max_rows: int = MAX_ROWS, shards: int = SHARDS, passes: int = 6,
                  bits: int = BITS) -> np.ndarray:
    """Weights learnt from the texts of ``docs`` that ``labels`` marks.

    Both have ``id_col``. Labels that are null or have no id or no document are
    left out. Without any rows all weights are 0 and every score is 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"),
                      F.xxhash64(F.col(id_col).cast("string")).alias("place"))
              .orderBy("place").limit(max_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "label"])
        data = [(*features(t, bits), y) for t, y in zip(part["text"], part["label"])]
        model = Ftrl(1 << bits)
        for turn in range(passes):
            for at in np.random.default_rng(turn).permutation(len(data)):
                model.learn(*data[at])
        w = model.weights(slice(None))
        used = np.flatnonzero(w)
        return pd.DataFrame({"feature": used, "weight": w[used]})

    # A stated number of partitions, so that small shards still train side by side.
    dealt = rows.withColumn("shard", F.pmod("place", F.lit(shards))).repartition(2 * shards, "shard")
    parts = dealt.groupBy("shard").applyInPandas(fit, "feature long, weight double")
    total = parts.groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(1 << bits)
    weights[total["feature"].to_numpy(np.int64)] = total["weight"].to_numpy() / shards
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                  keep: dict[str, str] | list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to the columns in ``keep`` (default: all columns).

    Null texts score as empty ones. Each row is scored by itself, so repeated
    rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = int(weights.size).bit_length() - 1

    def score(texts: list[bytes | None]) -> list[list]:
        w = shared.value
        return [[float(sigmoid(w[i] @ v)) for i, v in (features(t, bits) for t in texts)]]

    return map_texts(docs, text_col, keep or docs.columns, "score double", score)


def keep_good_texts(docs: DataFrame, weights: np.ndarray, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, whatever their columns are called."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    scored = score_quality(docs, weights, text_col, keep=names)
    return scored.filter(F.col("score") >= threshold).select(*[F.col(new).alias(c) for c, new in names.items()])
