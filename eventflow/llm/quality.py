"""Score text quality with a logistic regression over hashed word n-grams.

The model learns by follow-the-regularised-leader updates, one example at a
time. Shards of the labelled sample are learned by separate tasks and their
weights averaged. A score is the sparse dot product of a text's n-gram
shares and the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.labelled import labelled_texts, remainder
from eventflow.llm.words import Texts, chunks, mixed, words

#: Features are hashed to 2**BITS places, which bounds the model at a few MB.
BITS = 18
#: Most labelled documents to learn from, and how many shards learn them.
EXAMPLES, SHARDS = 20_000, 4
#: Step size, its damping, L1 and L2 penalty, passes over the examples.
ALPHA, BETA, L1, L2, PASSES = 2.0, 0.1, 1e-3, 1e-3, 3
#: Shares of n-grams are small numbers; this brings them near 1.
SCALE = 10.0
_AGAIN = np.uint64(1)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and feature of every word and word pair, and the number of them in each row.

    Runs of one mark are words too. A word that repeats one of the two before
    it counts as "again", so that repetition looks alike whatever is repeated.
    """
    found = words(texts, by_kind=True)
    token = found.hash.copy()
    for back in (1, 2):
        again = (found.hash[back:] == found.hash[:-back]) & (found.row[back:] == found.row[:-back])
        token[back:][again] = _AGAIN
    together = found.row[1:] == found.row[:-1]
    pairs = mixed(token[:-1] + np.uint64(3) * token[1:])[together]
    row = np.concatenate([found.row, found.row[1:][together]])
    feature = (np.concatenate([mixed(token), pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    return row, feature, np.bincount(row, minlength=texts.rows())


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def learn(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes of follow-the-regularised-leader updates."""
    examples = []
    for part in chunks(texts):
        row, feature, size = features(part)
        key, count = np.unique(row << BITS | feature, return_counts=True)
        ends = np.searchsorted(key >> BITS, np.arange(part.rows() + 1))
        for i in range(part.rows()):
            own = slice(ends[i], ends[i + 1])
            examples.append((key[own] & ((1 << BITS) - 1), SCALE * count[own] / max(size[i], 1), labels[part.first + i]))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(PASSES):
        for at, x, y in examples:
            w = _weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return _weights(z, n)


def fit(examples: DataFrame) -> np.ndarray:
    """Average weights over the shards of ``examples`` (id, text, label 0 or 1); zeros if there are none."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        weights = learn(pa.array(rows["text"], pa.string()), rows["label"].to_numpy(float))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    dealt = examples.select("text", "label", F.xxhash64("id").alias("order")).withColumn("shard", F.pmod("order", F.lit(SHARDS)))
    learned = dealt.groupBy("shard").applyInPandas(shard, "feature bigint, weight double")
    model = learned.groupBy("feature").agg((F.sum("weight") / SHARDS).alias("weight")).toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    weights[model["feature"].to_numpy(int)] = model["weight"]
    return weights


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Chance that ``text`` is of good quality, 0 to 1. Null and empty texts have no features and score 0.5."""
    model = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in chunks(column):
            row, feature, size = features(part)
            found.append(SCALE * np.bincount(row, model.value[feature], part.rows()) / np.maximum(size, 1))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))))

    return score(text.cast("string"))


def quality_scores(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text: ``id_col``, score (0 to 1), predicted (1 from ``threshold``).

    Repeated rows and null ids are returned as they come, an empty table gives an
    empty result; other columns are ignored.
    """
    scored = docs.select(id_col, quality_score(docs.sparkSession, weights, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fitted(spark: SparkSession, sf_dir: str) -> np.ndarray:
    """Weights learned from the ``labels`` table, leaving one fold of four for tests."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    return fit(labelled_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels, "quality", EXAMPLES))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents; ``held_out`` marks the fold that was not learned from."""
    scores = quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), fitted(spark, sf_dir))
    return scores.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
