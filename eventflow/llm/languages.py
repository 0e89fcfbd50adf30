"""Infer the mixture of languages in each document.

Every word is taken to come from one language; its likelihood in each is
that of its letter n-grams. Expectation-maximisation estimates what share
of the words each language has. Languages that do not raise the likelihood
by more than a penalty are left out, starting with the smallest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.labelled import remainder
from eventflow.llm.words import Texts, chunks

#: Letter n-grams have GRAM bytes and are hashed to 2**BITS places.
GRAM, BITS = 4, 16
#: Most documents of each language to learn from.
EXAMPLES = 2_000
#: Log-likelihood that a further language must add for each doubling of a text's words.
PENALTY = 3.0
ROUNDS = 12
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
has_letter = regex.compile(r"\p{L}").search


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter, where words begin among them, and each word's row."""
    letters = _LETTER[texts.data]  # everything else is 0 and parts words
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[texts.bounds[:-1][texts.bounds[:-1] < len(letters)]] = True
    first &= inside
    code, earlier = letters.astype(np.uint32), letters
    alive = ~first
    for _ in range(GRAM - 1):  # letters before the word begins stay 0
        earlier = np.concatenate([earlier[:1] * 0, earlier[:-1]])[: len(letters)]
        earlier = earlier * alive
        code = code * np.uint32(0x01000193) + earlier
        alive = alive & np.concatenate([alive[:1], alive[:-1]])[: len(letters)]
    gram = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[inside]
    starts = np.flatnonzero(first)
    return gram, np.flatnonzero(first[inside]), np.searchsorted(texts.bounds, starts, "right") - 1


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each n-gram in them, from (text, lang) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, own = np.unique(batch.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            total = np.zeros(len(names) << BITS, np.int64)
            for part in chunks(batch.column(0)):
                gram, start, row = grams(part)
                if len(start):
                    of = np.repeat(own[part.first + row], np.diff([*start, len(gram)]))
                    total += np.bincount(of << BITS | gram, minlength=len(total))
            at, gram = np.nonzero(total.reshape(len(names), -1))
            yield pa.RecordBatch.from_arrays([pa.array(names[at].tolist(), pa.string()), pa.array(gram), pa.array(total[total > 0])], names=["lang", "gram", "n"])

    counts: pd.DataFrame = docs.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(names)), 0.1)
    table[counts["gram"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"]
    return names, np.log(table / table.sum(0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, start: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages after expectation-maximisation from ``share``, and the log-likelihood."""
    size = np.diff([*start, len(likelihood)])
    every = np.ones((likelihood.shape[1], 1), np.float32)
    for _ in range(ROUNDS):
        part = likelihood * np.repeat(share, size, 0)
        part /= part @ every + np.float32(1e-30)
        share = np.add.reduceat(part, start) / size[:, None]
    total = ((likelihood * np.repeat(share, size, 0)) @ every)[:, 0]
    return share, np.add.reduceat(np.log(total + 1e-30), start)


def mixtures(texts: Texts, model: np.ndarray) -> np.ndarray:
    """Share of each language in every row; all 0 in rows without letters."""
    gram, start, row = grams(texts)
    shares = np.zeros((texts.rows(), model.shape[1]), np.float32)
    if not len(start) or not model.shape[1]:
        return shares
    logs = np.add.reduceat(model[gram], start)
    logs = np.maximum(logs - logs.max(1, keepdims=True), -30)
    rows, begin, size = np.unique(row, return_index=True, return_counts=True)
    alone = np.add.reduceat(logs, begin)
    best = alone.argmax(1)
    shares[rows, best] = 1
    penalty = PENALTY * np.log2(size + 1)
    # No mixture has a log-likelihood above 0 here, so only these rows can gain from a second language.
    mixed = np.flatnonzero(alone.max(1) < -penalty)
    if not len(mixed):
        return shares
    keep = np.isin(row, rows[mixed])
    likelihood, begin = np.exp(logs[keep]), np.cumsum(size[mixed]) - size[mixed]
    penalty, single = penalty[mixed], alone.max(1)[mixed]
    share, value = _mixture(likelihood, begin, np.full((len(mixed), model.shape[1]), 1 / model.shape[1], np.float32))
    for _ in range(model.shape[1] - 2):  # leave out the smallest share as long as that costs less than the penalty
        fewer = share.copy()
        fewer[np.arange(len(mixed)), np.where(share > 0, share, 2).argmin(1)] = 0
        fewer /= np.maximum(fewer.sum(1, keepdims=True), 1e-30)
        fewer, lower = _mixture(likelihood, begin, fewer)
        better = ((share > 0).sum(1) > 1) & (lower > value - penalty)
        share[better], value[better] = fewer[better], lower[better]
    several = value - single > penalty * np.maximum((share > 0).sum(1) - 1, 1)
    shares[rows[mixed[several]]] = share[several]
    return shares


def document_mixtures(docs: DataFrame, names: list[str], model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every row's whole text: ``id_col``, lang_pred, score, languages.

    ``languages`` maps each language found to its share of the words, lang_pred has the
    largest share and score is that share. A text that is null or has no letter gives
    ``und``, 0 and no languages, as does a model without languages. Repeated rows and null
    ids are returned as they come; an empty table gives an empty result; other columns are
    ignored. Of languages with equal shares, the first by name is predicted.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mixtures(part, known.value) for part in chunks(batch.column(1))]
            rows = np.concatenate(found) if found else np.zeros((0, len(names)))
            lettered = [t is not None and has_letter(t) is not None for t in batch.column(1).to_pylist()]
            top = rows.argmax(1) if names else np.zeros(len(rows), int)
            told = [ok and bool(names) and row[k] > 0 for ok, row, k in zip(lettered, rows, top)]
            columns = [
                batch.column(0),
                pa.array([names[k] if ok else "und" for ok, k in zip(told, top)], pa.string()),
                pa.array([float(min(row[k], 1)) if ok else 0.0 for ok, row, k in zip(told, rows, top)], pa.float64()),
                pa.array([[(names[k], float(row[k])) for k in np.flatnonzero(row)] if ok else [] for ok, row in zip(told, rows)], pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "languages"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(infer, f"id {kind}, lang_pred string, score double, languages map<string,double>").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from known ones outside one fold of four (``held_out``)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = docs.where((remainder("doc_id", 4) != 2) & F.col("lang").isNotNull())
    # A hash of the id chooses. Only ids with about twice as many of the lowest hashes as needed are ranked.
    order = F.xxhash64("doc_id")
    share = (order.cast("double") + 2.0**63) / 2.0**64
    few = known.groupBy("lang").agg((2 * EXAMPLES / F.count(F.lit(1))).alias("share"))
    near = known.select("doc_id", "lang").join(few, "lang").where(share <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= EXAMPLES).select("doc_id")
    names, model = learn(known.join(F.broadcast(chosen), "doc_id", "left_semi"))
    return document_mixtures(docs, names, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")
