"""Find documents whose rule statistics are out of the ordinary, with an isolation forest.

Rules on repetition, symbols and word lengths usually get a threshold each.
Here the statistics are judged together: random splits separate an unusual
document from ordinary ones in few steps, so a short average path through
many random trees marks an anomaly. Labelled documents tell how short is
too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.words import SPACES, Texts, chunks, mixed, sums, words

#: Trees in the forest, and documents that each is grown from (a power of two).
TREES, SAMPLE = 128, 256
#: Steps between 0 and 1 at which a threshold may lie.
STEPS = 1 << 16
#: The fewest words of a document, and the largest percentage of its words in repeated windows.
LEAST_WORDS, REPEATED = 50, 50
#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _within(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set in start:end, for every pair."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[end] - total[start]


def statistics(texts: Texts) -> np.ndarray:
    """The STATISTICS of every row, one column each.

    They are the words, the characters in words, the characters of SYMBOLS, the lines with a
    word that equal an earlier line, and the words in windows that occur twice or more.
    """
    rows, (start, end) = texts.rows(), (texts.bounds[:-1], texts.bounds[1:])
    found = words(texts)
    n_words = np.bincount(found.row, minlength=rows)
    inside = ~np.isin(texts.data, np.frombuffer(SPACES, np.uint8))
    word_chars = _within(inside & ((texts.data & 0xC0) != 0x80), start, end)
    n_symbols = _within(np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8)), start, end)

    # A row's last line ends with the row.
    breaks = np.flatnonzero(texts.data == 10)
    line_start = np.sort(np.concatenate([start, breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([breaks, end]), kind="stable")
    filled = _within(inside, line_start, np.maximum(line_end, line_start)) > 0
    line_start, line_end = line_start[filled], line_end[filled]
    row = np.searchsorted(texts.bounds, line_start, "right") - 1
    line = sums(mixed(texts.data), line_start, line_end) ^ mixed(row)
    n_dup_lines = np.bincount(row, minlength=rows) - np.bincount(row[np.unique(line, return_index=True)[1]], minlength=rows)

    begin = np.arange(max(len(found.row) - WINDOW + 1, 0))
    begin = begin[found.row[begin] == found.row[begin + WINDOW - 1]]
    window = sums(found.hash, begin, begin + WINDOW) ^ mixed(found.row[begin])
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(found.row), bool)
    for k in range(WINDOW):
        repeated[begin[times[which] > 1] + k] = True
    n_repeat_words = np.bincount(found.row[repeated], minlength=rows)
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], 1)


def fails_base(stats: np.ndarray) -> np.ndarray:
    """Documents too short or too repetitive to judge any further."""
    return (stats[:, 0] < LEAST_WORDS) | (100 * stats[:, 4] > REPEATED * stats[:, 0])


def shares(stats: np.ndarray) -> np.ndarray:
    """What the forest splits on: length of words, symbols and repetition, each per word, so that long texts compare with short ones."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = stats.T
    return np.stack([word_chars, n_symbols, n_dup_lines + n_repeat_words], 1) / np.maximum(n_words, 1)[:, None]


class Forest(NamedTuple):
    """Complete binary trees, level by level: the statistic and value that each node splits at, and the path length at each bottom place."""

    statistic: np.ndarray
    value: np.ndarray
    length: np.ndarray


def _expected_path(rows: np.ndarray) -> np.ndarray:
    """Average steps that random splits take to separate one of ``rows`` rows."""
    n = np.maximum(np.asarray(rows, float), 2)
    return np.where(np.asarray(rows) > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, np.asarray(rows) > 1)


def grow(rows: np.ndarray, seed: int = 1) -> Forest:
    """Split SAMPLE of ``rows``, which are in no order, for each tree at random values of random statistics until each row is alone or the tree is deep enough.

    An isolation forest needs such small trees: among many rows, anomalies hide each other.
    """
    pick, depth = np.random.default_rng(seed), SAMPLE.bit_length() - 1
    forest = Forest(np.zeros((TREES, 2**depth - 1), np.int64), np.full((TREES, 2**depth - 1), np.inf), np.zeros((TREES, 2**depth)))
    for tree in range(TREES):
        # With enough rows, each tree has its own; else they share.
        own = rows[tree * SAMPLE : (tree + 1) * SAMPLE] if len(rows) >= TREES * SAMPLE else rows[pick.permutation(len(rows))[:SAMPLE]]
        waiting = [(0, 0, own)]
        while waiting:
            node, level, held = waiting.pop()
            low, high = (held.min(0), held.max(0)) if len(held) else (np.zeros(1), np.zeros(1))
            open_ = np.flatnonzero(high > low)
            if level == depth or not len(open_):
                # Rows that end above the bottom always turn left from here.
                forest.length[tree, (node + 1 << depth - level) - 2**depth] = level + _expected_path(len(held))
                continue
            which = pick.choice(open_)
            at = pick.uniform(low[which], high[which])
            forest.statistic[tree, node], forest.value[tree, node] = which, at
            right = held[:, which] > at
            waiting += [(2 * node + 1, level + 1, held[~right]), (2 * node + 2, level + 1, held[right])]
    return forest


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """How anomalous each row is: towards 1 for very short paths, about 0.5 for average ones."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for statistic, value, length in zip(*forest):
        node = np.zeros(len(rows), np.int64)
        for _ in range(SAMPLE.bit_length() - 1):
            node = 2 * node + 1 + (rows[every, statistic[node]] > value[node])
        total += length[node - len(value)]
    return 2 ** -(total / len(forest.value) / _expected_path(SAMPLE))


def threshold_of(step: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The anomaly that separates good documents from bad ones best, by the share of each on the right side; none without both kinds.

    ``good`` and ``bad`` are how many documents have an anomaly of at least ``step / STEPS`` and less than a step more.
    """
    if not good.sum() or not bad.sum():
        return np.inf
    order = np.argsort(step)
    at_least = lambda n: n[order][::-1].cumsum()[::-1] / n.sum()
    return float(step[order][np.argmax(at_least(bad) - at_least(good))] / STEPS)


def measured(docs: DataFrame) -> DataFrame:
    """The STATISTICS of every document (id, text), with its id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows()), *map(pa.array, statistics(part).T)], names=["id", *STATISTICS])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("string")).mapInArrow(measure, ", ".join([f"id {kind}", *(f"{k} bigint" for k in STATISTICS)]))


def fit(examples: DataFrame) -> tuple[Forest, float]:
    """A forest grown from labelled documents (id, text, label 0 or 1), and the anomaly from which a document is rejected."""
    # A text is measured with its label as part of the id.
    stats = measured(examples.select(F.struct("id", "label").alias("id"), "text"))
    return fit_measured(stats.select("id.*", *STATISTICS))


def fit_measured(examples: DataFrame) -> tuple[Forest, float]:
    """As :func:`fit`, from the STATISTICS of the labelled documents (id, label).

    Documents that fail the base rules take no part. All others count for the threshold, and
    each may be drawn for a tree. Only the rows of the trees and counts reach the driver.
    """
    short = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words"))
    judged = examples.where(~short).select("id", (F.col("label") == 1).alias("good"), *STATISTICS).persist()
    try:
        # Chosen by a hash, so that the same documents grow the same forest.
        drawn = judged.orderBy(F.xxhash64("id"), "id", *STATISTICS).limit(TREES * SAMPLE).select(*STATISTICS).toPandas()
        forest = grow(shares(drawn.to_numpy(np.int64)))
        known = judged.sparkSession.sparkContext.broadcast(forest)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = anomaly(known.value, shares(np.stack([c.to_numpy() for c in batch.columns[1:]], 1)))
                yield pa.RecordBatch.from_arrays([pa.array((found * STEPS).astype(np.int64)), batch.column(0)], names=["step", "good"])

        placed = judged.select("good", *STATISTICS).mapInArrow(place, "step bigint, good boolean")
        counts = placed.groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
    finally:
        judged.unpersist()
    return forest, threshold_of(*(counts[k].to_numpy(np.int64) for k in ("step", "good", "bad")))


def rule_statistics(docs: DataFrame, forest: Forest, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every row's whole text: ``id_col``, the STATISTICS, base_failed, kept, anomaly.

    ``kept`` is false for texts that fail the base rules and for those whose anomaly reaches
    ``threshold``. Null, empty and blank texts have no words and fail the base rules. Repeated
    rows and null ids are returned as they come; an empty table gives an empty result; other
    columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                stats = statistics(part)
                failed, found = fails_base(stats), anomaly(known.value, shares(stats))
                columns = [batch.column(0).slice(part.first, part.rows()), *map(pa.array, stats.T), pa.array(failed), pa.array(~failed & (found < threshold)), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *STATISTICS, "base_failed", "kept", "anomaly"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = ", ".join([f"id {kind}", *(f"{k} bigint" for k in STATISTICS), "base_failed boolean, kept boolean, anomaly double"])
    return texts.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def document_rule_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and verdict of all documents, with the forest fitted on labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("label"))
    # Labels meet the statistics, not the texts, which so need no shuffle.
    forest, threshold = fit_measured(measured(docs.select(F.col("doc_id").alias("id"), "text")).join(labels, "id"))
    return rule_statistics(docs, forest, threshold)
