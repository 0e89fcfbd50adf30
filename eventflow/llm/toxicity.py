"""Score toxicity by the nearest labelled examples.

Texts are vectors of TF-IDF weights over word stems. An inverted index
keeps the examples in blocks, with the highest weight of each stem in each
block. These bounds show which blocks can hold one of the nearest examples
by cosine; only those are scored, so the result is exact. The examples
vote, nearer ones with more weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.labelled import labelled_texts, remainder
from eventflow.llm.words import Texts, chunks, mixed, words

#: Most labelled documents to learn from.
EXAMPLES = 20_000
#: A stem is the first bytes of a word, with A-Z in lower case.
STEM = 6
#: Stems enter the index if they go with the label by at least this chi-squared value, occur in this many
#: examples, and these are toxic this many times as often as all are.
RELEVANCE, LEAST, LIFT = 15.0, 3, 3.0
#: Examples in a block, and how many nearest ones vote.
BLOCK, NEAREST = 64, 15


def stems(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the stem of every word."""
    found = words(texts, fold=True, by_kind=True)
    letters = texts.data[found.start] >= 65 if len(found.start) else np.zeros(0, bool)
    # Hash the stem alone: fold its bytes into one number.
    at = found.start[letters]
    left = np.minimum(found.end[letters] - at, STEM)
    code = np.zeros(len(at), np.uint64)
    for k in range(STEM):
        byte = texts.data[np.minimum(at + k, len(texts.data) - 1)]
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        code = code << np.uint64(8) | np.where(k < left, byte, 0).astype(np.uint64)
    return found.row[letters], mixed(code)


def weighed(row: np.ndarray, stem: np.ndarray, known: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in ``known`` and TF-IDF weight of each indexed stem, rows scaled to length 1."""
    place = np.minimum(np.searchsorted(known, stem), max(len(known) - 1, 0))
    hit = known[place] == stem if len(known) else np.zeros(len(stem), bool)
    key, count = np.unique(row[hit].astype(np.int64) * max(len(known), 1) + place[hit], return_counts=True)
    of, place = np.divmod(key, max(len(known), 1))
    weight = (1 + np.log(count)) * idf[place]
    length = np.sqrt(np.bincount(of, weight**2)) if len(of) else np.zeros(0)
    return of, place, weight / length[of]


class BlockMaxIndex:
    """Examples by stem, in blocks with the highest weight of each stem.

    Examples with equal vectors share one entry, which counts them, their toxic ones and names one.
    """

    def __init__(self, known: np.ndarray, idf: np.ndarray, vectors: np.ndarray, count: np.ndarray, toxic: np.ndarray, names: np.ndarray, prior: float):
        self.known, self.idf, self.prior = known, idf, prior
        order = np.lexsort((names, vectors.argmax(1))) if len(vectors) and len(known) else np.arange(len(vectors))
        self.count, self.toxic, self.names = count[order], toxic[order], names[order]
        blocks = -(-len(order) // BLOCK)
        padded = np.zeros((blocks * BLOCK, len(known)), np.float32)
        padded[: len(order)] = vectors[order]
        self.blocks = padded.reshape(blocks, BLOCK, -1).transpose(0, 2, 1).copy()  # block, stem, example
        self.highest = self.blocks.max(2).T.copy() if blocks else np.zeros((len(known), 0), np.float32)
        self.slope, self.shift = 1.0, 0.0
        self._calibrate(vectors[order])

    def nearest(self, place: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``NEAREST`` entries with the highest cosine above 0, highest first, and their cosines."""
        weight = weight.astype(np.float32)
        bound = weight @ self.highest[place] + np.float32(1e-5)
        entries, cosines = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 1e-5 or len(entries) == NEAREST and bound[block] < cosines[-1]:
                break
            near = weight @ self.blocks[block, place]
            cosines = np.concatenate([cosines, near])
            entries = np.concatenate([entries, block * BLOCK + np.arange(BLOCK)])
            best = np.lexsort((entries, -cosines))[:NEAREST]
            entries, cosines = entries[best], cosines[best]
        return entries[cosines > 0], cosines[cosines > 0]

    def votes(self, entries: np.ndarray, cosines: np.ndarray, without: int = -1) -> float:
        """Log-odds of the toxic share of these entries, weighed by cosine, less one example of entry ``without``."""
        pull = cosines.astype(float) ** 4
        own = entries == without
        share = self.toxic[entries] / self.count[entries]
        toxic, every = pull @ (self.toxic[entries] - own * share), pull @ (self.count[entries] - own)
        return float(np.log((toxic + self.prior) / (every - toxic + 1 - self.prior)))

    def _calibrate(self, vectors: np.ndarray) -> None:
        """Fit a logistic curve from the votes on each example by the others to its label."""
        x = np.zeros(len(vectors))
        for i, vector in enumerate(vectors):
            place = np.flatnonzero(vector)
            x[i] = self.votes(*self.nearest(place, vector[place]), without=i)
        at, design = np.array([0.0, 1.0]), np.stack([np.ones(len(x)), x], 1)
        for _ in range(25):  # Newton steps, held back by a weak pull towards the plain votes
            p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
            gradient = design.T @ (self.count * p - self.toxic) + (at - [0, 1])
            at = at - np.linalg.solve((design * (self.count * p * (1 - p))[:, None]).T @ design + np.eye(2), gradient)
        self.shift, self.slope = float(at[0]), max(float(at[1]), 0.1)

    def vote(self, place: np.ndarray, weight: np.ndarray) -> tuple[float, list[int]]:
        """Calibrated chance that a text is toxic, and the names of its three nearest examples."""
        entries, cosines = self.nearest(place, weight)
        odds = self.shift + self.slope * self.votes(entries, cosines)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), self.names[entries[:3]].tolist()


def fit(examples: DataFrame) -> BlockMaxIndex:
    """Index the ``examples`` (id, text, label 0 or 1)."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for part in chunks(batch.column(1)):
                row, stem = stems(part)
                found = pd.DataFrame({"row": row, "stem": stem.view(np.int64)}).value_counts().reset_index()
                own = part.first + found["row"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(labels[own].astype(np.int32)), pa.array(found["stem"]), pa.array(found["count"])], names=["id", "label", "stem", "n"])

    totals = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, toxic = float(totals[0]), float(totals[1])
    used = examples.select("id", "text", F.col("label").cast("int")).mapInArrow(terms, "id bigint, label int, stem bigint, n bigint")
    seen, bad = F.col("seen"), F.col("bad")
    spread = seen * (n - seen) * toxic * (n - toxic)
    relevance = F.when(spread > 0, F.pow(bad * n - seen * toxic, F.lit(2)) * n / spread).otherwise(0)
    chosen = (
        used.groupBy("stem").agg(F.count(F.lit(1)).cast("double").alias("seen"), F.sum("label").cast("double").alias("bad")).where((relevance >= RELEVANCE) & (seen >= LEAST) & (bad * n >= LIFT * toxic * seen))
    )
    entries = used.join(chosen, "stem").select("id", "label", "stem", "n", "seen").toPandas()  # bounded by EXAMPLES
    known, first = np.unique(entries["stem"].to_numpy(np.int64).view(np.uint64), return_index=True)
    idf = np.log((n + 1) / entries["seen"].to_numpy(float)[first]) + 1 if len(first) else np.zeros(0)
    ids, row = np.unique(entries["id"].to_numpy(np.int64), return_inverse=True)
    labels = np.zeros(len(ids))
    labels[row] = entries["label"]
    place = np.searchsorted(known, entries["stem"].to_numpy(np.int64).view(np.uint64))
    vectors = np.zeros((len(ids), len(known)), np.float32)
    vectors[row, place] = (1 + np.log(entries["n"].to_numpy(float))) * idf[place]
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True)) if len(vectors) else 1
    vectors, first, same = np.unique(vectors, axis=0, return_index=True, return_inverse=True) if len(vectors) else (vectors, np.zeros(0, int), np.zeros(0, int))
    same = same.reshape(-1)
    plain = n - len(ids)  # examples without an indexed stem show how often such a text is toxic
    prior = (toxic - labels.sum() + 0.5) / (plain + 2)
    return BlockMaxIndex(known, idf, vectors, np.bincount(same, minlength=len(first)), np.bincount(same, labels, len(first)), ids[first], min(prior, 0.49))


def toxicity_scores(docs: DataFrame, index: BlockMaxIndex, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text: ``id_col``, score (0 to 1), predicted (1 from ``threshold``), evidence.

    ``evidence`` has the ids of up to three nearest examples. Null and empty texts, and those
    without any indexed stem, score what such examples did. Repeated rows and null ids are
    returned as they come; an empty table gives an empty result; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = held.value
        for batch in batches:
            scores, evidence = np.full(batch.num_rows, nearest.prior), [[] for _ in range(batch.num_rows)]
            for part in chunks(batch.column(1)):
                of, place, weight = weighed(*stems(part), nearest.known, nearest.idf)
                begins = np.flatnonzero(np.diff(of, prepend=-1))
                for a, b in zip(begins, [*begins[1:], len(of)]):
                    scores[part.first + of[a]], evidence[part.first + of[a]] = nearest.vote(place[a:b], weight[a:b])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], names=["id", "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(score, f"id {kind}, score double, evidence array<bigint>")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones outside one fold of five (``held_out``)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(remainder("doc_id", 5) != 0)
    scores = toxicity_scores(docs, fit(labelled_texts(docs, labels, "toxic", EXAMPLES)))
    return scores.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "evidence")
