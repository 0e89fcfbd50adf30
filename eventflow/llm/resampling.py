"""Draw the documents whose words look most like those of a target corpus.

Words, or runs of words, are hashed to buckets. A bucket gains weight by how
much more often the target uses it than the documents do; a document's score
is its total weight plus Gumbel noise made from its id, so that the highest
scores are a weighted draw without replacement that comes out the same in
every run.

Buckets are CRC-32 values of the words' bytes. Distinct words of equal
length form a matrix of bytes, and one step per column updates the values of
all its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, chunks

#: Words beyond this many bytes are rare; each is hashed alone instead of column by column.
LONG = 256
#: What each byte becomes: a-z, 0-9 and bytes beyond ASCII stay, A-Z turn to lower case, all else parts words.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_FOLDED[65:91] = np.arange(97, 123)


def _crc_steps() -> np.ndarray:
    """What CRC-32 makes of each byte, by its polynomial, eight bits at a time."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def _distinct(data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct strings of ``length`` bytes at ``start`` as rows of a matrix, and the row of each."""
    every = data[start[:, None] + np.arange(length)]
    if length > 8:
        found, back = np.unique(every.view(f"S{length}").ravel(), return_inverse=True)
        return found.view(np.uint8).reshape(-1, length), back
    padded = np.zeros((len(start), 8), np.uint8)
    padded[:, :length] = every
    found, back = np.unique(padded.view(np.uint64).ravel(), return_inverse=True)
    return found.view(np.uint8).reshape(-1, 8)[:, :length], back


def crc32s(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for every pair."""
    length = end - start
    found = np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, own in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > LONG:
            found[own] = [zlib.crc32(data[start[i] : end[i]]) for i in own]
            continue
        matrix, back = _distinct(data, start[own], size)
        crc = np.full(len(matrix), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _STEPS[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        found[own] = (crc ^ np.uint32(0xFFFFFFFF))[back]
    return found


def features(texts: Texts, buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words, and the number of words in each row."""
    folded = _FOLDED[texts.data]
    inside = folded != 32
    breaks = np.ones(len(folded) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=breaks[1:-1])
    breaks[texts.bounds] = True
    at = np.flatnonzero(breaks)
    full = inside[at[:-1]]
    start, end = at[:-1][full], at[1:][full]
    row = np.searchsorted(texts.bounds, start, "right") - 1
    # One blank stays of what parts two words of a row.
    kept = inside.copy()
    kept[end[end < len(kept)]] = True
    place = np.cumsum(kept) - 1
    joined, size = folded[kept], end - start
    start = place[start]
    end = start + size
    rows, found = [], []
    for run in range(1, longest + 1):
        first = np.arange(max(len(row) - run + 1, 0))
        first = first[row[first] == row[first + run - 1]]
        rows.append(row[first])
        found.append(crc32s(joined, start[first], end[first + run - 1]) % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64), np.bincount(row, minlength=texts.rows())


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """How many features fall in each bucket: bucket, n. Each task sums its texts before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch.column(0)):
                total += np.bincount(features(part, buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """What each bucket adds to a document's weight: a thousand times the log of its smoothed share in the target over that in ``docs``."""
    every = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    counts = every.join(bucket_counts(docs, buckets, longest).withColumnRenamed("n", "s"), "bucket", "left").join(
        bucket_counts(target, buckets, longest).withColumnRenamed("n", "t"), "bucket", "left"
    )
    counts = counts.fillna(0, ["s", "t"]).toPandas()  # one row a bucket
    s, t = (counts[k].to_numpy(np.int64) for k in ("s", "t"))
    above, below = (t + 1) * (s.sum() + buckets).astype(float), (s + 1) * (t.sum() + buckets).astype(float)
    gains = np.zeros(buckets)
    gains[counts["bucket"]] = np.floor(1000 * np.log(above / below))
    return gains


def _weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """Words, features and weight of every row: id, n_words, n_features, weight."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, bucket, size = features(part, len(known.value), longest)
                weight = np.bincount(row, known.value[bucket], part.rows()).astype(np.int64)
                columns = [batch.column(0).slice(part.first, part.rows()), pa.array(size), pa.array(np.bincount(row, minlength=part.rows())), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, f"id {docs.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: str = "2024", buckets: int = 10_000, longest: int = 1, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents, those most like ``target``: ``id_col``, n_features, weight, score, rank.

    ``target`` has the same ``text_col``. Only documents of ``least_words`` words or more are
    drawn; ``rank`` counts the drawn ones from 1, highest score first and equal scores by id, and
    is null for all others. Null and empty texts have no features and weight 0. A null id takes
    part as an empty string. Repeated rows are separate documents; those that tie in id as well
    rank in any order. An empty table gives an empty result, an empty target weights by rarity
    alone; other columns are ignored.
    """
    texts = F.col(text_col).cast("string").alias("text")
    docs = docs.select(F.col(id_col).alias("id"), texts)
    gains = bucket_gains(docs.select("text"), target.select(texts), buckets, longest)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = _weighted(docs, gains, longest).select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("may"))
    # Written first, since cutting the order into ranges reads the rows twice.
    scored = saved(scored, "document-weights")

    # Ranges of the order are sorted side by side; a row's rank is its place there plus the rows of all ranges before.
    order = [F.col("may").desc(), F.col("score").desc(), F.col("id").asc()]
    place = F.monotonically_increasing_id()
    placed = saved(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "document-order")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("range").agg(F.count(F.when(F.col("may"), 1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = F.col("may") & (rank <= F.floor(percent * F.col("all") / 100))
    return placed.join(F.broadcast(ranges), "range").select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by the likeness of their words to those of the benchmark."""
    return resampled(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
