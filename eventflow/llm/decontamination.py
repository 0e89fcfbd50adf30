"""Find documents that contain passages of a benchmark, even in another order.

Greedy string tiling: of the words that a document and a benchmark item
share, the longest matches are marked first, then the longest among what is
left, so that no word counts twice. An item is leaked where the marked
tiles cover enough of it, in whatever order they come.

Only runs of ``SEED`` words that both sides share can be part of a tile. A
filter of fixed size over the benchmark's runs picks them out of each
document, so that neither texts nor whole documents are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, chunks, sums, words

#: Words in a shared run, and so in the shortest tile.
SEED = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: The filter over the benchmark's runs has 2**FILTER_BITS bits.
FILTER_BITS = 24
_PRIME, _STEP = (1 << 61) - 1, 1_000_003


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word or number, A-Z in lower case, marks left out."""
    found = words(texts, fold=True, by_kind=True)
    lead = texts.data[found.start] if len(found.start) else np.zeros(0, np.uint8)
    real = (lead >= 128) | np.isin(lead, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
    return found.row[real], found.hash[real]


def _runs(row: np.ndarray, token: np.ndarray, length: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words within one row begins, and its hash."""
    begin = np.arange(max(len(token) - length + 1, 0))
    begin = begin[row[begin] == row[begin + length - 1]] if len(begin) else begin
    return begin, sums(token, begin, begin + length)


def _items(benchmark: DataFrame) -> DataFrame:
    """Words and runs of every benchmark item. An item shorter than a run is one run by itself only if it has SEED words."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, token = _tokens(part)
                begin, seed = _runs(row, token)
                rows = range(part.rows())
                own, runs = np.searchsorted(row, [*rows, part.rows()]), np.searchsorted(row[begin], [*rows, part.rows()])
                columns = [
                    batch.column(0).slice(part.first, part.rows()),
                    pa.array([token[own[i] : own[i + 1]].view(np.int64) for i in rows], pa.list_(pa.int64())),
                    pa.array([seed[runs[i] : runs[i + 1]].view(np.int64) for i in rows], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "item", "seeds"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(parts, f"item_id {kind}, item array<bigint>, seeds array<bigint>")


def _passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The stretches of each document made of runs that may be in the benchmark: id, words, seeds.

    Stretches follow each other in ``words``, parted by null.
    """
    first = F.call_function("shiftrightunsigned", F.col("seed"), F.lit(64 - FILTER_BITS))
    places = seeds.select(first.alias("place")).distinct().toPandas()["place"]  # at most 2**FILTER_BITS
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[places.to_numpy(int)] = True
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(held.value).astype(bool)
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, token = _tokens(part)
                begin, seed = _runs(row, token)
                hit = wanted[(seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                begin, seed = begin[hit], seed[hit]
                rows = np.unique(row[begin]) if len(begin) else []
                texts, runs = [], []
                for i in rows:
                    own = slice(*np.searchsorted(row[begin], [i, i + 1]))
                    at = begin[own]
                    stretches = np.split(at, np.flatnonzero(np.diff(at) > SEED) + 1)
                    texts.append([w for s in stretches for w in [*token[s[0] : s[-1] + SEED].view(np.int64).tolist(), None]])
                    runs.append(np.unique(seed[own]).view(np.int64).tolist())
                ids = batch.column(0).take(pa.array(part.first + np.asarray(rows, np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.list_(pa.int64())), pa.array(runs, pa.list_(pa.int64()))], names=["id", "words", "seeds"])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, words array<bigint>, seeds array<bigint>")


def _matches(item: list, text: list, length: int) -> list[tuple[int, int, int]]:
    """Maximal matches of at least ``length`` unmarked words as (size, place in item, place in text).

    Marked words are None. Runs are found by a rolling hash and compared word by word.
    """
    lead = pow(_STEP, length - 1, _PRIME)

    def rolling(words: list) -> Iterator[tuple[int, int]]:
        value = since = 0
        for i, word in enumerate(words):
            if word is None:
                value = since = 0
                continue
            if since >= length:
                value -= words[i - length] * lead
            value, since = (value * _STEP + word) % _PRIME, since + 1
            if since >= length:
                yield i - length + 1, value

    places = defaultdict(list)
    for i, value in rolling(item):
        places[value].append(i)
    found = []
    for j, value in rolling(text):
        for i in places.get(value, ()):
            if i and j and item[i - 1] is not None and item[i - 1] == text[j - 1]:
                continue  # part of a match that began earlier
            size = 0
            while i + size < len(item) and j + size < len(text) and item[i + size] is not None and item[i + size] == text[j + size]:
                size += 1
            if size >= length:
                found.append((size, i, j))
    return found


def tiles(item: list, text: list, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``item`` by non-overlapping stretches of ``text``: (size, place in item, place in text)."""
    item, text, marked = list(item), list(text), []
    length = max(least, 4 * least)
    while True:
        found = sorted(_matches(item, text, length), key=lambda m: (-m[0], m[1], m[2]))
        if found and found[0][0] > 2 * length:
            length = found[0][0]
            continue
        for size, i, j in found:
            if None not in item[i : i + size] and None not in text[j : j + size]:
                item[i : i + size] = text[j : j + size] = [None] * size
                marked.append((size, i, j))
            elif size > length:
                break  # what a longer tile has left of this one may be longest now
        else:
            if length == least:
                if not found:
                    return marked
                continue
            length = max(least, length // 2)


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item: ``id_col``, item_id, covered, tiles, longest.

    ``covered`` is the share of the item's words in tiles, ``longest`` the words of its longest
    tile. Null texts, null items and items of fewer than ``SEED`` words match nothing. Rows that
    repeat an id are searched together, repeated items too; rows with a null id are reported
    under null. Empty tables give an empty result; other columns are ignored.
    """
    items = saved(_items(benchmark), "benchmark-runs")
    seeds = items.select("item_id", F.size("item").alias("length"), F.explode("seeds").alias("seed"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    passages = saved(_passages(texts, seeds), "benchmark-passages")
    # Tiles of SEED words or more that cover enough of an item have at least this many runs in common with it.
    enough = F.sum("times") * SEED >= F.first("length") * coverage
    times = seeds.groupBy("seed", "item_id", "length").agg(F.count(F.lit(1)).alias("times"))
    shared = passages.select("id", F.explode("seeds").alias("seed")).distinct().join(times, "seed")
    pairs = shared.groupBy("id", "item_id").agg(enough.alias("enough")).where("enough").drop("enough")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, item_id, item, text in zip(*(c.to_pylist() for c in batch.columns)):
                marked = tiles(item, text)
                rows.append((key, item_id, sum(m[0] for m in marked) / len(item), len(marked), max([0, *(m[0] for m in marked)])))
            kinds = [batch.column(0).type, batch.column(1).type, pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=["id", "item_id", "covered", "tiles", "longest"])

    found = pairs.join(passages.drop("seeds"), pairs["id"].eqNullSafe(passages["id"])).select(pairs["id"], "item_id", "words")
    kinds = f"id {texts.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, covered double, tiles int, longest int"
    tiled = found.join(items, "item_id").select("id", "item_id", "item", "words").mapInArrow(tile, kinds)
    best = tiled.groupBy("id", "item_id").agg(F.max(F.struct("covered", "tiles", "longest")).alias("best"))
    return best.where(F.col("best.covered") >= coverage).select(F.col("id").alias(id_col), "item_id", "best.*")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain half or more of a benchmark item."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
