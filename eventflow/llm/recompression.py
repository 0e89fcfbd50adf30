"""Remove passages that repeat earlier ones word for word, found by recompression.

Every round gives names to runs of one symbol and to pairs of neighbours,
so that a sequence becomes shorter. A name is a hash of what it stands for,
so all tasks give equal runs and pairs equal names without asking each
other. Which neighbours pair up depends on their names alone; so equal
passages have equal symbols inside, except near their ends.

Each symbol knows the stretch of words that settled it. A window takes one
of the symbols settled within it as its anchor, so equal windows have equal
anchors. Spark counts the anchors' names over all documents. Only windows
whose anchor is shared can repeat, and these are compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.repeats import NO_ID, Anchors, covered, expanded, keyed, suspects
from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, chunks, mixed, sums, words

#: Rounds of naming. Each makes symbols longer, and the stretch that settles them too.
ROUNDS = 2


def symbols(row: np.ndarray, word: np.ndarray, begin: np.ndarray, end: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name of each symbol after ``rounds``, and the words [low, high) that settled it.

    ``begin`` and ``end`` are the bounds of each row's words. What depends on where a row
    begins or ends reaches beyond it, so no window can contain it.
    """
    name, low, high = word, np.arange(len(word)), np.arange(len(word)) + 1
    for k in range(rounds):
        if not len(name):
            break
        # Runs of one symbol.
        first = np.ones(len(name), bool)
        first[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(name)) - 1
        length, base, of = last - at + 1, name[at], row[at]
        run = np.where(length > 1, mixed(base ^ mixed(length, 7)), base)
        # Both neighbours decide how far a run goes and whether it pairs up.
        after = np.minimum(last + 1, len(name) - 1)
        low = np.where((at > 0) & (row[at - 1] == of), low[at - 1], begin[of] - 1)
        high = np.where((last + 1 < len(name)) & (row[after] == of), high[after], end[of] + 1)
        # A symbol of the left half of the alphabet joins a following one of the right half.
        right = (mixed(base, 11 + k) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(run), bool)
        joins[:-1] = ~right[:-1] & right[1:] & (of[:-1] == of[1:])
        joined = np.zeros(len(run), bool)
        joined[1:] = joins[:-1]
        pair = np.where(joins, mixed(run + np.uint64(3) * np.roll(run, -1), 13), run)
        high = np.where(joins, np.roll(high, -1), high)
        row, name, low, high = of[~joined], pair[~joined], low[~joined], high[~joined]
    return name, low, high


def _smallest(value: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of the smallest of value[first:last] for each pair; the leftmost among equals."""
    size, best, result = 1, np.arange(len(value)), np.zeros(len(first), np.int64)
    span = last - first
    while True:
        own = (span >= size) & (span < 2 * size)
        a, b = best[first[own]], best[last[own] - size]
        result[own] = np.where(value[b] < value[a], b, a)
        if not (span >= 2 * size).any():
            return result
        a, b = best[:-size], best[size:]
        best = np.concatenate([np.where(value[b] < value[a], b, a), best[len(best) - size :]])
        size *= 2


def anchors(texts: Texts, width: int) -> Anchors:
    """Runs of ``width``-word windows with the same anchor symbol; a window without one is its own anchor."""
    found = words(texts)
    n = len(found.row)
    bound = np.searchsorted(found.row, np.arange(texts.rows() + 1))
    begin, end = bound[:-1], bound[1:]
    window = np.arange(max(n - width + 1, 0))
    window = window[found.row[window] == found.row[window + width - 1]] if len(window) else window
    if not len(window):
        return Anchors(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    name, low, high = symbols(found.row, found.hash, begin, end)
    # Symbols settled within a window are consecutive: both bounds rise.
    first = np.cumsum(np.bincount(np.maximum(low, 0) + (low >= 0), minlength=n + 2))[window]
    last = np.cumsum(np.bincount(high, minlength=n + 2))[window + width]
    some = last > first
    anchor = np.full(len(window), -1)
    anchor[some] = _smallest(mixed(name, 17), first[some], last[some])
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (anchor[1:] < 0) | (found.row[window[1:]] != found.row[window[:-1]])
    at = np.flatnonzero(new)
    chosen, start = anchor[at], window[at]
    held = chosen >= 0
    names = sums(found.hash, np.where(held, low[chosen], start), np.where(held, high[chosen], start + width))
    row = found.row[start]
    return Anchors(row, start - begin[row], np.diff(np.append(at, len(window))), names)


def _kept_text(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def without_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the words in every ``width``-word window that also begins earlier, in the order of ids.

    Returns ``id_col``, n_words, n_removed, kept_text (words joined by blanks; null where nothing
    was removed) and kept_sha256 (of that text or of all words). ``id_col`` must be an integer
    column. Null texts and texts without words keep nothing. Null ids come before all others. Rows
    that repeat an id share its places: what is first at a place in one of them stays in all.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = keyed(docs, id_col, text_col)
    held = suspects(texts, lambda part: anchors(part, width))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column(0).to_numpy(), batch.column(2)
            for part in chunks(batch.column(1)):
                found = words(part)
                bound = np.searchsorted(found.row, np.arange(part.rows() + 1))
                own = [expanded(places[part.first + i].values, max(bound[i + 1] - bound[i] - width + 1, 0)) for i in range(part.rows())]
                row, start = np.repeat(np.arange(part.rows()), [len(x) for x in own]), np.concatenate(own)
                at = bound[row] + start
                a, b = sums(found.hash, at, at + width), sums(mixed(found.hash, 19), at, at + width)
                columns = [a.view(np.int64), b.view(np.int64), ids[part.first + row], start.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "id", "start"])

    windows = held.mapInArrow(compare, "a bigint, b bigint, id bigint, start int")
    # The first of equal windows stays. Copies collapse before the shuffle.
    firsts = windows.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("first"))
    stays = saved(firsts.groupBy("first.id").agg(F.collect_list("first.start").alias("stays")), "first-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, places, stay, whole in zip(*batch.columns):
                word = text.as_py().encode().split()
                gone = expanded(places.values, max(len(word) - width + 1, 0))
                if stay.is_valid:
                    gone = np.setdiff1d(gone, stay.values.to_numpy(), assume_unique=True)
                removed = covered(gone, width, len(word))
                kept = [w for w, out in zip(word, removed.tolist()) if not out]
                rows.append((key.as_py(), whole.as_py(), int(removed.sum()), b" ".join(kept).decode(), _kept_text(kept)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=["id", "print", "n_removed", "kept_text", "kept_sha256"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text.encode().split() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(w) for w in found], pa.int64()), pa.array([_kept_text(w) for w in found], pa.string())], names=["id", "print", "n_words", "all_sha256"])

    # Rows that repeat an id are told apart by a hash of their text.
    text_print = F.xxhash64("text").alias("print")
    changed = held.join(stays, "id", "left").select("id", "text", "places", "stays", text_print)
    changed = changed.mapInArrow(cut, "id bigint, print bigint, n_removed bigint, kept_text string, kept_sha256 string").where("n_removed > 0")
    changed = saved(changed, "repeats-removed").dropDuplicates(["id", "print"])
    everything = texts.select("id", "text", text_print).mapInArrow(counted, "id bigint, print bigint, n_words bigint, all_sha256 string")
    return everything.join(changed, ["id", "print"], "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        "kept_text",
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents less every passage of 20 or more words that an earlier one has."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept_text")
