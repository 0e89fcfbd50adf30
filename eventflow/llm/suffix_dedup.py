"""Remove byte strings that repeat earlier ones, with suffix arrays of sharded text.

Equal windows hold the same smallest hash of a short byte string, so that
hash sends them to the same shard. Only text whose hash occurs twice goes
there at all. A task sorts its shard part by part, so its memory depends on
the size of a part and not on that of the shard. In each part an induced sort
brings equal windows together: neighbours with a common prefix of a whole
window are copies, and the earliest of them stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.induced_sort import sorted_suffixes
from eventflow.llm.repeats import NO_ID, Anchors, covered, expanded, keyed, suspects
from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, mixed, powers

#: Bytes in the short strings by which windows are sent to shards.
GRAM = 24
#: Bytes of text that a shard should hold.
SHARD = 4 << 20
#: Bytes of text that are sorted at once. Text with the same hash stays together, even if there is more of it.
PART = 1 << 19


def _lowest(value: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values, from the minima of whole blocks."""
    n = len(value) - width + 1
    blocks = np.append(value, np.full(-len(value) % width, np.iinfo(value.dtype).max, value.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchors(texts: Texts, width: int) -> Anchors:
    """Runs of ``width``-byte windows with the same lowest hash of a ``GRAM``-byte string."""
    gram, n = min(GRAM, width), len(texts.data)
    sizes = np.diff(texts.bounds)
    if n < width or sizes.max() < width:
        return Anchors(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[texts.data] * powers(n), out=total[1:])
    value = mixed((total[gram:] - total[:-gram]) * powers(n + 1, inverse=True)[: n + 1 - gram])
    # The low half holds the place, so that the leftmost of equal strings counts and a text may repeat itself.
    lowest = _lowest(value >> np.uint64(32) << np.uint64(32) | np.arange(len(value), dtype=np.uint64), width - gram + 1)
    # Windows must not cross from one text to the next.
    inside = np.repeat(texts.bounds[1:], sizes)[: len(lowest)] - np.arange(len(lowest)) >= width
    new = inside.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    new[texts.bounds[:-1][texts.bounds[:-1] < len(new)]] |= inside[texts.bounds[:-1][texts.bounds[:-1] < len(new)]]
    start = np.flatnonzero(new)
    count = np.add.reduceat(inside, start, dtype=np.int64) if len(start) else start
    row = np.searchsorted(texts.bounds, start, "right") - 1
    return Anchors(row, start - texts.bounds[row], count, value[(lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)])


_BYTES = mixed(np.arange(256), 23)


def parts(rows: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Rows of name, id, start and bytes, ordered by name, in tables of about ``limit`` bytes that divide no name."""
    held, size = [], 0
    for batch in rows:
        name = batch.column(0).to_numpy()
        ends = np.append(np.flatnonzero(name[1:] != name[:-1]) + 1, len(name)) if len(name) else name
        total = np.append(0, np.cumsum(pc.binary_length(batch.column(3)).to_numpy(), dtype=np.int64))
        if held and len(name) and size >= limit and held[-1].column(0)[-1].as_py() != name[0]:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        begin = 0
        while begin < len(name):
            # The last name may go on in the next batch, so it is held back.
            full = np.searchsorted(total[ends[:-1]], total[begin] + limit - size)
            end = int(ends[full])
            held.append(batch.slice(begin, end - begin))
            size += int(total[end] - total[begin])
            begin = end
            if begin < len(name):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def first_windows(rows: Iterator[pa.RecordBatch], width: int, limit: int = PART) -> Iterator[pa.RecordBatch]:
    """Runs (id, start, count) of the windows of a shard that no earlier window equals.

    ``rows`` are name, id, start and bytes, ordered by name; equal windows have the same name.
    """
    for part in parts(rows, limit):
        part = part.select(["id", "start", "piece"]).sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = part["id"].to_numpy(), part["start"].to_numpy()
        size = pc.binary_length(part["piece"]).to_numpy().astype(np.int64)
        begin = np.cumsum(size) - size
        order, common = sorted_suffixes(np.frombuffer(b"".join(part["piece"].to_pylist()), np.uint8), width)
        is_window = np.arange(size.sum()) - np.repeat(begin, size) <= np.repeat(size, size) - width
        group = np.flatnonzero(common < width)
        first = np.minimum.reduceat(np.where(is_window[order], order, len(order)), group)
        stays = np.zeros(len(order) + 1, bool)
        stays[first] = True
        stays = stays[:-1]
        new = stays.copy()
        new[1:] &= ~stays[:-1]
        new[begin] |= stays[begin]
        at = np.flatnonzero(new)
        if len(at):
            piece = np.searchsorted(begin, at, "right") - 1
            columns = [ids[piece], (starts[piece] + at - begin[piece]).astype(np.int32), np.add.reduceat(stays, at, dtype=np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "start", "count"])


def without_repeated_bytes(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the bytes in every ``width``-byte string that also begins earlier, in the order of ids.

    Returns ``id_col``, n_bytes, n_removed, n_spans (stretches removed), kept (the bytes left;
    null where nothing was removed) and kept_sha256. ``id_col`` must be an integer column. A
    cut may fall inside a character. Null texts are empty. Null ids come before all others.
    Rows that repeat an id share its places: what is first at a place in one of them stays in
    all. An empty table gives an empty result; other columns are ignored.
    """
    texts = keyed(docs, id_col, text_col)
    held = suspects(texts, lambda part: anchors(part, width), ("start", "count", "name"))
    place = held.select("id", F.encode("text", "UTF-8").alias("data"), F.explode("places").alias("place"))
    piece = F.substring("data", F.col("place.start") + 1, F.col("place.count") + width - 1)
    pieces = place.select("id", "place.start", "place.name", piece.alias("piece")).where(F.octet_length("piece") >= width)
    # Copies of a whole piece collapse here; only the first can hold a first window.
    distinct = pieces.groupBy("name", "piece").agg(F.min(F.struct("id", "start")).alias("first"))
    total = held.select(F.explode("places.count").alias("count")).agg(F.sum(F.col("count") + width)).first()[0] or 0
    shards = distinct.select("name", "first.*", "piece").repartition(-(-total // SHARD) or 1, "name").sortWithinPartitions("name")
    firsts = saved(shards.mapInArrow(lambda rows: first_windows(rows, width), "id bigint, start int, count int"), "first-windows")
    stays = firsts.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("stays"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, places, stay, whole in zip(*batch.columns):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                windows = max(len(data) - width + 1, 0)
                gone = expanded(places.values, windows)
                if stay.is_valid:
                    gone = np.setdiff1d(gone, expanded(stay.values, windows), assume_unique=True)
                removed = covered(gone, width, len(data))
                kept = data[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) > 0))
                rows.append((key.as_py(), whole.as_py(), int(removed.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=["id", "print", "n_removed", "n_spans", "kept", "kept_sha256"])

    # Rows that repeat an id are told apart by a hash of their text.
    text_print = F.xxhash64("text").alias("print")
    changed = held.join(stays, "id", "left").select("id", "text", "places", "stays", text_print)
    changed = changed.mapInArrow(cut, "id bigint, print bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
    changed = saved(changed.where("n_removed > 0"), "bytes-removed").dropDuplicates(["id", "print"])
    everything = texts.select("id", text_print, F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("all_sha256"))
    return everything.join(changed, ["id", "print"], "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        "kept",
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents less every string of 100 or more bytes that an earlier one has."""
    return without_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
