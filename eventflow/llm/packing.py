"""Pack documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: each piece goes where the sum, over all residual
gaps, of the squared number of open sequences with that gap becomes
smallest. That keeps many different gaps open, so that later pieces find
one that they fill exactly. Pieces are placed from the longest to the
shortest. The rule needs only the count of open sequences for each gap, so
its state is as small as one sequence, whatever the number of pieces. At the
end the sequences that it left unfilled are emptied, and their pieces go
where they fit best.

Shards of about ``SHARD`` pieces are packed independently. Each wastes at
most a few sequences, which is a small share of a shard.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.pieces import splitter
from eventflow.llm.shared import saved, tokenizer_file
from eventflow.llm.token_counts import byte_symbols

#: Pieces that one task packs together.
SHARD = 100_000
#: Id written after each document.
END = 0

#: The split of ``pieces``, in the form that tiktoken's engine runs fastest.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@cache
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer .json file, made once in each worker process.

    It gives the ids that the tokenizers library gives, in a third of the time.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoded(texts: list[str], vocabulary: str) -> Iterator[bytes]:
    """Each text's ids, then ``END``, as little-endian unsigned 32-bit numbers."""
    tokens, end = encoding(vocabulary), np.uint32(END).astype("<u4").tobytes()

    def ids(text: str) -> bytes:
        return tokens.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    for text in texts:
        try:
            yield ids(text) + end
        except ValueError:  # a million blanks in a row exceed the engine's stack; its pieces by themselves do not
            yield b"".join(map(ids, splitter(list(tokens.special_tokens_set))(text))) + end


def token_pieces(docs: DataFrame, vocabulary: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of at most ``size`` tokens: id, piece, start, length, ids_crc32.

    Only longer documents are cut; all their pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1).fill_null("").to_pylist(), vocabulary)):
                total = len(ids) // 4
                starts = [0, *range(total % size or size, total, size)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((key, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths, placed in the given order."""
    count = np.zeros(size + 1)  # open sequences by residual gap; full and unopened ones count as none
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        # Half the growth of the sum, less 1, when gap length + k becomes gap k.
        growth = count[: size + 1 - length] - count[length:]
        growth[0] -= 0.5
        growth[count[length:] == 0] = np.inf
        growth[-1] = count[size - length] - 0.5 * (length < size)  # a new sequence
        gap = length + int(growth.argmin())
        if gap == size:
            place, opened = opened, opened + 1
        else:
            place = open_at[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = place, size - gap
        if gap > length:
            open_at[gap - length].append(place)
            count[gap - length] += 1
    return sequence, offset


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Sequence number for pieces in the given order, each placed in the smallest gap that holds it."""
    count = np.zeros(size + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, opened = np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gap = length + int((count[length:] > 0).argmax())
        if count[gap]:
            place = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, place, opened = size, opened, opened + 1
        sequence[i] = place
        if gap > length:
            open_at[gap - length].append(place)
            count[gap - length] += 1
    return sequence


def packed_tightly(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces, longest first: the sum-of-squares rule, then best fit for what it left unfilled.

    If that takes more sequences than the tokens need, ever more of the full sequences with the
    most pieces are emptied too, so the result is never worse than best fit alone.
    """
    sequence, _ = sum_of_squares(lengths, size)
    pieces, least = np.bincount(sequence), -(-int(lengths.sum()) // size)
    full = np.bincount(sequence, lengths) == size
    order = np.argsort(np.where(full, -pieces, -len(lengths) - 1), kind="stable")  # unfilled ones first
    first = sequence
    for part in (0, 1 / 8, 1 / 2, 1):
        if sequence.max(initial=-1) + 1 <= least:
            break
        emptied = np.zeros(len(pieces), bool)
        emptied[order[: np.count_nonzero(~full) + int(part * np.count_nonzero(full))]] = True
        again = emptied[first]
        moved = np.empty_like(first)
        moved[~again] = np.unique(first[~again], return_inverse=True)[1]
        moved[again] = np.count_nonzero(~emptied) + best_fit(lengths[again], size)
        if moved.max() < sequence.max():
            sequence = moved
    by_sequence = np.argsort(sequence, kind="stable")
    placed = lengths[by_sequence]
    before = np.cumsum(placed) - placed
    begins = np.flatnonzero(np.diff(sequence[by_sequence], prepend=-1))
    offset = np.empty(len(lengths), np.int64)
    offset[by_sequence] = before - np.repeat(before[begins], np.diff([*begins, len(lengths)]))
    return sequence, offset


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``size`` tokens.

    Returns one row per piece: ``id_col``, piece, start, length, ids_crc32 (of the piece's
    little-endian unsigned 32-bit ids), sequence_id, offset. ``vocabulary`` is a tokenizer
    .json file readable on every executor. Null and empty texts are one END token. Rows that
    repeat an id, or have none, are packed as documents of their own; an empty table gives an empty result;
    other columns are ignored.
    """
    pieces = saved(token_pieces(docs, vocabulary, size, id_col, text_col), "token-pieces")
    shards = -(-pieces.where(F.col("length") < size).count() // SHARD) or 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        within, rows["offset"] = packed_tightly(rows["length"].to_numpy(), size)
        rows["sequence_id"] = within * shards + rows["shard"]
        return rows.drop(columns="shard")

    kind = docs.schema[id_col].dataType.simpleString()
    fields = f"id string, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    short = pieces.where(F.col("length") < size).withColumn("shard", F.pmod(F.xxhash64("id", "ids_crc32"), F.lit(shards)))
    # Ids travel as text: beside a null one, pandas would round large numbers.
    placed = short.withColumn("id", F.col("id").cast("string")).groupBy("shard").applyInPandas(place, fields).withColumn("id", F.col("id").cast(kind))
    # Full pieces are sequences by themselves; their numbers are negative, apart from those of the shards.
    full = pieces.where(F.col("length") == size).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return placed.unionByName(full).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
