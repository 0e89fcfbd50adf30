"""Count the tokens of texts under a byte-level BPE vocabulary, without making ids.

The symbols of a piece form a linked list; a heap holds its adjacent pairs
by merge rank. The lowest pair is popped and merged until no pair has a
rank. The count is the number of initial symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.pieces import splitter
from eventflow.llm.shared import tokenizer_file

#: Pieces remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED = 1_000_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself where printable, else 256 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeCounter(dict):
    """Number of tokens of a piece, computed when first asked for."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.special = [t["content"] for t in vocabulary["added_tokens"]]
        self.update(dict.fromkeys(self.special, 1))

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.special, 1))
        n = self[piece] = self.count([self.symbols[b] for b in piece.encode()])
        return n

    def count(self, symbols: list[str]) -> int:
        """Merge adjacent ``symbols`` by rank, leftmost first among equals; what is left is the count."""
        rank_of, last = self.ranks.get, len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        pair_rank = [*map(rank_of, zip(symbols, symbols[1:])), None]  # of the pair that begins at each place
        heap = [(rank, i) for i, rank in enumerate(pair_rank) if rank is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            if pair_rank[i] != rank:
                continue  # one of the two has since merged with another neighbour
            merges += 1
            j = after[i]
            merged = symbols[i] = symbols[i] + symbols[j]
            pair_rank[i] = pair_rank[j] = None
            k = after[i] = after[j]
            if k < last:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    pair_rank[i] = rank
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0:
                rank = pair_rank[h] = rank_of((symbols[h], merged))
                if rank is not None:
                    heapq.heappush(heap, (rank, h))
        return last - merges


_counters: dict[str, tuple[MergeCounter, Callable]] = {}


def _counter(vocabulary: str) -> tuple[MergeCounter, Callable]:
    """One counter for each vocabulary and worker process, which Spark uses again for later tasks."""
    if vocabulary not in _counters:
        with open(vocabulary, encoding="utf-8") as f:
            counter = MergeCounter(json.load(f))
        _counters[vocabulary] = counter, splitter(counter.special)
    return _counters[vocabulary]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every row's whole text: ``id_col``, n_bytes, n_tokens, over_limit (more than ``limit``).

    ``vocabulary`` is a tokenizer .json file with a byte-level BPE model, readable on every
    executor. Null and empty texts have 0 tokens; the vocabulary's special strings count as one
    token each. Repeated rows and null ids are returned as they come, an empty table gives an
    empty result; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, pieces = _counter(vocabulary)
        for batch in batches:
            texts = batch.column(1)
            tokens = [sum(map(counter.__getitem__, pieces(t.as_py()))) if t.is_valid else 0 for t in texts]
            sizes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sizes), pa.int64()), pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, flagging those beyond a 512-token context."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
