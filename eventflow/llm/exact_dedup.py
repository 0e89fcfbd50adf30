"""Groups of identical texts, found through an extendible-hash index on shared files.

Every text gets a 64-bit key. A directory addresses buckets by the leading
bits of the key; a bucket with more than ``capacity`` keys is split by one
more bit, again and again, while its neighbours keep their depth. Texts are
then placed in their buckets and compared there: those that share a key are
chained and told apart by the texts themselves, never by the key alone. The
index holds one entry for each distinct text, in files by key range, and
documents find their group through the same directory.

Copies collapse before they are shuffled, so a text that makes up a third
of the table costs one row for each task that reads it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """``text`` with only A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is many times faster than translate() and the same where every character is one byte.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _leading_bits(key: Column, bits: int | Column) -> Column:
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", key, F.lit(64) - bits))


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Buckets of an extendible-hash index over distinct ``key`` values: cell, cell_bits, depth, bucket.

    A cell is a key's leading ``cell_bits`` bits, three more than a balanced
    index would need. Each cell belongs to the shallowest bucket that holds at
    most ``capacity`` keys, or to a bucket of full depth that chains the rest.
    """
    cell_bits = max(0, math.ceil(math.log2(max(1, keys.count()) / capacity))) + 3
    cells = keys.groupBy(_leading_bits(F.col("key"), cell_bits).alias("cell")).count()
    doubled = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(cell_bits)))).withColumn(
        "bucket", F.call_function("shiftright", F.col("cell"), F.lit(cell_bits) - F.col("depth"))
    )
    fits = (
        doubled.groupBy("depth", "bucket")
        .agg(F.sum("count").alias("held"), F.collect_list("cell").alias("cells"))
        .where((F.col("held") <= capacity) | (F.col("depth") == cell_bits))
    )
    return (
        fits.select(F.explode("cells").alias("cell"), F.struct("depth", "bucket").alias("at"))
        .groupBy("cell")
        .agg(F.min("at").alias("at"))
        .select("cell", F.lit(cell_bits).alias("cell_bits"), "at.depth", "at.bucket")
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = docs.select(F.col(id_col).alias("id"), folded(F.col(text_col)).alias("folded"))
    return text.withColumn("key", F.xxhash64("folded"))


def _in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` with the depth and bucket to which the directory sends their key."""
    bits = buckets.select(F.max("cell_bits")).first()[0] or 0
    return rows.withColumn("cell", _leading_bits(F.col("key"), bits)).join(buckets.drop("cell_bits"), "cell").drop("cell")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """The directory, and one entry per distinct folded text: depth, bucket, key, text_sha256, keep_id, group_size.

    ``keep_id`` is the largest id of the group.
    """
    rows = _keyed(docs, id_col, text_col)
    keys = saved(rows.select("key").distinct(), "exact-keys")
    buckets = saved(directory(keys, capacity), "exact-directory")
    # Within a bucket the text itself is compared: equal keys of different texts stay apart.
    entries = _in_buckets(rows, buckets).groupBy("depth", "bucket", "key", "folded").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = saved(entries.select("depth", "bucket", "key", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"), "exact-entries")
    order = ["depth", "bucket", "key"]
    return buckets, saved(entries.repartitionByRange(*order).sortWithinPartitions(*order), "exact-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000) -> DataFrame:
    """Every row of ``docs`` with its group of identical texts (A-Z in lower case).

    Returns ``id_col``, keep_id (the largest id of the group), group_size, kept,
    text_sha256. Null and empty texts form one group. A null id is never the one
    that stays unless its whole group has none; of rows that repeat an id and
    its text, all are marked kept. An empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    buckets, index = build_index(docs, id_col, text_col, capacity)
    rows = _keyed(docs, id_col, text_col).select("id", "key", F.sha2("folded", 256).alias("text_sha256"))
    found = _in_buckets(rows, buckets).join(index, ["depth", "bucket", "key", "text_sha256"])
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


DOCUMENT_COPIES_SQL = f"""
WITH folded AS (SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS folded FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY folded)
"""
