"""Prepare ``documents`` for training: one stage after another, each written before the next reads it.

Low-quality texts go first, then exact copies, near copies and documents
that contain benchmark items. What is left is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.decontamination import leaks
from eventflow.llm.exact_dedup import exact_duplicates
from eventflow.llm.jaccard_join import similar_documents
from eventflow.llm.packing import pack
from eventflow.llm.quality import fitted, quality_score
from eventflow.llm.shared import saved, tokenizer_file

#: Documents below this quality score are rejected.
QUALITY = 0.7


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("matched_id_"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["matched_id_"]), how)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model, learned from ``labels``, accepts."""
    return docs.where(quality_score(spark, fitted(spark, sf_dir), F.col("text")) >= QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return _with_ids(docs, exact_duplicates(docs).where("kept"), "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by sharing 80 % or more of their 5-word shingles."""
    return _with_ids(docs, similar_documents(docs, percent=80, length=5).where("doc_id != component_id"), "left_anti")


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half or more of a benchmark item."""
    return _with_ids(docs, leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
