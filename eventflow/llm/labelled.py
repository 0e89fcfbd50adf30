"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id as text modulo ``parts``: a fold that stays the same in every run."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as (id, text, label), chosen by a hash of their id.

    Only the chosen ids travel to the documents, so texts are not shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    return docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
