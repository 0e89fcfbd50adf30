"""The stages one after another on a small folder of tables."""

from __future__ import annotations

from tables import data_dir
from odd_rows import table

import corpus_pipeline


def test_stages_keep_documents_and_their_columns(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0.8 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left


def test_near_copies_with_text_added_go(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words), " ".join([*words, *(f"new{k}" for k in range(15))]), " ".join([*words, *(f"other{k}" for k in range(40))])]
    left = corpus_pipeline.without_near_copies(spark, table(spark, texts), "")
    assert {r["doc_id"] for r in left.collect()} == {0, 2}
