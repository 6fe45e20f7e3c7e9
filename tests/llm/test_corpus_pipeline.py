"""The corpus pipeline keeps clean documents and passes their columns on."""

from __future__ import annotations

import os

import corpus_pipeline
from tickertape.llm.storage import stored


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test-stage")
        assert kept.columns == docs.columns
        assert 0.8 * docs.count() <= kept.count() < rows
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_near_duplicates_go_and_documents_without_id_stay(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text), (2, text + " end"), (2, text + " end"), (None, "no id"), (None, "no id"), (None, "other"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (2, text + " end"), (None, "no id"), (None, "other"), (5, None)]))
