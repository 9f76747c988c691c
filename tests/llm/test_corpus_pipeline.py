"""The corpus pipeline stage by stage on odd rows, and as a whole on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.odd import odd_documents


def test_each_stage_takes_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, documents, folder)
        assert kept.columns[: len(documents.columns)] == documents.columns, name
        assert 0 < kept.count() <= documents.count(), name
        assert stage(spark, documents.limit(0), folder).count() == 0, name


def test_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "tokens", "n_tokens"]
    assert 0.5 * documents.count() < result.count() < documents.count()
    assert result.select("text").distinct().count() == result.count()
