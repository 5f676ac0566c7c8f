"""The stages from documents to packed sequences, on a whole small corpus."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from tributa.llm.storage import written


def test_each_stage_works_on_what_the_one_before_kept(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = written(stage(spark, docs, folder), name)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] > 0
    assert "ids" in docs.columns


def test_no_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), name)
        assert docs.count() == 0
