"""The corpus pipeline from end to end, and every job on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatwindow.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string", "conversations": "conv_id long, turn long, role string, text string",
}


def test_each_stage_hands_on_whole_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, kept = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given = stage(spark, given, folder).cache()
        assert given.schema == docs.schema and given.exceptAll(docs).isEmpty(), name
        kept.append(given.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    found = corpus_pipeline.run(spark, folder)
    both = found.join(given, "doc_id")
    assert found.count() == both.count() == kept[-1]
    assert both.where((F.size("ids") != F.col("n_tokens")) | (F.col("n_tokens") == 0)).isEmpty()


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "near_duplicate_groups", "quality_verdicts", "class_model_scores", "token_file_checksums", "main_texts", "benchmark_overlap", "archived_pages",
    "dialogue_samples", "piece_ids", "licence_statements",
])
def test_empty_tables_give_no_rows(spark, nothing, name):
    assert getattr(queries, name)(spark, nothing).count() == 0


def test_an_empty_corpus_gives_no_tokens(spark, nothing):
    assert corpus_pipeline.run(spark, nothing).count() == 0
