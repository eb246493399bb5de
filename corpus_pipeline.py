"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, folder of tables) and returns the documents that
go on, as whole rows; the last one returns their ids and decoded texts. ``run``
writes every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwindow.llm import decontaminate, pieces, quality, queries, simhash
from heatwindow.llm.storage import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicate(docs, shingle=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, their number, and the text that they decode to."""
    model = queries.tokenizer(queries.PIECES)
    encoded = docs.select("doc_id", pieces.encode_and_decode("text", model).alias("found"))
    return encoded.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.decoded")


STAGES = [("quality", good_documents), ("near duplicates", one_per_group), ("benchmark", without_benchmark), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
