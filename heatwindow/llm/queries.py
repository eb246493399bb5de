"""The jobs of this package applied to the tables of one folder.

Each function takes the session and the folder, reads whole tables and returns
one row per input row (per speaker and dialogue for ``dialogue_samples``).
Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwindow.llm import class_model, decontaminate, licences, perspectives, pieces, quality, simhash, token_files, warc, wrappers
from heatwindow.llm.storage import new_folder

PIECES = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
ARCHIVE_DATE = "2026-03-02T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hex and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, and whether the rules keep it."""
    return quality.judge(table(spark, folder, "documents")).select(F.col("doc.doc_id").alias("doc_id"), "*").drop("doc")


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a class bigram model and under word counts."""
    return class_model.score(table(spark, folder, "documents"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and CRC-32 of each document's ids, as read back from token files."""
    shards = token_files.write_token_files(table(spark, folder, "documents"), new_folder(spark, "token-files"), tokenizer(BYTE_BPE), end_id=0)
    return token_files.read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    return wrappers.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands verbatim in benchmark items, and in which."""
    docs = table(spark, folder, "documents").select("doc_id", decontaminate.overlap("text", table(spark, folder, "benchmark")).alias("found"))
    items = F.array_distinct(F.transform("found.matches", lambda m: m["item"]))
    hit = docs.select("doc_id", F.col("found.n_words").alias("n_words"), decontaminate.n_hit("found").alias("n_hit"), F.array_sort(items).alias("items"))
    return hit.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Type, size and digest of each page's record, as read back from WARC archives."""
    index = warc.write_archives(table(spark, folder, "pages"), new_folder(spark, "archives"), ARCHIVE_DATE)
    return warc.read_archives(index).drop("url")


def dialogue_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each dialogue from the perspective of each of its speakers."""
    return perspectives.rotate(table(spark, folder, "conversations"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer(PIECES)
    docs = table(spark, folder, "documents").select("doc_id", pieces.encode_and_decode("text", model).alias("found")).select("doc_id", "found.*")
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, where its plain notices stand, and how freely it may be reused."""
    docs = table(spark, folder, "documents").select("doc_id", licences.scan("text").alias("found"))
    named = F.filter("found.notices", lambda n: n["phrase"].isin(*licences.NAMED))
    docs = docs.select("doc_id", "found", named.alias("named"))
    return docs.select(
        "doc_id", "found.n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"), F.array_max("named.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.licence")), ",").alias("base_labels"),
        F.array_join(licences.licences(F.col("found")), ",").alias("labels"), F.col("found.freedom").alias("score"),
    )
