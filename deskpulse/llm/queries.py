"""Corpus jobs over a folder of Parquet tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.chat_format import repair_conversations
from deskpulse.llm.decontamination import find_benchmark_words
from deskpulse.llm.fingerprints import fingerprint_documents
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.near_vectors import near_vectors
from deskpulse.llm.ngram_join import ngram_join
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import classify_quality
from deskpulse.llm.secret_scan import scan_secrets, secret_digest
from deskpulse.llm.toxicity import classify_toxicity
from deskpulse.llm.url_filter import judge_urls

#: Host, path and verdict of the URL rules in force.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more within a label."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.93)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return classify_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2, 3 takes of each document."""
    return mix_sources(_table(spark, tables_dir, "documents")).drop("source")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is worth keeping for its quality."""
    return classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join(_table(spark, tables_dir, "documents"), words=3, percent=90)


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All turns with legal roles, rendered for training."""
    return repair_conversations(_table(spark, tables_dir, "conversations"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all tokenised documents in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), vocabulary_file())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def secret_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, without repeating them."""
    return secret_digest(scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell an edited copy from another text."""
    return fingerprint_documents(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and a digest of those items' ids."""
    found = find_benchmark_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
