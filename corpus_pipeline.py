"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return documents in the
columns they got, so a stage can be left out or run alone.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.blocks import numbered
from deskpulse.llm.mixing import mixed_documents
from deskpulse.llm.ngram_join import ngram_join
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.queries import vocabulary_file
from deskpulse.llm.secret_scan import scan_secrets
from deskpulse.llm.toxicity import fit_toxicity, toxicity_score
from deskpulse.session import shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half; null and empty texts are clean."""
    score = toxicity_score(fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return docs.filter(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group linked by four fifths of its five-word shingles.

    The first has the smallest ``doc_id``. Every row is compared by itself, so repeated rows and
    rows without ``doc_id`` are kept once too.
    """
    rows = numbered(docs.select(F.struct("*").alias("document")))
    groups = ngram_join(rows.select(F.col("_row").alias("doc_id"), "document.text"), words=5, percent=80)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", "_row")).alias("_first")
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "document.doc_id"), "_row")
            .groupBy("component_id").agg(first).select("_first._row"))
    return rows.join(kept, "_row", "left_semi").select("document.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with marks in place of the secrets in their texts.

    Null, empty and clean texts stay as they are.
    """
    scanned = scan_secrets(docs.select(F.struct("*").alias("document"), "text"))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return scanned.select(*[F.coalesce(changed[c], F.col(f"document.{c}")).alias(c) if c in changed else F.col(f"document.`{c}`")
                            for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed by weights 1, 2, 3: documents as often as the mix takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written to the shared folder and read again."""
    folder = shared_path(spark, "corpus", uuid4().hex)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
