"""A bounded sample of labelled documents for fitting a text classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may see: those with CRC-32 of the id in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents outside the held-out fold.

    The ids are chosen by hash before any text is read; so few are broadcast.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id", F.lit(3)), "label")
              .limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
