"""Batch scoring with a saved model and a log that holds each run once."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.models.volume import DAILY_FEATURES


def score_and_log(model, features: DataFrame, log_path: str, keep: int = 20) -> DataFrame:
    """Score the complete feature rows, add them to the log with the run time, and
    return the ``keep`` most recent log entries (newest run first, then newest day).

    A run is a model and the last day it scores. Its entries replace those of an earlier
    try of the same run, so a retry adds nothing twice.
    """
    rows = features.dropna(subset=DAILY_FEATURES)
    scored = model.transform(VectorAssembler(inputCols=DAILY_FEATURES, outputCol="features").transform(rows))
    entries = scored.select(
        F.col("day").alias("feature_date"), F.date_add("day", 1).alias("target_date"),
        F.round("prediction").cast("int").alias("predicted"),
        F.localtimestamp().alias("logged_at"))
    last = rows.agg(F.max("day")).first()[0]
    (entries.withColumn("run", F.lit(f"{model.uid}-{last}")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(log_path))
    log = features.sparkSession.read.parquet(log_path).select(*entries.columns)
    return log.orderBy(F.col("logged_at").desc(), F.col("feature_date").desc()).limit(keep)
