"""Alert episodes kept current while raw ticket rows stream in.

The stream keeps each ticket's latest row and all items it was ever filed under. A batch notes what
changed per item, then builds the episodes anew for the parts of the items that it touched. So late tickets can
join two episodes, and a ticket that moves to another item leaves its old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.episodes import alert_episodes, alerting_item
from deskpulse.streaming.tickets import raw_ticket_stream, read_or_empty

OPENINGS_SCHEMA = "config_item string, ticket_id string, opened_at timestamp_ntz, batch_id long, part int"
EPISODES_SCHEMA = "config_item string, start_at timestamp_ntz, end_at timestamp_ntz, tickets long, first_ticket string, part int"


def latest_items(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per ticket its item and opening time by the latest row, and all ``items`` it ever had."""
    rows = stream.select("ticket_id", "loaded_at", "opened_at", alerting_item("config_item").alias("config_item"))
    return rows.groupBy("ticket_id").agg(F.max_by(F.struct("config_item", "opened_at"), "loaded_at").alias("now"),
                                         F.collect_set("config_item").alias("items"))


def _episode_writer(openings: str, table: str, parts: int):
    """Replaces the parts of the episode table that a batch touches; a repeated batch gives the same parts."""
    part = F.pmod(F.xxhash64("config_item"), F.lit(parts)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.select(F.explode("items").alias("config_item"), "ticket_id", "now").select(
            "config_item", "ticket_id", F.when(F.col("config_item") == F.col("now.config_item"), F.col("now.opened_at")).alias("opened_at"))
        changes.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(f"{openings}/batch_id={batch_id}")
        noted = read_or_empty(spark, openings, OPENINGS_SCHEMA).filter(F.col("batch_id") <= batch_id)
        touched = [r["part"] for r in noted.filter(F.col("batch_id") == batch_id).select("part").distinct().collect()]  # at most ``parts``
        if not touched:
            return
        current = (noted.filter(F.col("part").isin(touched)).groupBy("config_item", "ticket_id")
                   .agg(F.max_by("opened_at", "batch_id").alias("opened_at")).filter("opened_at is not null"))
        # A row without an item makes sure that a part which lost all its tickets is replaced too.
        marks = spark.createDataFrame([(p,) for p in touched], "part int")
        (alert_episodes(current).withColumn("part", part).unionByName(marks, allowMissingColumns=True).repartition("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table))
    return write


def stream_alert_episodes(spark: SparkSession, folder: str, table: str, checkpoint: str, file_glob: str = "*.parquet",
                          parts: int = 16, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the raw stream into the episode table and return it: one row per item and episode.

    ``parts`` is how many parts the table is split into by item; keep it for as long as the table lives.
    """
    changed = latest_items(raw_ticket_stream(spark, folder, file_glob, max_files_per_trigger))
    query = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(_episode_writer(f"{checkpoint}/openings", table, parts)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, table, EPISODES_SCHEMA).filter("config_item is not null").drop("part")
