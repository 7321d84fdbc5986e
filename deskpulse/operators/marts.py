"""Aggregate marts over the clean ticket table: team x day, priority x day, day.

Each mart is one hash aggregate with partial (map-side) aggregation, so the
shuffle carries one row per key per task, not one row per ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.labels import is_closed_status
from deskpulse.functions.numeric import ratio_half_up


def _pct_2(num: Column, den: Column) -> Column:
    """100 x num / den rounded half up to 2 decimals, as decimal(8,2)."""
    return ratio_half_up(num, den, multiplier=100, decimals=2, precision=8)


def kpi_by_team_day(clean: DataFrame) -> DataFrame:
    """Tickets, breaches, breach % of all tickets and mean stored seconds per team and day."""
    return (clean.filter(F.col("team").isNotNull())
            .groupBy("team", F.to_date("opened_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.sum("sla_breached").alias("breaches"),
                 F.sum("duration_s").alias("_sum_s"),
                 F.count("duration_s").alias("_n_s"))
            .select("team", "day",
                    F.col("tickets").cast("int").alias("tickets"),
                    F.col("breaches").cast("int").alias("breaches"),
                    _pct_2(F.col("breaches"), F.col("tickets")).alias("breach_pct"),
                    ratio_half_up(F.col("_sum_s"), F.col("_n_s"), 1, 2, 18).alias("mean_duration_s")))


def kpi_by_priority_day(clean: DataFrame) -> DataFrame:
    """Tickets, breaches and breach % of all tickets per stored priority text and day."""
    return (clean.filter(F.col("priority").isNotNull())
            .groupBy("priority", F.to_date("opened_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("sla_breached").alias("breaches"))
            .select("priority", "day",
                    F.col("tickets").cast("int").alias("tickets"),
                    F.col("breaches").cast("int").alias("breaches"),
                    _pct_2(F.col("breaches"), F.col("tickets")).alias("breach_pct")))


def daily_volume_mart(clean: DataFrame) -> DataFrame:
    """Tickets opened per day, how many of them have a closed status, and breaches."""
    return (clean.groupBy(F.to_date("opened_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("opened"),
                 F.count_if(is_closed_status("status")).alias("closed"),
                 F.sum("sla_breached").alias("breaches"))
            .select("day",
                    F.col("opened").cast("int").alias("opened"),
                    F.col("closed").cast("int").alias("closed"),
                    F.col("breaches").cast("int").alias("breaches"),
                    _pct_2(F.col("breaches"), F.col("opened")).alias("breach_pct")))


def write_mart(mart: DataFrame, path: str) -> int:
    """Replace a mart at ``path`` in full and return its row count."""
    mart.write.mode("overwrite").parquet(path)
    return mart.sparkSession.read.parquet(path).count()

