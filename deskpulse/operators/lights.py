"""Traffic lights of the operations board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import priority_short
from deskpulse.operators.measures import effort_by_category, recent_resolved
from deskpulse.operators.themes import sla_by_theme


def light_below(value: Column, yellow: float, red: float) -> Column:
    """Green under ``yellow``, yellow under ``red``, else red."""
    return F.when(value < yellow, "green").when(value < red, "yellow").otherwise("red")


def light_for_target(value: Column, target: float) -> Column:
    """Green up to 80% of the target, yellow up to the target, else red."""
    return F.when(value <= 0.8 * target, "green").when(value <= target, "yellow").otherwise("red")


def status_lights(clean: DataFrame, themed: DataFrame, ref=config.DEFAULT_REF,
                  target_h: float = config.MTTR_TARGET_HOURS) -> DataFrame:
    """One row per indicator and item, with its value and light.

    Themes are judged by their share of breached tickets, priorities by the mean hours of the
    tickets resolved in the last week against the target, and categories by their hours
    against the largest, since effort has no limit of its own.
    """
    themes = sla_by_theme(themed).select(
        F.lit("theme_breach").alias("indicator"), F.col("theme_cluster").cast("string").alias("item"),
        F.col("breach_pct").alias("value"), light_below(F.col("breach_pct"), 5, 10).alias("light"))
    hours = (recent_resolved(clean, ref, days=7).groupBy(priority_short("priority").alias("item"))
             .agg(F.avg("hours").alias("value")).filter(F.col("item").isin("P1", "P2", "P3", "P4", "P5"))
             .select(F.lit("resolution_hours").alias("indicator"), "item", "value",
                     light_for_target(F.col("value"), target_h).alias("light")))
    # The ten categories with the most hours.
    share = F.col("hours") / F.max("hours").over(Window.partitionBy(F.lit(1)))
    effort = effort_by_category(clean, ref).select(
        F.lit("category_hours").alias("indicator"), F.col("category").alias("item"), F.col("hours").alias("value"),
        light_below(share, 1 / 3, 2 / 3).alias("light"))
    return themes.unionByName(hours).unionByName(effort)
