"""Alert episodes: tickets that one configuration item raises in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.neighbours import with_neighbours
from deskpulse.functions.ordering import global_running


def alerting_item(config_item: str | Column) -> Column:
    """The trimmed item, or null if there is none to speak of."""
    item = F.trim(config_item)
    return F.when((item != "") & (item != config.NO_CONFIG_ITEM), item)


def alert_episodes(openings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per item and episode from ``config_item``, ``ticket_id`` and ``opened_at``.

    A ticket continues the episode if it opened at most ``gap_minutes`` after the item's previous one. Items may
    have any share of all tickets: rows are compared within days, and episodes are numbered over ranges.
    """
    near = with_neighbours(openings.select("config_item", "ticket_id", "opened_at"), ["config_item"], ["opened_at", "ticket_id"],
                           bucket=F.to_date("opened_at"), prev_cols={"_previous": "opened_at"}, next_cols={})
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = (F.col("_previous").isNull() | (F.col("opened_at") > F.col("_previous") + gap)).cast("int")
    numbered = global_running(near.withColumn("_starts", starts), [F.col("config_item"), F.col("opened_at"), F.col("ticket_id")],
                              sums={"_episode": F.col("_starts")})
    first = F.min(F.struct("opened_at", "ticket_id"))
    return (numbered.groupBy("config_item", "_episode")
            .agg(first.alias("_first"), F.max("opened_at").alias("end_at"), F.count(F.lit(1)).alias("tickets"))
            .select("config_item", F.col("_first.opened_at").alias("start_at"), "end_at", "tickets",
                    F.col("_first.ticket_id").alias("first_ticket")))
