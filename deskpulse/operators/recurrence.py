"""Recurrence per configuration item: gaps, relapses, failure episodes, repeat rates.

All per-item sequences go through ``with_neighbours``, which windows per
(item, day) so a bursting item is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import hours_between
from deskpulse.functions.neighbours import with_neighbours
from deskpulse.functions.ordering import grouped_quantiles
from deskpulse.functions.numeric import pct, quantile
from deskpulse.operators.measures import _date, _ts, opened_between



def _day_bucket():
    """Windowing bucket for per-item sequences: the opening day."""
    return F.to_date("opened_at")


def real_items(clean: DataFrame) -> DataFrame:
    """Tickets with a real configuration item (not the SEM_IC fill, spaces ignored)."""
    return clean.filter(F.trim(F.col("config_item")) != config.NO_CONFIG_ITEM)


def recurrence_gaps(clean: DataFrame, relapse_h: float = 24.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per item in opening order: hours since the previous opening, hours from this
    ticket's resolution to the next opening, and the relapse flag (next opening
    within [0, 24] h of resolution). ``keep`` names ticket columns to carry along, which
    saves joining the result to the tickets again."""
    base = real_items(clean).select("ticket_id", "config_item", "opened_at", "resolved_at",
                                    *[c for c in keep if c != "opened_at"])
    nb = with_neighbours(base, ["config_item"], ["opened_at", "ticket_id"], _day_bucket(),
                         prev_cols={"_prev_open": "opened_at"},
                         next_cols={"_next_open": "opened_at"})
    to_next = hours_between("resolved_at", "_next_open")
    return nb.select("ticket_id", "config_item",
                     hours_between("_prev_open", "opened_at").alias("gap_prev_h"),
                     to_next.alias("to_next_h"),
                     F.coalesce((to_next >= 0) & (to_next <= relapse_h), F.lit(False)).alias("relapse"), *keep)


def episode_stats(gaps: DataFrame, gap_h: float = 0.5, exact: bool = True) -> DataFrame:
    """Per item: number of failure episodes and median hours between episode starts.

    A ticket starts an episode when it is the item's first or its gap exceeds
    ``gap_h``. ``gaps`` carries ``opened_at``.
    """
    starts = gaps.filter(F.col("gap_prev_h").isNull() | (F.col("gap_prev_h") > gap_h))
    nb = with_neighbours(starts.select("ticket_id", "config_item", "opened_at"),
                         ["config_item"], ["opened_at", "ticket_id"], _day_bucket(),
                         prev_cols={"_prev_start": "opened_at"}, next_cols={})
    between = nb.select("config_item", hours_between("_prev_start", "opened_at").alias("_gap"))
    counts = nb.groupBy("config_item").agg(F.count(F.lit(1)).alias("episodes"))
    if exact:
        # One item can hold a large share of all tickets: its median is computed
        # over range partitions rather than in one task.
        medians = grouped_quantiles(between, ["config_item"], "_gap", {"mtbf_h": 0.5}).select(
            "config_item", "mtbf_h")
    else:
        medians = between.groupBy("config_item").agg(quantile("_gap", 0.5, exact=False).alias("mtbf_h"))
    return counts.join(medians, "config_item", "left")


def failure_episodes(clean: DataFrame, gap_h: float = 0.5, min_episodes: int = 3,
                     k: int = 10) -> DataFrame:
    """Items with at least 3 failure episodes and the lowest median time between them."""
    gaps = recurrence_gaps(clean, keep=("opened_at",))
    stats = episode_stats(gaps, gap_h).filter(F.col("episodes") >= min_episodes)
    top = stats.orderBy(F.col("mtbf_h").asc_nulls_last(), F.col("config_item").asc()).limit(k)
    w = Window.orderBy(F.col("mtbf_h").asc_nulls_last(), F.col("config_item").asc())
    return top.select("config_item", F.col("episodes").cast("long"), "mtbf_h",
                      F.row_number().over(w).cast("int").alias("rank"))


def _mode(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Most frequent non-null value per key, ties by the smallest value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(key).agg(
        F.min(F.struct((-F.col("_c")).alias("_neg"), F.col(value).alias("_v")))["_v"].alias(out))


def repeat_offenders(clean: DataFrame, ref=config.DEFAULT_REF, days: int = 30, k: int = 10,
                     gap_h: float = 0.5) -> DataFrame:
    """Top items of the last 30 days: tickets, active days, relapses, modal product and
    team, and MTBF over the window's own episodes."""
    ref = _date(ref)
    first, end = ref - dt.timedelta(days=days - 1), ref + dt.timedelta(days=1)
    # A relapse depends on later openings alone, so tickets before the window are not needed.
    gaps = recurrence_gaps(clean.filter(F.col("opened_at") >= _ts(first)), keep=("opened_at",)).filter(
        opened_between(first, end))
    agg = gaps.groupBy("config_item").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.to_date("opened_at")).alias("days"),
        F.count_if("relapse").alias("relapses"))
    top = agg.orderBy(F.col("tickets").desc(), F.col("config_item").asc()).limit(k)
    top_items = top.select("config_item")
    scoped = real_items(clean.filter(opened_between(first, end))).join(
        F.broadcast(top_items), "config_item", "left_semi")
    products = _mode(scoped, "config_item", "product", "top_product")
    teams = _mode(scoped, "config_item", "team", "top_team")
    mtbf = episode_stats(gaps.join(F.broadcast(top_items), "config_item", "left_semi"), gap_h).select(
        "config_item", F.when(F.col("episodes") >= 2, F.col("mtbf_h")).alias("mtbf_h"))
    return (top.join(products, "config_item", "left").join(teams, "config_item", "left")
            .join(mtbf, "config_item", "left")
            .select("config_item", F.col("tickets").cast("long"), F.col("days").cast("long"),
                    F.col("relapses").cast("long"), "top_product", "top_team", "mtbf_h"))


def relapse_by_team(clean: DataFrame, min_tickets: int = 10) -> DataFrame:
    """Relapse % of human-handled resolved tickets per team (teams with at least 10)."""
    base = recurrence_gaps(clean, keep=("opened_by", "has_resolution", "team")).filter(
        (F.col("opened_by") == config.OPENED_BY_MANUAL) & (F.col("has_resolution") == 1) & F.col("team").isNotNull())
    return (base.groupBy("team").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if("relapse").alias("_r"))
            .filter(F.col("n") >= min_tickets)
            .select("team", F.col("n").cast("long"), pct(F.col("_r"), F.col("n")).alias("relapse_pct")))


def item_failure_calendar(clean: DataFrame, ref=config.DEFAULT_REF, days: int = 14,
                          k: int = 8) -> DataFrame:
    """Zero-filled daily counts of the busiest items over the last 14 days."""
    ref = _date(ref)
    first = ref - dt.timedelta(days=days - 1)
    recent = real_items(clean.filter(opened_between(first, ref + dt.timedelta(days=1))))
    counts = recent.groupBy("config_item", F.to_date("opened_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"))
    top = (counts.groupBy("config_item").agg(F.sum("tickets").alias("_t"))
           .orderBy(F.col("_t").desc(), F.col("config_item").asc()).limit(k).select("config_item"))
    # k items x ``days`` days: the zero-filled grid is bounded by the parameters.
    grid = top.select("config_item", F.explode(F.sequence(F.lit(first), F.lit(ref))).alias("day"))
    return (grid.join(counts, ["config_item", "day"], "left")
            .select("config_item", "day", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets")))


def weekly_repeat_rate(clean: DataFrame, ref=config.DEFAULT_REF, weeks_days: int = 84,
                       repeat_h: float = 168.0) -> DataFrame:
    """Per Monday week of the last 84 days: % of tickets whose item opened another ticket
    in the previous 168 h, for all tickets and for human-opened ones. The first and last
    week may be partial; they count their days within the window."""
    ref = _date(ref)
    first, end = ref - dt.timedelta(days=weeks_days - 1), ref + dt.timedelta(days=1)
    # An earlier opening counts only within repeat_h, so the tickets before that are not needed.
    needed = clean.filter(opened_between(first - dt.timedelta(days=math.ceil(repeat_h / 24)), end))
    base = recurrence_gaps(needed, keep=("opened_at", "opened_by")).filter(opened_between(first, end)).select(
        F.to_date(F.date_trunc("week", "opened_at")).alias("week"),
        F.coalesce(F.col("gap_prev_h") <= repeat_h, F.lit(False)).alias("rep"),
        (F.col("opened_by") == config.OPENED_BY_MANUAL).alias("human"))
    return base.groupBy("week").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        pct(F.count_if("rep"), F.count(F.lit(1))).alias("repeat_pct"),
        F.count_if("human").cast("long").alias("human_n"),
        pct(F.count_if(F.col("rep") & F.col("human")), F.count_if("human")).alias("human_repeat_pct"))


def theme_repeat_rate(clean: DataFrame, labelled: DataFrame, repeat_h: float = 168.0,
                      min_tickets: int = 10) -> DataFrame:
    """Per theme: % of tickets whose item had a ticket of the same theme in the previous 168 h."""
    base = (real_items(clean).select("ticket_id", "config_item", "opened_at")
            .join(labelled.filter(F.col("theme_cluster").isNotNull())
                  .select("ticket_id", "theme_cluster"), "ticket_id"))
    nb = with_neighbours(base, ["config_item", "theme_cluster"], ["opened_at", "ticket_id"],
                         _day_bucket(), prev_cols={"_prev_open": "opened_at"}, next_cols={})
    rep = F.coalesce(hours_between("_prev_open", "opened_at") <= repeat_h, F.lit(False))
    return (nb.groupBy("theme_cluster").agg(F.count(F.lit(1)).alias("n"), F.count_if(rep).alias("_r"))
            .filter(F.col("n") >= min_tickets)
            .select("theme_cluster", F.col("n").cast("long"), pct(F.col("_r"), F.col("n")).alias("repeat_pct")))


def parent_storms(clean: DataFrame, k: int = 10) -> DataFrame:
    """Parents with the most child tickets (self links excluded) and whether they exist."""
    children = (clean.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("ticket_id")))
                .groupBy("parent_id").agg(F.count(F.lit(1)).alias("children")))
    top = children.orderBy(F.col("children").desc(), F.col("parent_id").asc()).limit(k)
    known = clean.select(F.col("ticket_id").alias("parent_id")).join(
        F.broadcast(top.select("parent_id")), "parent_id", "left_semi").withColumn("_exists", F.lit(True))
    w = Window.orderBy(F.col("children").desc(), F.col("parent_id").asc())  # k rows
    return (top.join(known, "parent_id", "left")
            .select("parent_id", F.col("children").cast("long"),
                    F.coalesce(F.col("_exists"), F.lit(False)).alias("parent_exists"),
                    F.row_number().over(w).cast("int").alias("rank")))
