"""Trends and spike explanation per dimension value.

Period comparisons are conditional aggregates in a single pass over the
tickets of the periods involved, with the period bounds pushed to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import shift_of
from deskpulse.functions.numeric import pct, safe_div
from deskpulse.operators.measures import _date, _ts, opened_between

DAY = dt.timedelta(days=1)

# Periods around the 2025 product surge (early March to mid-April), inclusive days.
SURGE_BEFORE = (dt.date(2025, 1, 15), dt.date(2025, 2, 28))
SURGE_DURING = (dt.date(2025, 3, 5), dt.date(2025, 4, 15))
SURGE_AFTER = (dt.date(2025, 4, 20), dt.date(2025, 5, 31))


def _in_period(period) -> Column:
    start, end = (_date(period[0]), _date(period[1]))
    return opened_between(start, end + DAY)


def deviation_from_normal(clean: DataFrame, dim: str = "team", ref=config.DEFAULT_REF,
                          shift: str | None = None) -> DataFrame:
    """The as-of day's count per value against its mean per earlier active day."""
    ref = _date(ref)
    base = clean.filter((F.col("opened_at") < _ts(ref + DAY)) & F.col(dim).isNotNull())
    if shift:
        base = base.filter(shift_of("opened_at") == shift)
    day = F.to_date("opened_at")
    agg = base.groupBy(F.col(dim).cast("string").alias("value")).agg(
        F.count_if(day == F.lit(ref)).alias("today"),
        F.count_if(day < F.lit(ref)).alias("_before"),
        F.count_distinct(F.when(day < F.lit(ref), day)).alias("_days"))
    normal = F.coalesce(safe_div(F.col("_before"), F.col("_days")), F.lit(0.0))
    out = agg.select("value", F.col("today").cast("long"), normal.alias("normal"))
    delta = F.when(F.col("normal") != 0, pct(F.col("today") - F.col("normal"), F.col("normal")))
    out = out.withColumn("delta_pct", delta)
    diff = F.col("today") - F.col("normal")
    light = (F.when(diff <= 0, F.lit("green"))
             .when((diff < 1) | F.coalesce(F.col("delta_pct") <= 25, F.lit(False)), F.lit("yellow"))
             .otherwise(F.lit("red")))
    emerging = F.coalesce(F.col("delta_pct") > 50, F.lit(False)) & (F.col("today") >= 3)
    return out.select("value", "today", "normal", "delta_pct", light.alias("light"),
                      emerging.alias("emerging"))


def weekly_growth(clean: DataFrame, dim: str = "team", ref=config.DEFAULT_REF,
                  recent_days: int = 7, base_days: int = 21) -> DataFrame:
    """Daily mean of the last 7 days against the 21 days before, per value."""
    ref = _date(ref)
    first = ref - dt.timedelta(days=recent_days + base_days - 1)
    split = ref - dt.timedelta(days=recent_days - 1)
    base = clean.filter(opened_between(first, ref + DAY) & F.col(dim).isNotNull())
    recent = F.col("opened_at") >= _ts(split)
    agg = base.groupBy(F.col(dim).cast("string").alias("value")).agg(
        (F.count_if(recent) / F.lit(float(recent_days))).alias("recent"),
        (F.count_if(~recent) / F.lit(float(base_days))).alias("base"))
    return agg.select("value", "recent", "base",
                      F.when(F.col("base") != 0, pct(F.col("recent") - F.col("base"), F.col("base")))
                      .alias("growth_pct"))


def monthly_trend(clean: DataFrame, dim: str = "product", priorities: list[str] | None = None,
                  top: int = 6, months: int = 8, prior: int = 3) -> DataFrame:
    """Monthly counts of the top values over the last 8 months present, with the last
    month against the mean of the three before it."""
    base = clean.filter(F.col(dim).isNotNull())
    if priorities:
        base = base.filter(F.col("priority").isin(list(priorities)))
    month = F.trunc(F.to_date("opened_at"), "month")
    counts = base.groupBy(F.col(dim).cast("string").alias("value"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"))
    # At most one row per calendar month: bounded by the span of the data.
    recent = (counts.select("month").distinct().orderBy(F.col("month").desc()).limit(months)
              .withColumn("_idx", F.row_number().over(Window.orderBy(F.col("month").desc()))))
    top_values = (counts.groupBy("value").agg(F.sum("tickets").alias("_t"))
                  .orderBy(F.col("_t").desc(), F.col("value").asc()).limit(top).select("value"))
    grid = top_values.crossJoin(F.broadcast(recent))  # top x months, both bounded by parameters
    filled = (grid.join(counts, ["value", "month"], "left")
              .select("value", "month", "_idx",
                      F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets")))
    per_value = filled.groupBy("value").agg(
        F.round(F.avg(F.when((F.col("_idx") > 1) & (F.col("_idx") <= 1 + prior), F.col("tickets"))), 1)
        .alias("_prior"))
    out = filled.join(per_value, "value")
    is_last = F.col("_idx") == 1
    return out.select(
        "value", "month", "tickets",
        F.when(is_last, F.col("_prior")).alias("prior_mean"),
        F.when(is_last & (F.col("_prior") != 0),
               pct(F.col("tickets") - F.col("_prior"), F.col("_prior"))).alias("change_pct"))


def period_mix_shift(clean: DataFrame, dim: str = "product", before=SURGE_BEFORE,
                     during=SURGE_DURING, after=SURGE_AFTER, k: int = 15) -> DataFrame:
    """Share of each value before, during and after a spike; top 15 by absolute change."""
    b, d, a = _in_period(before), _in_period(during), _in_period(after)
    scoped = clean.filter(b | d | a)
    totals = scoped.agg(F.count_if(b).alias("_tb"), F.count_if(d).alias("_td"),
                        F.count_if(a).alias("_ta"))
    counts = (scoped.filter(F.col(dim).isNotNull())
              .groupBy(F.col(dim).cast("string").alias("value"))
              .agg(F.count_if(b).alias("_b"), F.count_if(d).alias("_d"), F.count_if(a).alias("_a")))
    share = counts.crossJoin(totals).select(
        "value",
        F.coalesce(pct(F.col("_b"), F.col("_tb")), F.lit(0.0)).alias("share_before"),
        F.coalesce(pct(F.col("_d"), F.col("_td")), F.lit(0.0)).alias("share_during"),
        F.coalesce(pct(F.col("_a"), F.col("_ta")), F.lit(0.0)).alias("share_after"))
    share = share.withColumn("change_pts", F.col("share_during") - F.col("share_before"))
    return share.orderBy(F.abs("change_pts").desc(), F.col("value").asc()).limit(k)


def spike_attribution(clean: DataFrame, dims=("product", "category", "team", "priority"),
                      before=SURGE_BEFORE, during=SURGE_DURING) -> DataFrame:
    """Each value's share of the change in ticket count between two periods.

    Periods are not scaled for length. One pass: tickets are unpivoted to
    (dimension, value) pairs and counted per period with partial aggregation.
    """
    b, d = _in_period(before), _in_period(during)
    scoped = clean.filter(b | d).select(b.alias("_in_b"), d.alias("_in_d"), *dims)
    totals = scoped.agg((F.count_if("_in_d") - F.count_if("_in_b")).alias("_total"))
    pairs = scoped.select("_in_b", "_in_d", F.explode(F.array(*[
        F.struct(F.lit(c).alias("dim"), F.col(c).cast("string").alias("value")) for c in dims]))
        .alias("p")).select("_in_b", "_in_d", "p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("dim", "value").agg(F.count_if("_in_b").alias("before"),
                                               F.count_if("_in_d").alias("during"))
    return counts.crossJoin(totals).select(
        "dim", "value", F.col("before").cast("long"), F.col("during").cast("long"),
        (F.col("during") - F.col("before")).cast("long").alias("change"),
        F.when(F.col("_total") != 0, pct(F.col("during") - F.col("before"), F.col("_total")))
        .alias("contribution_pct"))


def segment_drilldown(clean: DataFrame, segment: dict[str, str] | None = None,
                      before=SURGE_BEFORE, during=SURGE_DURING, k: int = 10) -> DataFrame:
    """Share of the spike period matching several attributes at once, with the segment's
    top descriptions and their counts before and during.

    Without an explicit segment, the product that grew most between the periods
    and its dominant opener (monitoring or manual) during the spike form it.
    """
    b, d = _in_period(before), _in_period(during)
    scoped = clean.filter(b | d).withColumn("_in_b", b).withColumn("_in_d", d)
    if segment:
        cond = F.lit(True)
        for column, value in segment.items():
            cond = cond & (F.col(column) == value)
        matched = scoped.filter(cond)
    else:
        growth = (scoped.groupBy("product").agg((F.count_if("_in_d") - F.count_if("_in_b")).alias("_g"))
                  .orderBy(F.col("_g").desc(), F.col("product").asc()).limit(1).select("product"))
        by_product = scoped.join(F.broadcast(growth), "product", "left_semi")
        opener = (by_product.filter("_in_d").groupBy("opened_by").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.col("_n").desc(), F.col("opened_by").asc()).limit(1).select("opened_by"))
        matched = by_product.join(F.broadcast(opener), "opened_by", "left_semi")
    share = (scoped.agg(F.count_if("_in_d").alias("_all"))
             .crossJoin(matched.agg(F.count_if("_in_d").alias("_seg"),
                                    F.first("product").alias("segment_product"),
                                    F.first("opened_by").alias("segment_opened_by")))
             .select("segment_product", "segment_opened_by",
                     pct(F.col("_seg"), F.col("_all")).alias("segment_share_pct")))
    text = F.lower(F.trim(F.regexp_replace(F.col("description"), r"\s+", " ")))
    top = (matched.filter(F.col("description").isNotNull())
           .groupBy(text.alias("description"))
           .agg(F.count_if("_in_b").cast("long").alias("before"),
                F.count_if("_in_d").cast("long").alias("during"))
           .orderBy(F.col("during").desc(), F.col("description").asc()).limit(k))
    return top.crossJoin(share).select("segment_product", "segment_opened_by", "segment_share_pct",
                                       "description", "before", "during")
