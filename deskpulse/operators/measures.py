"""Operational measures over the clean ticket table.

Every function takes the clean table (plus parameters) and returns a small
aggregate. Grouping happens with partial aggregation before any shuffle; the
few windows without a PARTITION BY run over aggregated, bounded tables
(24 hours, a month of days, distinct counts), never over ticket rows.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.features import with_ticket_features
from deskpulse.functions.labels import (clean_dimension, hours_between, is_auto,
                                        is_closed_status, priority_short, shift_of,
                                        sla_limit_hours)
from deskpulse.functions.numeric import pct, quantile
from deskpulse.functions.ordering import quantiles_by_key_and_total


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _ts(d: dt.date) -> Column:
    """Midnight of a date as a timestamp_ntz literal."""
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def opened_between(start: dt.date, end_exclusive: dt.date, col: str = "opened_at") -> Column:
    """Half-open day range on a timestamp column; compares the raw column so the
    predicate reaches the Parquet scan."""
    return (F.col(col) >= _ts(start)) & (F.col(col) < _ts(end_exclusive))


def source_resolved_at() -> Column:
    """resolved_at as exported, before cleaning filled it from closed_at."""
    return F.when(F.col("has_resolution") == 1, F.col("resolved_at"))


# ---------------------------------------------------------------- slicing

def slice_tickets(clean: DataFrame, ref: dt.date | str = config.DEFAULT_REF, days: int = 30,
                  teams: list[str] | None = None, priorities: list[str] | None = None,
                  products: list[str] | None = None) -> DataFrame:
    """Tickets opened in the ``days`` ending at ``ref``; empty filter lists mean all."""
    ref = _date(ref)
    out = clean.filter(opened_between(ref - dt.timedelta(days=days - 1), ref + dt.timedelta(days=1)))
    for column, values in (("team", teams), ("priority", priorities), ("product", products)):
        if values:
            out = out.filter(F.col(column).isin(list(values)))
    return out


def normalize_labels(raw: DataFrame) -> DataFrame:
    """Short priority, and team, product and item with placeholders turned to null."""
    return raw.select(
        "ticket_id", "loaded_at",
        priority_short("priority").alias("priority_short"),
        clean_dimension("team").alias("team_clean"),
        clean_dimension("product").alias("product_clean"),
        clean_dimension("config_item").alias("config_item_clean"),
    )


# ---------------------------------------------------------------- resolution time

def resolved_base(clean: DataFrame, start: dt.date | str | None = None,
                  end: dt.date | str | None = None) -> DataFrame:
    """Closed-status tickets with resolution hours, windowed on resolution time."""
    out = clean.filter(is_closed_status("status"))
    if start is not None:
        out = out.filter(F.col("resolved_at") >= _ts(_date(start)))
    if end is not None:
        out = out.filter(F.col("resolved_at") < _ts(_date(end)))
    return out.withColumn("hours", hours_between("opened_at", "resolved_at"))


def mttr_stats(clean: DataFrame, start=None, end=None, cap_h: float = config.MTTR_CAP_HOURS,
               target_h: float = config.MTTR_TARGET_HOURS, exact: bool = True) -> DataFrame:
    """n, mean, median and p90 of resolution hours with outliers dropped, overall and per priority.

    Exact percentiles are read off the counts per distinct value.
    """
    base = resolved_base(clean, start, end).filter(F.col("hours") > 0)
    kept = F.col("hours") <= cap_h
    h = F.when(kept, F.col("hours"))
    stats = [F.count(h).alias("n"), F.avg(h).alias("mean_h"), F.count_if(~kept).alias("outliers"),
             *([] if exact else [quantile(h, 0.5, False).alias("p50_h"), quantile(h, 0.9, False).alias("p90_h")])]
    # The overall row is an aggregate without keys, so it is there for an empty window too.
    agg = (base.filter(F.col("priority").isNotNull()).groupBy("priority").agg(*stats).withColumn("_total", F.lit(False))
           .unionByName(base.agg(*stats).withColumns({"priority": F.lit(None).cast("string"), "_total": F.lit(True)})))
    if exact:
        q = quantiles_by_key_and_total(base.filter(kept), "priority", "hours", {"p50_h": 0.5, "p90_h": 0.9})
        q = q.select(F.col("priority").alias("_q_key"), F.col("_total").alias("_q_total"), "p50_h", "p90_h")
        agg = agg.join(q, F.col("priority").eqNullSafe(F.col("_q_key")) & (F.col("_total") == F.col("_q_total")),
                       "left").drop("_q_key", "_q_total")
    return agg.select(F.when(~F.col("_total"), F.col("priority")).alias("priority"),
                      F.col("n").cast("long"), "mean_h", "p50_h", "p90_h",
                      F.col("outliers").cast("long"),
                      (F.col("mean_h") <= target_h).alias("within_target"))


def recent_resolved(clean: DataFrame, ref=config.DEFAULT_REF, days: int = 30,
                    cap_h: float = config.MTTR_CAP_HOURS) -> DataFrame:
    """The MTTR ticket set resolved in the ``days`` ending at ``ref``."""
    ref = _date(ref)
    return (resolved_base(clean, ref - dt.timedelta(days=days - 1), ref + dt.timedelta(days=1))
            .filter((F.col("hours") > 0) & (F.col("hours") <= cap_h)))


def deadline_bands(clean: DataFrame, ref=config.DEFAULT_REF, days: int = 30,
                   limits: dict[str, float] | None = None) -> DataFrame:
    """Per priority with a known limit: % resolved within it, within twice it, or beyond."""
    limit = sla_limit_hours("priority", limits)
    base = recent_resolved(clean, ref, days).withColumn("_limit", limit).filter(
        F.col("_limit").isNotNull())
    n = F.count(F.lit(1))
    return (base.groupBy("priority")
            .agg(n.alias("n"),
                 F.count_if(F.col("hours") <= F.col("_limit")).alias("_w"),
                 F.count_if((F.col("hours") > F.col("_limit"))
                            & (F.col("hours") <= 2 * F.col("_limit"))).alias("_d"))
            .select("priority", F.col("n").cast("long"),
                    pct(F.col("_w"), F.col("n")).alias("within_pct"),
                    pct(F.col("_d"), F.col("n")).alias("double_pct"),
                    pct(F.col("n") - F.col("_w") - F.col("_d"), F.col("n")).alias("beyond_pct")))


def effort_by_category(clean: DataFrame, ref=config.DEFAULT_REF, days: int = 30,
                       k: int = 10) -> DataFrame:
    """Top categories by summed resolution hours of recently resolved tickets."""
    return (recent_resolved(clean, ref, days).groupBy("category")
            .agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("tickets"))
            .orderBy(F.col("hours").desc(), F.col("category").asc()).limit(k)
            .select("category", "hours", F.col("tickets").cast("long")))


def duration_hours(clean: DataFrame, min_pairs: int = 20,
                   units=(1, 60, 3600)) -> DataFrame:
    """Resolution hours from timestamps, else from the stored duration in an inferred unit.

    The unit is the candidate nearest in log to the median of (timestamp seconds /
    stored duration) over tickets that have both. The median only has to pick one
    of three units far apart, so a mergeable sketch serves and no task ever holds
    all ratios.
    """
    src = source_resolved_at()
    secs = hours_between("opened_at", src) * 3600.0
    pairs = clean.filter(src.isNotNull() & (F.col("duration_s") > 0) & (secs > 0))
    stats = pairs.agg(F.count(F.lit(1)).alias("_pairs"),
                      F.percentile_approx(secs / F.col("duration_s"), F.lit(0.5),
                                          F.lit(100000)).alias("_median"))
    log_m = F.log(F.col("_median"))
    best = None
    for u in units:
        dist = F.abs(log_m - F.lit(math.log(u)))
        best = (F.struct(dist.alias("d"), F.lit(u).alias("u")) if best is None
                else F.least(best, F.struct(dist.alias("d"), F.lit(u).alias("u"))))
    unit = stats.select(F.when((F.col("_pairs") >= min_pairs) & (F.col("_median") > 0),
                               best["u"]).otherwise(F.lit(1)).cast("int").alias("unit_s"))
    # ``unit`` is a single-row aggregate, so broadcasting it is safe at any scale.
    return clean.crossJoin(F.broadcast(unit)).select(
        "ticket_id",
        F.coalesce(hours_between("opened_at", src),
                   F.col("duration_s") * F.col("unit_s") / F.lit(3600.0)).alias("hours"),
        "unit_s")


# ---------------------------------------------------------------- counts and shares

def top_values(clean: DataFrame, dim: str = "team", k: int = 10, by: str | None = None) -> DataFrame:
    """Counts and shares of each value of ``dim``, the top ``k`` per group."""
    grp = F.col(by).cast("string") if by else F.lit(None).cast("string")
    counts = (clean.filter(F.col(dim).isNotNull())
              .groupBy(grp.alias("grp"), F.col(dim).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    w_all = Window.partitionBy("grp")
    w_rank = Window.partitionBy("grp").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.select("*", F.sum("count").over(w_all).alias("_total"),
                          F.row_number().over(w_rank).alias("rank"))
            .filter(F.col("rank") <= k)
            .select("grp", "value", F.col("count").cast("long"),
                    pct(F.col("count"), F.col("_total")).alias("share_pct"),
                    F.col("rank").cast("int")))


def pareto(clean: DataFrame, dim: str = "config_item", top: int = 15,
           threshold_pct: float = 80.0) -> DataFrame:
    """Top values with cumulative share, and how many values are needed to reach 80%.

    items_for_80 is found from the distribution of counts (how many values share
    each count), which has at most about sqrt(2 x rows) entries, so the running
    total never runs over one row per distinct value.
    """
    counts = (clean.filter(F.col(dim).isNotNull())
              .groupBy(F.col(dim).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.sum("count").alias("_total"))
    frac = Fraction(threshold_pct / 100.0).limit_denominator(10000)
    by_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("_m"))
    w = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    grouped = (by_count.crossJoin(F.broadcast(total))
               .select("count", "_m", "_total",
                       F.coalesce(F.sum(F.col("count") * F.col("_m")).over(w), F.lit(0)).alias("_before")))
    # The j-th value (1-based) of a count group reaches before + j * count; it is below
    # the threshold p/q of the total while q * (before + j * count) < p * total, i.e.
    # j <= (p * total - q * before - 1) div (q * count). Integer arithmetic, no rounding.
    room = F.lit(frac.numerator) * F.col("_total") - F.lit(frac.denominator) * F.col("_before")
    j_max = F.call_function("div", room - 1, F.lit(frac.denominator) * F.col("count"))
    below = F.when(room > 0, F.least(F.col("_m"), j_max)).otherwise(F.lit(0)).cast("long")
    items = grouped.agg(F.sum(below).alias("_below")).select(
        (F.coalesce(F.col("_below"), F.lit(0)) + 1).cast("int").alias("items_for_80"))
    topk = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(top)
    wt = Window.orderBy(F.col("count").desc(), F.col("value").asc())
    return (topk.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(items))
            .select("value", F.row_number().over(wt).cast("int").alias("rank"),
                    F.col("count").cast("long"),
                    pct(F.sum("count").over(wt.rowsBetween(Window.unboundedPreceding, 0)),
                        F.col("_total")).alias("cum_pct"),
                    "items_for_80"))


def crosstab_counts(df: DataFrame, row_dim: str = "team", col_dim: str = "priority",
                    top: int | None = None) -> DataFrame:
    """Zero-filled counts and row percentages of one dimension against another.

    The zero-filled grid is the product of the kept row values and the column
    values seen in them: two sets of distinct dimension values, not ticket rows.
    """
    base = (df.filter(F.col(row_dim).isNotNull() & F.col(col_dim).isNotNull())
            .select(F.col(row_dim).cast("string").alias("row_value"),
                    F.col(col_dim).cast("string").alias("col_value")))
    counts = base.groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("count"))
    rows = counts.groupBy("row_value").agg(F.sum("count").alias("_row_total"))
    if top:
        rows = rows.orderBy(F.col("_row_total").desc(), F.col("row_value").asc()).limit(top)
        counts = counts.join(F.broadcast(rows.select("row_value")), "row_value", "left_semi")
    cols = counts.select("col_value").distinct()
    grid = rows.crossJoin(cols)
    out = (grid.join(counts, ["row_value", "col_value"], "left")
           .select("row_value", "col_value",
                   F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                   pct(F.coalesce(F.col("count"), F.lit(0)), F.col("_row_total")).alias("row_pct")))
    return out


def seasonality(clean: DataFrame) -> DataFrame:
    """Ticket volume by hour, weekday, weekday x hour, year x month and month x weekday.

    One scan feeds all five grains through GROUPING SETS; is_peak marks the single
    largest cell of each grain (ties by the smallest a, then b).
    """
    base = clean.select(F.hour("opened_at").alias("hour"),
                        F.weekday("opened_at").alias("weekday"),
                        F.month("opened_at").alias("month"),
                        F.year("opened_at").alias("year"))
    sets = [["hour"], ["weekday"], ["weekday", "hour"], ["year", "month"], ["month", "weekday"]]
    agg = base.groupingSets([[F.col(c) for c in s] for s in sets],
                            "hour", "weekday", "month", "year").agg(
        F.grouping_id("hour", "weekday", "month", "year").alias("_gid"),
        F.count(F.lit(1)).alias("tickets"))
    # grouping_id bits (hour, weekday, month, year): a bit is 1 when that column is aggregated away.
    gid = {"hour": 0b0111, "weekday": 0b1011, "weekday_hour": 0b0011,
           "year_month": 0b1100, "month_weekday": 0b1001}
    grain = None
    for name, value in gid.items():
        grain = (F.when(F.col("_gid") == value, F.lit(name)) if grain is None
                 else grain.when(F.col("_gid") == value, F.lit(name)))
    a = (F.when(F.col("_g") == "hour", F.col("hour"))
         .when(F.col("_g").isin("weekday", "weekday_hour"), F.col("weekday"))
         .when(F.col("_g") == "year_month", F.col("year"))
         .otherwise(F.col("month")))
    b = (F.when(F.col("_g") == "weekday_hour", F.col("hour"))
         .when(F.col("_g") == "year_month", F.col("month"))
         .when(F.col("_g") == "month_weekday", F.col("weekday")))
    cells = agg.withColumn("_g", grain).select(
        F.col("_g").alias("grain"), a.cast("int").alias("a"), b.cast("int").alias("b"), "tickets")
    w = Window.partitionBy("grain").orderBy(F.col("tickets").desc(), F.col("a").asc(),
                                            F.col("b").asc_nulls_first())
    return cells.select("grain", "a", "b", F.col("tickets").cast("long"),
                        (F.row_number().over(w) == 1).alias("is_peak"))


def automation_mix(clean: DataFrame, grain: str = "day", months: int = 18) -> DataFrame:
    """Self-closed against human-handled tickets per day, day x shift, or month."""
    if grain == "day":
        period = F.date_format("opened_at", "yyyy-MM-dd")
    elif grain == "shift":
        period = F.concat_ws(" ", F.date_format("opened_at", "yyyy-MM-dd"), shift_of("opened_at"))
    elif grain == "month":
        period = F.date_format("opened_at", "yyyy-MM")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    out = (clean.groupBy(period.alias("period"))
           .agg(F.count_if(is_auto("status")).alias("auto"),
                F.count_if(~is_auto("status")).alias("human")))
    if grain == "month":
        out = out.orderBy(F.col("period").desc()).limit(months)
    return out.select("period", F.col("auto").cast("long"), F.col("human").cast("long"),
                      pct(F.col("auto"), F.col("auto") + F.col("human")).alias("auto_pct"))


# ---------------------------------------------------------------- SLA

def sla_compliance(clean: DataFrame) -> DataFrame:
    """% of eligible tickets not breached, overall and per month with the point change."""
    elig = clean.filter(F.col("sla_eligible") == "SIM")
    month = F.trunc(F.to_date("opened_at"), "month")
    agg = (elig.rollup(month.alias("month"))
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("eligible"),
                F.sum("sla_breached").alias("breached"))
           .withColumn("compliance_pct",
                       pct(F.col("eligible") - F.col("breached"), F.col("eligible"))))
    months = agg.filter(F.col("_gid") == 0)
    prev = months.select(F.add_months("month", 1).alias("month"),
                         F.col("compliance_pct").alias("_prev"))
    out = (agg.join(prev, "month", "left")
           .select(F.when(F.col("_gid") == 0, F.col("month")).alias("month"),
                   F.col("eligible").cast("long"), F.col("breached").cast("long"),
                   "compliance_pct",
                   F.when(F.col("_gid") == 0, F.col("compliance_pct") - F.col("_prev"))
                   .alias("change_pts")))
    return out


def error_budget_burn(clean: DataFrame, ref=config.DEFAULT_REF,
                      target: float = config.SLA_TARGET) -> DataFrame:
    """Daily error-budget burn of eligible tickets in the as-of month, up to ``ref``."""
    ref = _date(ref)
    first = ref.replace(day=1)
    budget = round(1.0 - target, 12)
    spark = clean.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(ref))).alias("day"))
    daily = (clean.filter((F.col("sla_eligible") == "SIM")
                          & opened_between(first, ref + dt.timedelta(days=1)))
             .groupBy(F.to_date("opened_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("eligible"), F.sum("sla_breached").alias("breached")))
    cal = (days.join(daily, "day", "left")
           .select("day", F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
                   F.coalesce("breached", F.lit(0)).cast("long").alias("breached")))
    burn = F.coalesce(F.try_divide(F.col("breached").cast("double"), F.col("eligible").cast("double"))
                      / F.lit(budget), F.lit(0.0))
    w = Window.partitionBy(F.lit(1))  # a month of day rows
    used = F.try_divide(F.lit(100.0) * F.sum("breached").over(w),
                        F.lit(budget) * F.sum("eligible").over(w))
    return cal.select("day", "eligible", "breached", burn.alias("burn"),
                      (burn >= 2).alias("hot"), used.alias("budget_used_pct"))


# ---------------------------------------------------------------- one day

def _hour_spine(spark) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def cumulative_flow(clean: DataFrame, day=config.DEFAULT_REF) -> DataFrame:
    """Hourly running opened and resolved counts of one day's tickets, queue and peak hour."""
    day = _date(day)
    start, end = _ts(day), _ts(day + dt.timedelta(days=1))
    todays = clean.filter(opened_between(day, day + dt.timedelta(days=1))).select(
        "opened_at", source_resolved_at().alias("res"))
    opened = todays.groupBy(F.hour("opened_at").alias("hour")).agg(F.count(F.lit(1)).alias("_o"))
    res_hour = F.greatest(F.lit(0), F.floor(hours_between(start, F.col("res"))).cast("int"))
    resolved = (todays.filter(F.col("res") < end)
                .groupBy(res_hour.alias("hour")).agg(F.count(F.lit(1)).alias("_r")))
    carried = todays.agg(F.count_if(F.col("res").isNull() | (F.col("res") >= end)).alias("carried"))
    spine = _hour_spine(clean.sparkSession)
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)  # 24 rows
    peak = Window.orderBy(F.col("_o").desc(), F.col("hour").asc())
    return (spine.join(opened, "hour", "left").join(resolved, "hour", "left")
            .crossJoin(F.broadcast(carried))
            .select("hour", F.coalesce("_o", F.lit(0)).alias("_o"),
                    F.coalesce("_r", F.lit(0)).alias("_r"), "carried")
            .select("hour",
                    F.sum("_o").over(w).cast("long").alias("opened_cum"),
                    F.sum("_r").over(w).cast("long").alias("resolved_cum"),
                    (F.sum("_o").over(w) - F.sum("_r").over(w)).cast("long").alias("queue"),
                    (F.row_number().over(peak) == 1).alias("is_peak"),
                    F.col("carried").cast("long")))


def hourly_anomalies(clean: DataFrame, day=config.DEFAULT_REF, sigmas: float = 2.0) -> DataFrame:
    """Hours of a day whose count exceeds the day's mean plus two sample deviations."""
    day = _date(day)
    counts = (clean.filter(opened_between(day, day + dt.timedelta(days=1)))
              .groupBy(F.hour("opened_at").alias("hour")).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(F.lit(1))  # 24 hour rows
    filled = (_hour_spine(clean.sparkSession).join(counts, "hour", "left")
              .select("hour", F.coalesce("_n", F.lit(0)).cast("long").alias("tickets")))
    return (filled.select("hour", "tickets",
                          (F.avg("tickets").over(w) + sigmas * F.stddev_samp("tickets").over(w))
                          .alias("threshold"))
            .filter(F.col("tickets") > F.col("threshold")))


# ---------------------------------------------------------------- capping

def cap_categories(clean: DataFrame, caps: dict[str, int] | None = None,
                   others: str = config.OTHERS) -> DataFrame:
    """Keep the most frequent values of high-cardinality dimensions, the rest become OUTROS.

    The kept value lists are bounded by the caps (100, 30, 30), so they are
    broadcast; priority 1 merges into 2.
    """
    caps = caps or {"config_item": 100, "category": 30, "subcategory": 30}
    out = clean
    for column, k in caps.items():
        keep = (clean.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col(column).isNotNull())
                .orderBy(F.col("_n").desc(), F.col(column).asc()).limit(k)
                .select(F.col(column).alias(f"_keep_{column}")))
        out = (out.join(F.broadcast(keep), F.col(column) == F.col(f"_keep_{column}"), "left")
               .withColumn(column, F.when(F.col(f"_keep_{column}").isNotNull(), F.col(column))
                           .otherwise(F.lit(others)))
               .drop(f"_keep_{column}"))
    out = out.withColumn("priority", F.when(F.col("priority") == "1 - Crítica", F.lit("2 - Alta"))
                         .otherwise(F.col("priority")))
    return out
