"""Profiles and root-cause signals per published theme (text cluster) and regime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import hours_between, is_auto
from deskpulse.functions.numeric import pct, quantile
from deskpulse.functions.ordering import grouped_quantiles
from deskpulse.operators.cleaning import latest_rows
from deskpulse.operators.measures import _date, _ts, opened_between, slice_tickets
from deskpulse.operators.recurrence import theme_repeat_rate

P2 = "2 - Alta"


def labelled_tickets(clean: DataFrame, labelled: DataFrame) -> DataFrame:
    """Clean tickets that carry a latest regime label, with their labels."""
    return clean.join(labelled, "ticket_id")


def themed_tickets(clean: DataFrame, clusters: DataFrame) -> DataFrame:
    """Clean tickets with the ``theme_cluster`` of their latest theme label; no regime label is needed."""
    labels = clusters.filter("kind = 'theme'").withColumn("ticket_id", F.trim("ticket_id"))
    latest = latest_rows(labels, ["ticket_id"], [F.col("run_ts").desc(), F.col("cluster").asc()])
    return clean.join(latest.select("ticket_id", F.col("cluster").cast("long").alias("theme_cluster")), "ticket_id")


def sla_by_theme(tickets: DataFrame, min_eligible: int = 10) -> DataFrame:
    """Percent of eligible tickets breached, for themes with at least ``min_eligible`` of them."""
    return (tickets.filter("sla_eligible = 'SIM'").groupBy("theme_cluster")
            .agg(F.count(F.lit(1)).alias("eligible"), F.count_if(F.col("sla_state") == "SIM").alias("breached"))
            .filter(F.col("eligible") >= min_eligible)
            .withColumn("breach_pct", pct(F.col("breached"), F.col("eligible"))))


def theme_monthly_trend(tickets: DataFrame, months: int = 8, prior: int = 3) -> DataFrame:
    """Tickets per theme in the last ``months`` months with any, zeros included.

    Rows of the last month compare it with the mean of the ``prior`` months before, if that
    many are there: themes that rise are emerging.
    """
    counts = tickets.groupBy("theme_cluster", F.trunc(F.to_date("opened_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"))
    # One row per calendar month, then at most ``months`` rows.
    recent = (counts.select("month").distinct().orderBy(F.col("month").desc()).limit(months)
              .withColumn("_age", F.row_number().over(Window.orderBy(F.col("month").desc())) - 1))
    grid = counts.select("theme_cluster").distinct().crossJoin(F.broadcast(recent))
    filled = grid.join(counts, ["theme_cluster", "month"], "left").fillna({"tickets": 0})
    before = F.when(F.col("_age").between(1, prior), F.col("tickets"))
    per_theme = Window.partitionBy("theme_cluster")
    mean = F.when((F.col("_age") == 0) & (F.count(before).over(per_theme) == prior),
                  F.round(F.avg(before).over(per_theme), 1))
    return (filled.withColumn("prior_mean", mean)
            .select("theme_cluster", "month", "tickets", "prior_mean",
                    F.when(F.col("prior_mean") != 0, pct(F.col("tickets") - F.col("prior_mean"), F.col("prior_mean")))
                    .alias("change_pct")))


def _saturated(themes) -> F.Column:
    themes = list(themes or [])
    return F.col("theme_cluster").isin(themes) if themes else F.lit(False)


def _median_hours(df: DataFrame, key: str, exact: bool) -> DataFrame:
    """Median resolution hours per key (exact over range partitions, or a sketch)."""
    hours = df.select(key, hours_between("opened_at", "resolved_at").alias("_h"))
    if exact:
        return grouped_quantiles(hours.filter(F.col(key).isNotNull()), [key], "_h",
                                 {"median_h": 0.5}).select(key, "median_h")
    return hours.groupBy(key).agg(quantile("_h", 0.5, exact=False).alias("median_h"))


def theme_profile(tickets: DataFrame, saturation=(), exact: bool = True) -> DataFrame:
    """Per theme: volume, P2 and child shares, median hours, eligible count, effort."""
    base = tickets.filter(F.col("theme_cluster").isNotNull())
    agg = base.groupBy("theme_cluster").agg(
        F.count(F.lit(1)).alias("n"),
        pct(F.count_if(F.col("priority") == P2), F.count(F.lit(1))).alias("p2_pct"),
        pct(F.count_if(F.col("has_parent") == 1), F.count(F.lit(1))).alias("parent_pct"),
        F.count_if(F.col("sla_eligible") == "SIM").alias("eligible"))
    agg = agg.join(_median_hours(base, "theme_cluster", exact), "theme_cluster", "left")
    return agg.select("theme_cluster", F.col("n").cast("long"), "p2_pct", "parent_pct", "median_h",
                      F.col("eligible").cast("long"), (F.col("n") * F.col("median_h")).alias("est_hours"),
                      _saturated(saturation).alias("saturation"))


def regime_profile(tickets: DataFrame, exact: bool = True) -> DataFrame:
    """Per regime: count, share, P2 and manual shares, median hours, share needing a person."""
    agg = tickets.groupBy("regime_name").agg(
        F.count(F.lit(1)).alias("n"),
        pct(F.count_if(F.col("priority") == P2), F.count(F.lit(1))).alias("p2_pct"),
        pct(F.count_if(F.col("opened_by") == config.OPENED_BY_MANUAL), F.count(F.lit(1))).alias("manual_pct"),
        pct(F.count_if(~is_auto("status")), F.count(F.lit(1))).alias("human_pct"))
    agg = agg.join(_median_hours(tickets, "regime_name", exact), "regime_name", "left")
    total = agg.agg(F.sum("n").alias("_all"))
    return agg.crossJoin(total).select(
        "regime_name", F.col("n").cast("long"), pct(F.col("n"), F.col("_all")).alias("share_pct"),
        "p2_pct", "manual_pct", "median_h", "human_pct")


def addressable_volume(tickets: DataFrame, saturation=()) -> DataFrame:
    """Total minus saturation-theme and child tickets, the overlap counted once."""
    base = tickets.filter(F.col("theme_cluster").isNotNull())
    sat = _saturated(saturation)
    child = F.col("has_parent") == 1
    agg = base.agg(F.count(F.lit(1)).alias("total"), F.count_if(sat).alias("saturation"),
                   F.count_if(child).alias("children"), F.count_if(sat & child).alias("overlap"))
    return agg.select(*[F.col(c).cast("long") for c in ("total", "saturation", "children", "overlap")],
                      (F.col("total") - F.col("saturation") - F.col("children") + F.col("overlap"))
                      .cast("long").alias("addressable"))


def theme_priority_matrix(tickets: DataFrame, risk: DataFrame, min_scores: int = 5, ref=config.DEFAULT_REF,
                          days: int = 30) -> DataFrame:
    """Themes placed in quadrants of volume against mean risk (or high-priority share).

    Counts tickets opened in the ``days`` ending at ``ref``.

    Mean predicted risk is used when at least max(2, half the themes) have 5 or
    more scored tickets; otherwise the share of P1/P2 tickets. Quadrants split at
    the medians of both axes.
    """
    base = slice_tickets(tickets, ref, days).filter(F.col("theme_cluster").isNotNull()).join(
        risk.select("ticket_id", "probability"), "ticket_id", "left")
    per = base.groupBy("theme_cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("probability").alias("_scored"),
        (F.avg("probability") * 100.0).alias("_risk"),
        pct(F.count_if(F.col("priority").isin(list(config.HIGH_PRIORITIES))), F.count(F.lit(1)))
        .alias("_high"))
    # One row per theme: the decision and the medians are over a bounded table.
    decide = per.agg(F.count_if(F.col("_scored") >= min_scores).alias("_ok"),
                     F.count(F.lit(1)).alias("_themes"))
    use_risk = F.col("_ok") >= F.greatest(F.lit(2), F.col("_themes") / 2.0)
    with_axis = per.crossJoin(decide).select(
        "theme_cluster", "n",
        F.when(use_risk, F.lit("mean_risk_pct")).otherwise(F.lit("high_priority_pct")).alias("axis"),
        F.when(use_risk, F.col("_risk")).otherwise(F.col("_high")).alias("value"))
    meds = with_axis.agg(F.median("n").alias("_mn"), F.median("value").alias("_mv"))
    hv = F.col("n") >= F.col("_mn")
    hr = F.col("value") >= F.col("_mv")
    quadrant = (F.when(hv & hr, F.lit("high_volume_high_risk")).when(hv, F.lit("high_volume_low_risk"))
                .when(hr, F.lit("low_volume_high_risk")).otherwise(F.lit("low_volume_low_risk")))
    return with_axis.crossJoin(meds).select("theme_cluster", F.col("n").cast("long"), "axis", "value",
                                            quadrant.alias("quadrant"))


def root_cause_backlog(tickets: DataFrame, ref=config.DEFAULT_REF, days: int = 30, min_tickets: int = 10,
                       saturation=(), exact: bool = True) -> DataFrame:
    """Score themes for root-cause work from breach, repeat, child, saturation,
    priority, growth and volume signals; high at 5 points, medium at 3.

    Only tickets opened in the ``days`` ending at ``ref`` count. Breach and repeat rates are null
    where fewer than ``min_tickets`` tickets stand behind them. Growth compares the last week
    with the three weeks before it.
    """
    ref = _date(ref)
    base = slice_tickets(tickets, ref, days).filter(F.col("theme_cluster").isNotNull())
    repeat = theme_repeat_rate(base, base, min_tickets=min_tickets)
    profile = theme_profile(base, saturation, exact)
    recent, eligible = F.col("opened_at") >= _ts(ref - dt.timedelta(days=6)), F.count_if(F.col("sla_eligible") == "SIM")
    window = opened_between(ref - dt.timedelta(days=27), ref + dt.timedelta(days=1))
    extra = base.groupBy("theme_cluster").agg(
        F.when(eligible >= min_tickets, pct(F.count_if(F.col("sla_breached") == 1), eligible)).alias("breach_pct"),
        pct(F.count_if(F.col("priority").isin(list(config.HIGH_PRIORITIES))), F.count(F.lit(1))).alias("high_pct"),
        (F.count_if(window & recent) / 7.0).alias("_recent"),
        (F.count_if(window & ~recent) / 21.0).alias("_base"))
    joined = (profile.join(extra, "theme_cluster")
              .join(repeat.select("theme_cluster", "repeat_pct"), "theme_cluster", "left"))
    med = joined.agg(F.median("n").alias("_med_n"))
    j = joined.crossJoin(med).withColumn(
        "growth_pct", F.when(F.col("_base") > 0, pct(F.col("_recent") - F.col("_base"), F.col("_base"))))
    signals = [
        ("breach", F.col("breach_pct") > 10, 3, "review SLA breaches"),
        ("repeat", F.col("repeat_pct") > 60, 3, "fix recurring item faults"),
        ("children", F.col("parent_pct") > 30, 2, "handle parent incident once"),
        ("saturation", F.col("saturation"), 2, "tune monitoring thresholds"),
        ("priority", F.col("high_pct") > 20, 2, "prioritise problem record"),
        ("growth", F.col("growth_pct") > 50, 2, "investigate recent growth"),
        ("volume", (F.col("n") > F.col("_med_n")) & (F.col("high_pct") < 5), 1, "automate low-priority volume"),
    ]
    score = sum(F.when(F.coalesce(c, F.lit(False)), F.lit(p)).otherwise(F.lit(0)) for _, c, p, _ in signals)
    actions = F.concat_ws("; ", *[F.when(F.coalesce(c, F.lit(False)), F.lit(a)) for _, c, _, a in signals])
    out = j.select("theme_cluster", "n", "breach_pct", "repeat_pct", "parent_pct", "high_pct",
                   "growth_pct", "saturation", "est_hours", score.alias("score"), actions.alias("actions"))
    level = F.when(F.col("score") >= 5, "high").when(F.col("score") >= 3, "medium").otherwise("low")
    return out.withColumn("level", level).orderBy(F.col("score").desc(),
                                                  F.col("est_hours").desc_nulls_last(),
                                                  F.col("theme_cluster").asc())


def distinctive_themes(tokens: DataFrame, labelled: DataFrame, ref=config.DEFAULT_REF,
                       k: int = 3, min_share: float = 0.05) -> DataFrame:
    """Label each theme by its most over-represented terms, with volume and trend.

    ``tokens`` holds (ticket_id, token) pairs, one per distinct token of a
    description. A term's lift is its document share in the theme minus its
    share overall; terms need support of max(2, 5% of the theme's tickets),
    else the theme's most frequent terms are used. Labels are made unique by
    appending the theme number when two themes would share one.
    """
    ref = _date(ref)
    themed = labelled.filter(F.col("theme_cluster").isNotNull()).select("ticket_id", "theme_cluster",
                                                                        "opened_at")
    docs = tokens.join(themed.select("ticket_id", "theme_cluster"), "ticket_id")
    n_theme = themed.groupBy("theme_cluster").agg(F.count(F.lit(1)).alias("_nt"))
    n_all = themed.agg(F.count(F.lit(1)).alias("_na"))
    df_theme = docs.groupBy("theme_cluster", "token").agg(F.count(F.lit(1)).alias("_dt"))
    df_all = docs.groupBy("token").agg(F.count(F.lit(1)).alias("_da"))
    scored = (df_theme.join(n_theme, "theme_cluster").join(df_all, "token").crossJoin(n_all)
              .select("theme_cluster", "token", "_dt",
                      (F.col("_dt") / F.col("_nt") - F.col("_da") / F.col("_na")).alias("lift"),
                      (F.col("_dt") >= F.greatest(F.lit(2.0), F.col("_nt") * min_share)).alias("_ok")))
    w_lift = Window.partitionBy("theme_cluster").orderBy(F.col("lift").desc(), F.col("token").asc())
    w_freq = Window.partitionBy("theme_cluster").orderBy(F.col("_dt").desc(), F.col("token").asc())
    by_lift = scored.filter("_ok").withColumn("_r", F.row_number().over(w_lift)).filter(F.col("_r") <= k)
    by_freq = scored.withColumn("_r", F.row_number().over(w_freq)).filter(F.col("_r") <= k)
    has_lift = by_lift.select("theme_cluster").distinct()
    chosen = by_lift.unionByName(by_freq.join(has_lift, "theme_cluster", "left_anti"))
    labels = chosen.groupBy("theme_cluster").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "token"))),
                                 lambda s: s["token"]), " / ").alias("_label"))
    dup = Window.partitionBy("_label")
    labels = labels.select("theme_cluster", F.when(F.count(F.lit(1)).over(dup) > 1,
                                                   F.concat(F.col("_label"), F.lit(" #"),
                                                            F.col("theme_cluster").cast("string")))
                           .otherwise(F.col("_label")).alias("label"))
    recent = F.col("opened_at") >= _ts(ref - dt.timedelta(days=6))
    window = opened_between(ref - dt.timedelta(days=27), ref + dt.timedelta(days=1))
    volume = themed.groupBy("theme_cluster").agg(
        F.count(F.lit(1)).alias("tickets"),
        (F.count_if(window & recent) / 7.0).alias("recent_daily"),
        (F.count_if(window & ~recent) / 21.0).alias("base_daily"))
    return labels.join(volume, "theme_cluster").select(
        "theme_cluster", "label", F.col("tickets").cast("long"), "recent_daily", "base_daily",
        F.when(F.col("base_daily") > 0, pct(F.col("recent_daily") - F.col("base_daily"),
                                            F.col("base_daily"))).alias("trend_pct"))
