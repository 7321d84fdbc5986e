"""Published model outputs: deduplication, bands, enrichment and forecast views.

Model tables are written by repeated runs, so every consumer first keeps the
latest write per natural key with an explicit order (never file order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import shift_of
from deskpulse.functions.ordering import global_running
from deskpulse.functions.numeric import pct
from deskpulse.operators.cleaning import latest_rows


def _date(d):
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


# ---------------------------------------------------------------- latest writes

def latest_predictions(forecasts: DataFrame) -> DataFrame:
    """One row per forecast_date and horizon: the latest run's row (copies collapse)."""
    return latest_rows(forecasts, ["forecast_date", "horizon"],
                       [F.col("run_ts").desc(), F.col("predicted").desc(),
                        F.col("actual").desc_nulls_last()]).select(
        "forecast_date", "horizon", "predicted", "actual", "run_ts")


def latest_breach_scores(scores: DataFrame) -> DataFrame:
    """One row per trimmed ticket_id: latest run, then highest probability, then risk_pct."""
    trimmed = scores.withColumn("ticket_id", F.trim("ticket_id"))
    return latest_rows(trimmed, ["ticket_id"],
                       [F.col("run_ts").desc(), F.col("probability").desc(),
                        F.col("risk_pct").desc_nulls_last(), F.col("actual").desc_nulls_last()]
                       ).select("ticket_id", "actual", "probability", "risk_pct", "run_ts")


def latest_duration_predictions(preds: DataFrame) -> DataFrame:
    """One row per ticket: the prediction of the latest run."""
    return latest_rows(preds, ["ticket_id"],
                       [F.col("run_ts").desc(), F.col("predicted_s").desc_nulls_last()]).select(
        "ticket_id", "actual_s", "predicted_s", "run_ts")


def latest_labels(clusters: DataFrame) -> DataFrame:
    """Per kind and trimmed ticket number, the label of the latest run."""
    trimmed = clusters.withColumn("ticket_id", F.trim("ticket_id"))
    return latest_rows(trimmed, ["kind", "ticket_id"],
                       [F.col("run_ts").desc(), F.col("cluster").desc(),
                        F.col("cluster_name").desc_nulls_last()]).select(
        "ticket_id", "kind", "cluster", "cluster_name", "run_ts")


# ---------------------------------------------------------------- percent scale

def with_percent(scores: DataFrame, col: str = "risk_pct", key: str = "run_ts",
                 share: float = 0.9) -> DataFrame:
    """Add ``pct``, a percent column on 0-100: a run whose values are over 90% at most 1 is x 100.

    The decision is taken once per run from one aggregate, so a run already on
    0-100 passes unchanged and no value is scaled twice.
    """
    per_run = (scores.groupBy(key)
               .agg(F.count(col).alias("_n"), F.count_if(F.col(col) <= 1).alias("_small"))
               .select(key, (F.col("_small") > F.lit(share) * F.col("_n")).alias("_frac")))
    return (scores.join(per_run, key, "left")
            .withColumn("pct", F.when(F.col("_frac"), F.col(col) * 100.0).otherwise(F.col(col)).cast("double"))
            .drop("_frac"))


def normalize_percent(scores: DataFrame, col: str = "risk_pct", key: str = "run_ts") -> DataFrame:
    """``ticket_id``, ``key`` and the column ``col`` on a scale of 0-100 as ``pct``."""
    return with_percent(scores, col, key).select("ticket_id", key, "pct")


def parse_percent_text(text_col: str) -> F.Column:
    """The number in text such as '1.234,5%' (thousands '.', decimal ','); null if there is none."""
    plain = F.translate(F.regexp_replace(F.col(text_col), r"[%\s.]", ""), ",", ".")
    return F.when(plain.rlike(r"^[+-]?\d+(\.\d+)?$"), plain.cast("double"))


def published_risk(published: DataFrame) -> DataFrame:
    """Published scores whose ``risk_pct`` is text, with its number on 0-100 as ``pct``."""
    numbers = published.withColumn("risk_pct", parse_percent_text("risk_pct"))
    return with_percent(numbers).select("ticket_id", "actual", "probability", "pct", "run_ts")


# ---------------------------------------------------------------- risk

def dashboard_band(probability: F.Column) -> F.Column:
    p = probability * 100.0
    return (F.when(p >= 90, F.lit("critico")).when(p >= 75, F.lit("alto"))
            .when(p >= 60, F.lit("medio")).otherwise(F.lit("baixo")))


def export_band(probability: F.Column) -> F.Column:
    return (F.when(probability >= 0.7, F.lit("alto")).when(probability >= 0.3, F.lit("medio"))
            .otherwise(F.lit("baixo")))


def risk_bands(latest: DataFrame) -> DataFrame:
    """Dashboard band (percent cuts 90/75/60) and export band (0.7/0.3) per ticket."""
    return latest.select("ticket_id", dashboard_band(F.col("probability")).alias("dashboard_band"),
                         export_band(F.col("probability")).alias("export_band"))


def enrich_risk(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Latest scores with ticket attributes, opening shift and dashboard band; orphans kept."""
    tickets = clean.select("ticket_id", "team", "product", "priority", "category", "opened_at")
    return (latest.select("ticket_id", "probability").join(tickets, "ticket_id", "left")
            .select("ticket_id", "probability", "team", "product", "priority", "category",
                    "opened_at", shift_of("opened_at").alias("shift"),
                    dashboard_band(F.col("probability")).alias("dashboard_band")))


def risk_ranking(enriched: DataFrame, dim: str = "team", k: int = 10) -> DataFrame:
    """Mean risk % per value of ``dim``, the ``k`` highest (ties by value)."""
    agg = (enriched.filter(F.col(dim).isNotNull())
           .groupBy(F.col(dim).alias("value"))
           .agg(F.count(F.lit(1)).alias("n"), (F.avg("probability") * 100.0).alias("mean_risk_pct")))
    w = Window.orderBy(F.col("mean_risk_pct").desc(), F.col("value").asc())
    top = agg.orderBy(F.col("mean_risk_pct").desc(), F.col("value").asc()).limit(k)
    return top.select("value", F.col("n").cast("long"), "mean_risk_pct",
                      F.row_number().over(w).cast("int").alias("rank"))


def risk_exposure(enriched: DataFrame) -> DataFrame:
    """Tickets per team and band; teams ranked by critical + high, then medium."""
    counts = (enriched.filter(F.col("team").isNotNull())
              .groupBy("team", F.col("dashboard_band").alias("band"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    per_team = counts.groupBy("team").agg(
        F.sum(F.when(F.col("band").isin("critico", "alto"), F.col("tickets")).otherwise(0)).alias("_hi"),
        F.sum(F.when(F.col("band") == "medio", F.col("tickets")).otherwise(0)).alias("_mid"))
    # One row per team: a bounded dimension table.
    w = Window.orderBy(F.col("_hi").desc(), F.col("_mid").desc(), F.col("team").asc())
    ranks = per_team.select("team", F.row_number().over(w).cast("int").alias("team_rank"))
    return counts.join(ranks, "team").select("team", "band", F.col("tickets").cast("long"),
                                             "team_rank")


def risk_queue(enriched: DataFrame, band: str | None = None, shift: str | None = None) -> DataFrame:
    """Scored tickets by falling probability, optionally one band or shift, with positions."""
    out = enriched
    if band:
        out = out.filter(F.col("dashboard_band") == band)
    if shift:
        out = out.filter(F.col("shift") == shift)
    ranked = global_running(out.select("ticket_id", "probability"),
                            [F.col("probability").desc(), F.col("ticket_id").asc()])
    return ranked.select("ticket_id", "probability", "position")


# ---------------------------------------------------------------- forecasts

def forecast_as_of(latest: DataFrame, ref=config.DEFAULT_REF, horizon: str = "D+1") -> DataFrame:
    """The forecast for ``ref`` (else the latest), the previous actual and % against mean actual."""
    ref = _date(ref)
    d1 = latest.filter(F.col("horizon") == horizon)
    pick = d1.agg(F.coalesce(F.max(F.when(F.col("forecast_date") == F.lit(ref), F.col("forecast_date"))),
                             F.max("forecast_date")).alias("_pick"),
                  F.max(F.when(F.col("actual").isNotNull(), F.col("forecast_date"))).alias("_last_actual"))
    row = d1.join(pick, F.col("forecast_date") == F.col("_pick")).select(
        "forecast_date", "predicted", "_last_actual")
    prev = (d1.crossJoin(pick).filter((F.col("forecast_date") < F.col("_pick")) & F.col("actual").isNotNull())
            .agg(F.max_by("actual", "forecast_date").alias("previous_actual")))
    mean = (d1.crossJoin(pick).filter(F.col("actual").isNotNull()
                                 & (F.col("forecast_date") != F.col("_last_actual")))
            .agg(F.avg("actual").alias("mean_actual")))
    return (row.crossJoin(prev).crossJoin(mean)  # single-row aggregates
            .select("forecast_date", "predicted", "previous_actual", "mean_actual",
                    F.when(F.col("mean_actual") != 0,
                           pct(F.col("predicted") - F.col("mean_actual"), F.col("mean_actual")))
                    .alias("pct_vs_mean")))


def forecast_table(latest: DataFrame) -> DataFrame:
    """Back-test rows (actual known) and projections stacked with an origin column."""
    return latest.select(
        "forecast_date", "horizon", "predicted", "actual",
        F.when(F.col("actual").isNotNull(), F.lit("backtest")).otherwise(F.lit("projection"))
        .alias("origin"),
        (F.col("predicted") - F.col("actual")).cast("double").alias("error"))


def forecast_bands(latest: DataFrame, horizon: str = "D+1", days: int = 60,
                   floor_pct: float = 3.0, cap_pct: float = 60.0,
                   default_pct: float = 12.0) -> DataFrame:
    """The latest ``days`` forecasts with +/- MAPE bands (MAPE clamped to [3, 60], default 12)."""
    d1 = latest.filter(F.col("horizon") == horizon)
    mape = d1.agg(F.avg(F.when(F.col("actual") > 0, F.abs(F.col("predicted") - F.col("actual"))
                               / F.col("actual") * 100.0)).alias("_m")).select(
        F.coalesce(F.least(F.greatest(F.col("_m"), F.lit(floor_pct)), F.lit(cap_pct)),
                   F.lit(default_pct)).alias("_mape"))
    recent = d1.orderBy(F.col("forecast_date").desc()).limit(days)
    return recent.crossJoin(mape).select(
        "forecast_date", "predicted",
        (F.col("predicted") * (1 - F.col("_mape") / 100.0)).alias("lo"),
        (F.col("predicted") * (1 + F.col("_mape") / 100.0)).alias("hi"))


# ---------------------------------------------------------------- labels

def attach_labels(clean: DataFrame, clusters: DataFrame) -> DataFrame:
    """Tickets with their latest regime label (inner) and latest theme label (left)."""
    labels = latest_labels(clusters)
    regimes = labels.filter(F.col("kind") == "regime").select(
        "ticket_id", F.col("cluster").alias("regime_cluster"),
        F.coalesce(F.col("cluster_name"), F.concat(F.lit("regime_"), F.col("cluster").cast("string")))
        .alias("regime_name"))
    themes = labels.filter(F.col("kind") == "theme").select(
        "ticket_id", F.col("cluster").alias("theme_cluster"))
    return (clean.select("ticket_id").join(regimes, "ticket_id")
            .join(themes, "ticket_id", "left")
            .select("ticket_id", "regime_cluster", "regime_name", "theme_cluster"))

