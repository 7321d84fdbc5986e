"""Shift handover: open tickets at shift end, the next shift's worklist and a day summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import hours_between, shift_of, sla_limit_hours
from deskpulse.functions.ordering import global_running
from deskpulse.functions.numeric import pct
from deskpulse.operators.measures import _date, _ts, opened_between, source_resolved_at

DAY = dt.timedelta(days=1)


def shift_window(day: dt.date, shift: str, shifts=config.SHIFTS) -> tuple[dt.datetime, dt.datetime]:
    """Start and end instants of a named shift on a day."""
    starts = dict(shifts)
    if shift not in starts:
        raise ValueError(f"unknown shift {shift!r}")
    ordered = sorted(starts.values())
    start_h = starts[shift]
    later = [h for h in ordered if h > start_h]
    end_h = later[0] if later else 24
    midnight = dt.datetime(day.year, day.month, day.day)
    return midnight + dt.timedelta(hours=start_h), midnight + dt.timedelta(hours=end_h)


def shift_handover(clean: DataFrame, day=config.DEFAULT_REF, shift: str = "Tarde",
                   lookback_days: int = 0, limits: dict[str, float] | None = None) -> DataFrame:
    """Tickets opened before shift end and unresolved at it (resolved exactly at the end
    is not handed over), with age, % of SLA limit, band and own/inherited."""
    day = _date(day)
    start, end = shift_window(day, shift)
    end_lit = F.lit(end).cast("timestamp_ntz")
    res = source_resolved_at()
    base = clean.filter((F.col("opened_at") >= _ts(day - dt.timedelta(days=lookback_days)))
                        & (F.col("opened_at") < end_lit)
                        & (res.isNull() | (res > end_lit)))
    age = hours_between("opened_at", end_lit)
    limit = sla_limit_hours("priority", limits)
    limit_pct = F.when(limit.isNotNull(), age * 100.0 / limit)
    band = (F.when(limit_pct.isNull(), F.lit("no_limit")).when(limit_pct >= 100, F.lit("breached"))
            .when(limit_pct >= 75, F.lit("at_risk")).otherwise(F.lit("within")))
    return base.select("ticket_id", "team", age.alias("age_h"), limit_pct.alias("limit_pct"),
                       band.alias("band"),
                       (F.col("opened_at") >= F.lit(start).cast("timestamp_ntz")).alias("own"))


def handover_worklist(handover: DataFrame, scores_latest: DataFrame,
                      durations_latest: DataFrame) -> DataFrame:
    """Handover tickets with breach probability and remaining predicted hours, ordered by
    % of limit, then probability (nulls last), then ticket."""
    joined = (handover.join(scores_latest.select("ticket_id", "probability"), "ticket_id", "left")
              .join(durations_latest.select("ticket_id", "predicted_s"), "ticket_id", "left"))
    remaining = F.when(F.col("predicted_s").isNotNull(),
                       F.greatest(F.lit(0.0), F.col("predicted_s") / 3600.0 - F.col("age_h")))
    staged = joined.select("ticket_id", "limit_pct", "probability", remaining.alias("remaining_h"))
    ranked = global_running(staged, [F.col("limit_pct").desc_nulls_last(),
                                     F.col("probability").desc_nulls_last(),
                                     F.col("ticket_id").asc()])
    return ranked.select("ticket_id", "limit_pct", "probability", "remaining_h",
                         F.col("position").cast("int").alias("position"))


def latest_shift_forecasts(shift_forecasts: DataFrame) -> DataFrame:
    """One row per day and shift: the latest run's forecast."""
    w = Window.partitionBy("forecast_date", "shift").orderBy(F.col("run_ts").desc(),
                                                             F.col("predicted").desc())
    return (shift_forecasts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("forecast_date", "shift", "predicted", "actual", "run_ts"))


def shift_summary(clean: DataFrame, shift_forecasts: DataFrame, scores_latest: DataFrame,
                  day=config.DEFAULT_REF, tolerance: float = 0.10, min_gap: float = 5.0) -> DataFrame:
    """Per shift of a day: forecast, actual, mean of other days, gaps, P1/P2 and risk
    counts, busiest team and riskiest product; 'on_forecast' when the gap is within
    max(5, 10% of forecast)."""
    day = _date(day)
    with_shift = clean.select("ticket_id", "team", "product", "priority", "opened_at",
                              shift_of("opened_at").alias("shift"),
                              F.to_date("opened_at").alias("day"))
    per_day = with_shift.groupBy("day", "shift").agg(F.count(F.lit(1)).alias("_n"))
    history = (per_day.filter(F.col("day") != F.lit(day)).groupBy("shift")
               .agg(F.avg("_n").alias("historic_mean")))
    todays = with_shift.filter(opened_between(day, day + DAY)).join(
        scores_latest.select("ticket_id", "probability"), "ticket_id", "left")
    actual = todays.groupBy("shift").agg(
        F.count(F.lit(1)).alias("actual"),
        F.count_if(F.col("priority").isin(list(config.HIGH_PRIORITIES))).alias("p1p2"),
        F.count_if(F.col("probability") * 100.0 > 75).alias("risk_over_75"))
    team = (todays.filter(F.col("team").isNotNull()).groupBy("shift", "team").agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("shift").agg(F.min(F.struct((-F.col("_c")).alias("k"), F.col("team").alias("v")))["v"]
                                  .alias("busiest_team")))
    product = (todays.filter(F.col("product").isNotNull() & F.col("probability").isNotNull())
               .groupBy("shift", "product").agg(F.avg("probability").alias("_p"))
               .groupBy("shift").agg(F.min(F.struct((-F.col("_p")).alias("k"), F.col("product").alias("v")))["v"]
                                     .alias("riskiest_product")))
    fc = (latest_shift_forecasts(shift_forecasts).filter(F.col("forecast_date") == F.lit(day))
          .select("shift", F.col("predicted").alias("forecast")))
    spine = clean.sparkSession.createDataFrame([(n, i) for i, (n, _) in enumerate(config.SHIFTS)],
                                               "shift string, _ord int")
    out = (spine.join(fc, "shift", "left").join(actual, "shift", "left").join(history, "shift", "left")
           .join(team, "shift", "left").join(product, "shift", "left"))
    act = F.coalesce(F.col("actual"), F.lit(0))
    gap = act - F.col("forecast")
    status = (F.when(F.col("forecast").isNull(), F.lit("no_forecast"))
              .when(F.abs(gap) <= F.greatest(F.lit(min_gap), F.col("forecast") * tolerance), F.lit("on_forecast"))
              .when(gap > 0, F.lit("above")).otherwise(F.lit("below")))
    return out.orderBy("_ord").select(
        "shift", F.col("forecast").cast("long"), act.cast("long").alias("actual"), "historic_mean",
        F.when(F.col("forecast") > 0, pct(gap, F.col("forecast"))).alias("gap_vs_forecast_pct"),
        F.when(F.col("historic_mean") > 0, pct(act - F.col("historic_mean"), F.col("historic_mean")))
        .alias("gap_vs_history_pct"),
        F.coalesce("p1p2", F.lit(0)).cast("long").alias("p1p2"),
        F.coalesce("risk_over_75", F.lit(0)).cast("long").alias("risk_over_75"),
        "busiest_team", "riskiest_product", status.alias("status"))
