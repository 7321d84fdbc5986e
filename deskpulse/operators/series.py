"""Daily and per-shift count series with gap filling, lag features and naive forecasts.

Series are keyed by any columns, so many series are built and featurised at
once; windows partition by the series key and order by day, and one series
holds one row per day, so a window partition never grows with ticket volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.features import app_monitoring
from deskpulse.functions.labels import shift_of


def series_key(keys: list[str] | None) -> Column:
    """One string naming the series: the key values joined by '|', or 'all'."""
    if not keys:
        return F.lit("all")
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def dense_series(clean: DataFrame, keys: list[str] | None = None, grain: str = "day",
                 shifts=config.SHIFT_NAMES) -> DataFrame:
    """Ticket counts per series and day (and shift), zero-filled from each series' first
    to last opening day, with the share of application-monitoring alerts."""
    cell = [F.to_date("opened_at").alias("day")]
    if grain == "day_shift":
        cell.append(shift_of("opened_at").alias("shift"))
    elif grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    base = clean.select(series_key(keys).alias("series"), *cell,
                        app_monitoring("description").alias("_alert"))
    group = ["series", "day"] + (["shift"] if grain == "day_shift" else [])
    counts = base.groupBy(*group).agg(F.count(F.lit(1)).alias("tickets"),
                                      F.count_if("_alert").alias("_alerts"))
    spans = counts.groupBy("series").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    grid = spans.select("series", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    if grain == "day_shift":
        grid = grid.select("*", F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift"))
    else:
        grid = grid.withColumn("shift", F.lit(None).cast("string"))
        counts = counts.withColumn("shift", F.lit(None).cast("string"))
    joined = grid.join(counts, ["series", "day", "shift"] if grain == "day_shift" else ["series", "day"], "left")
    if grain == "day":
        joined = joined.drop(counts["shift"])
    return joined.select("series", "day", "shift",
                         F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
                         F.coalesce(F.col("_alerts") / F.col("tickets"), F.lit(0.0)).alias("alert_share"))


def _mean_full(col: str, w: Window, n: int) -> Column:
    """Mean over the window's rows, null until it holds ``n`` rows."""
    return F.when(F.count(col).over(w) >= n, F.avg(col).over(w))


def lag_features(series: DataFrame, value: str = "tickets", partition: list[str] | None = None) -> DataFrame:
    """Lags 1, 2, 7, 14, 30; full-window means over 3, 7, 14, 30 rows ending today; the
    7-row sample deviation; differences; and targets 1 and 7 rows ahead."""
    part = partition or ["series"]
    w = Window.partitionBy(*part).orderBy("day")

    def trailing(n: int) -> Window:
        return w.rowsBetween(-(n - 1), 0)

    out = series.select(
        "*",
        *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in (1, 2, 7, 14, 30)],
        *[_mean_full(value, trailing(n), n).alias(f"mean_{n}") for n in (3, 7, 14, 30)],
        F.when(F.count(value).over(trailing(7)) >= 7, F.stddev_samp(value).over(trailing(7))).alias("std_7"),
        F.lead(value, 1).over(w).alias("target_1"),
        F.lead(value, 7).over(w).alias("target_7"))
    return out.select("*", (F.col("mean_7") - F.col("mean_30")).alias("mean7_minus_30"),
                      (F.col("lag_1") - F.col("lag_2")).alias("lag1_minus_2"),
                      (F.col("lag_1") - F.col("lag_7")).alias("lag1_minus_7"))


def shift_features(series: DataFrame, value: str = "tickets") -> DataFrame:
    """Within each shift: lags 1, 7, 14 and means of up to the 7 or 14 previous rows,
    excluding the current day (partial windows allowed)."""
    w = Window.partitionBy("series", "shift").orderBy("day")
    return series.select(
        "*",
        *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in (1, 7, 14)],
        F.avg(value).over(w.rowsBetween(-7, -1)).alias("mean_7"),
        F.avg(value).over(w.rowsBetween(-14, -1)).alias("mean_14"))


def naive_forecasts(features: DataFrame, value: str = "tickets") -> DataFrame:
    """Next-day forecasts: today's count, yesterday's, the target weekday a week
    earlier (6 rows before today) and the 7-day mean."""
    w = Window.partitionBy("series").orderBy("day")
    return features.select("series", "day", F.col(value).alias("persist"),
                           F.col("lag_1").alias("yesterday"),
                           F.lag(value, 6).over(w).alias("week_ago"), "mean_7")
