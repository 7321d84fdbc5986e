"""Forecasting many count series at once: back-tests, champions and projections.

A series is any key of the clean table (regime, priority, product...). All
series are featurised together with window functions; model fits happen per
(series, horizon, fold) group with ``applyInPandas`` (ridge regression or boosted
trees in NumPy, one small group at a time), and the naive candidates are plain column
expressions. No loop over series runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.labels import priority_short
from deskpulse.models.boosting import boosted_forecast
from deskpulse.models.common import gathered, opened_from, temporal_split
from deskpulse.operators.series import dense_series

RIDGE_FEATURES = ["lag_1", "lag_2", "lag_7", "lag_14", "mean_7", "mean_14", "mean_30", "std_7",
                  "weekday", "month"]
HORIZONS = {"D+1": 1, "D+7": 7}
NAIVE = ("persistence", "week_ago", "mean_7")


def series_features(clean: DataFrame, keys: list[str] | None, start=None) -> DataFrame:
    """Dense daily series per key with lag features and both targets, over all days or from ``start``."""
    dense = dense_series(opened_from(clean, start), keys)
    w = Window.partitionBy("series").orderBy("day")

    def mean(n):
        return F.when(F.count("tickets").over(w.rowsBetween(-(n - 1), 0)) >= n,
                      F.avg("tickets").over(w.rowsBetween(-(n - 1), 0)))

    return dense.select(
        "series", "day", F.col("tickets").cast("double").alias("tickets"),
        *[F.lag("tickets", k).over(w).cast("double").alias(f"lag_{k}") for k in (1, 2, 6, 7, 14)],
        mean(7).alias("mean_7"), mean(14).alias("mean_14"), mean(30).alias("mean_30"),
        F.stddev_samp("tickets").over(w.rowsBetween(-6, 0)).alias("std_7"),
        F.weekday("day").cast("double").alias("weekday"), F.month("day").cast("double").alias("month"),
        F.lead("tickets", 1).over(w).cast("double").alias("target_1"),
        F.lead("tickets", 7).over(w).cast("double").alias("target_7"))


def long_by_horizon(features: DataFrame) -> DataFrame:
    """One row per series, day and horizon with that horizon's target and naive forecasts.

    Naive forecasts of the count ``h`` days ahead: the current count, the count on
    the target's weekday one week earlier, and the 7-day mean.
    """
    rows = []
    for horizon, h in HORIZONS.items():
        week_ago = F.col("lag_6") if h == 1 else F.col("tickets")
        rows.append(features.select(
            "*", F.lit(horizon).alias("horizon"), F.col(f"target_{h}").alias("target"),
            F.col("tickets").alias("persistence"), week_ago.alias("week_ago")))
    out = rows[0].unionByName(rows[1])
    return out.dropna(subset=RIDGE_FEATURES + ["target", "lag_6"])


def ridge_forecast(x: np.ndarray, y: np.ndarray, new: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Predictions at ``new`` of a ridge regression on scaled features."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    xs = (x - mu) / sd
    coef = np.linalg.solve(xs.T @ xs + alpha * np.eye(xs.shape[1]), xs.T @ (y - y.mean()))
    return ((new - mu) / sd) @ coef + y.mean()


def group_predictions(staged: DataFrame, forecast: Callable[..., np.ndarray], name: str, **options) -> DataFrame:
    """One model per (series, horizon, fold): fitted on rows with role 'fit', applied to those with role 'predict'.

    Predictions, never below 0, stand in the column ``name``. A group with one row to fit
    predicts its target, one with none predicts nothing.
    """
    keys = ["series", "horizon", "fold"]

    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        fit, new = pdf[pdf["role"] == "fit"], pdf[pdf["role"] == "predict"]
        y = fit["target"].to_numpy(float)
        if len(y) < 2 or new.empty:
            found = np.full(len(new), y[0] if len(y) else np.nan)
        else:
            found = forecast(fit[RIDGE_FEATURES].to_numpy(float), y, new[RIDGE_FEATURES].to_numpy(float), **options)
        return new[[*keys, "day"]].assign(**{name: np.maximum(found, 0.0)})

    return (staged.select(*keys, "day", "role", "target", *RIDGE_FEATURES).groupBy(*keys)
            .applyInPandas(fit_predict, f"series string, horizon string, fold int, day date, {name} double"))


def ridge_predictions(staged: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge forecasts for every (series, horizon, fold) group of ``staged`` rows."""
    return group_predictions(staged, ridge_forecast, "ridge", alpha=alpha)


def _days_ahead() -> Column:
    return F.when(F.col("horizon") == "D+1", 1).otherwise(7)


def with_roles(split: DataFrame) -> DataFrame:
    """Test rows to predict, and the training rows whose target was known on the first test day."""
    first = F.min(F.when(F.col("split") == "test", F.col("day"))).over(Window.partitionBy("series", "horizon"))
    known = first.isNull() | (F.date_add("day", _days_ahead()) <= first)
    return (split.withColumn("role", F.when(F.col("split") == "test", "predict").when(known, "fit"))
            .filter("role is not null").withColumn("fold", F.lit(0)))


def rolling_origin_backtest(clean: DataFrame, keys: list[str] | None, folds: int = 4,
                            fold_days: int = 30, min_history: int = 60, share: float = 0.8,
                            start=None, alpha: float = 1.0) -> DataFrame:
    """Validation predictions of every candidate over expanding-window folds.

    Folds are the last ``folds`` x ``fold_days`` training days of each series;
    each fold fits on the earlier days whose targets were known on its first day (folds with
    under ``min_history`` history days are skipped), so no fold sees its own future.
    """
    long = long_by_horizon(series_features(clean, keys, start))
    split = temporal_split(long, "day", share, partition=["series", "horizon"]).filter(F.col("split") == "train")
    w = Window.partitionBy("series", "horizon").orderBy("day")
    indexed = split.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("series", "horizon")))
    # ``folds`` rows: each training row is considered once per fold (a fixed factor).
    fold_table = indexed.sparkSession.range(1, folds + 1).select(F.col("id").cast("int").alias("fold"))
    val_start = F.col("_n") - (folds - F.col("fold") + 1) * fold_days + 1
    val_end = val_start + fold_days - 1
    staged = (indexed.crossJoin(F.broadcast(fold_table))
              .withColumn("role", F.when(F.col("_r") <= val_start - _days_ahead(), F.lit("fit"))
                          .when(F.col("_r").between(val_start, val_end), F.lit("predict")))
              .filter(F.col("role").isNotNull() & (val_start - 1 >= min_history)))
    ridge = ridge_predictions(staged, alpha)
    val = staged.filter(F.col("role") == "predict").select(
        "series", "horizon", "fold", "day", F.col("target").alias("actual"), *NAIVE)
    return val.join(ridge, ["series", "horizon", "fold", "day"], "left")


def backtest_scores(validation: DataFrame) -> DataFrame:
    """Mean validation MAE per series, horizon and candidate (mean over folds)."""
    cands = list(NAIVE) + ["ridge"]
    per_fold = validation.groupBy("series", "horizon", "fold").agg(
        *[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in cands])
    long = per_fold.unpivot(["series", "horizon", "fold"], cands, "candidate", "mae")
    return long.groupBy("series", "horizon", "candidate").agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("mae").alias("mean_mae"))


def select_champion(validation: DataFrame) -> DataFrame:
    """Per series and horizon, the candidate with the lowest validation MAE, a 50/50
    blend of the best model and the best naive forecast included, and its gain over
    persistence."""
    scores = backtest_scores(validation)
    naive = scores.filter(F.col("candidate").isin(list(NAIVE)))
    best_naive = naive.groupBy("series", "horizon").agg(
        F.min_by("candidate", F.struct("mean_mae", "candidate")).alias("_bn"))
    blended = (validation.join(best_naive, ["series", "horizon"])
               .withColumn("_naive", F.when(F.col("_bn") == "persistence", F.col("persistence"))
                           .when(F.col("_bn") == "week_ago", F.col("week_ago")).otherwise(F.col("mean_7")))
               .withColumn("blend", (F.col("ridge") + F.col("_naive")) / 2.0)
               .groupBy("series", "horizon", "fold").agg(F.avg(F.abs(F.col("blend") - F.col("actual"))).alias("_m"))
               .groupBy("series", "horizon").agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                                 F.avg("_m").alias("mean_mae"))
               .withColumn("candidate", F.lit("blend")))
    allc = scores.unionByName(blended)
    best = allc.groupBy("series", "horizon").agg(
        F.min_by(F.struct("candidate", "mean_mae"), F.struct("mean_mae", "candidate")).alias("_b"))
    persist = scores.filter(F.col("candidate") == "persistence").select(
        "series", "horizon", F.col("mean_mae").alias("persistence_mae"))
    return (best.join(persist, ["series", "horizon"], "left").join(best_naive, ["series", "horizon"], "left")
            .select("series", "horizon", F.col("_b.candidate").alias("champion"),
                    F.col("_b.mean_mae").alias("val_mae"), "persistence_mae",
                    F.col("_bn").alias("best_naive"),
                    F.when(F.col("persistence_mae") > 0,
                           (F.col("persistence_mae") - F.col("_b.mean_mae")) / F.col("persistence_mae") * 100.0)
                    .alias("gain_pct")))


def project_demand(clean: DataFrame, keys: list[str] | None, champions: DataFrame,
                   start=None, alpha: float = 1.0) -> DataFrame:
    """Refit on all history and forecast from each series' last day for D+1 and D+7."""
    feats = series_features(clean, keys, start)
    long = long_by_horizon(feats)
    last = feats.groupBy("series").agg(F.max("day").alias("_last"))
    origin = (feats.join(last, "series").filter(F.col("day") == F.col("_last")).drop("_last"))
    origin_rows = None
    for horizon, h in HORIZONS.items():
        week_ago = F.col("lag_6") if h == 1 else F.col("tickets")
        o = origin.select("*", F.lit(horizon).alias("horizon"), F.lit(None).cast("double").alias("target"),
                          F.col("tickets").alias("persistence"), week_ago.alias("week_ago"))
        origin_rows = o if origin_rows is None else origin_rows.unionByName(o)
    staged = (long.withColumn("role", F.lit("fit"))
              .unionByName(origin_rows.withColumn("role", F.lit("predict")), allowMissingColumns=True)
              .withColumn("fold", F.lit(0)).fillna(0.0, subset=RIDGE_FEATURES))
    ridge = ridge_predictions(staged, alpha)
    pred = (origin_rows.join(ridge, ["series", "horizon", "day"], "left").join(champions, ["series", "horizon"], "left"))
    naive_pick = (F.when(F.col("best_naive") == "persistence", F.col("persistence"))
                  .when(F.col("best_naive") == "week_ago", F.col("week_ago")).otherwise(F.col("mean_7")))
    value = (F.when(F.col("champion") == "ridge", F.col("ridge"))
             .when(F.col("champion") == "persistence", F.col("persistence"))
             .when(F.col("champion") == "week_ago", F.col("week_ago"))
             .when(F.col("champion") == "mean_7", F.col("mean_7"))
             .when(F.col("champion") == "blend", (F.col("ridge") + naive_pick) / 2.0)
             .otherwise(F.col("ridge")))
    days = F.when(F.col("horizon") == "D+1", F.lit(1)).otherwise(F.lit(7))
    return pred.select("series", "horizon", F.col("day").alias("origin_day"),
                       F.date_add("day", days).alias("target_date"),
                       F.round(F.greatest(value, F.lit(0.0)), 2).alias("predicted"),
                       F.coalesce("champion", F.lit("ridge")).alias("champion"), "val_mae")


def with_shares(projection: DataFrame, human_share: DataFrame) -> DataFrame:
    """Add each series' share of the horizon total and the part that needs a person."""
    w = Window.partitionBy("horizon", "target_date")  # one row per series: bounded
    return (projection.join(human_share, "series", "left")
            .select("*", (F.col("predicted") / F.sum("predicted").over(w) * 100.0).alias("share_pct"),
                    (F.col("predicted") * F.coalesce(F.col("human_share"), F.lit(1.0))).alias("human_predicted")))


def holdout_predictions(clean: DataFrame, keys: list[str] | None, share: float = 0.8,
                        start=None, alpha: float = 1.0) -> DataFrame:
    """Ridge forecasts for the last 20% of days of each series, fitted on the first 80%."""
    long = long_by_horizon(series_features(clean, keys, start))
    split = temporal_split(long, "day", share, partition=["series", "horizon"])
    ridge = ridge_predictions(with_roles(split), alpha)
    return (split.filter(F.col("split") == "test").select("series", "horizon", "day", F.col("target").alias("actual"))
            .join(ridge.drop("fold"), ["series", "horizon", "day"]))


def bottom_up_comparison(clean: DataFrame, segments: DataFrame, share: float = 0.8,
                         start=None) -> DataFrame:
    """MAE of summed segment forecasts against one global forecast on the days both cover.

    ``segments`` maps ticket_id to a segment name. A segment without a row on a day adds 0 to it.
    """
    seg_clean = clean.join(segments.select("ticket_id", "segment"), "ticket_id")
    parts = holdout_predictions(seg_clean, ["segment"], share, start)
    summed = parts.groupBy("horizon", "day").agg(F.sum("ridge").alias("bottom_up"),
                                                 F.sum("actual").alias("actual"))
    glob = holdout_predictions(seg_clean, None, share, start).select(
        "horizon", "day", F.col("ridge").alias("global"), F.col("actual").alias("_ga"))
    both = summed.join(glob, ["horizon", "day"])
    return both.groupBy("horizon").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.avg(F.abs(F.col("bottom_up") - F.col("actual"))).alias("mae_bottom_up"),
        F.avg(F.abs(F.col("global") - F.col("_ga"))).alias("mae_global"))


def forecast_by_priority(clean: DataFrame, ridge_for=("P3",), min_rows: int = 40, min_test: int = 5,
                         share: float = 0.8, start=None) -> DataFrame:
    """Errors of a D+1 model per priority: ridge for those in ``ridge_for``, shallow boosted trees for the others.

    Series with fewer than ``min_rows`` days or ``min_test`` test days are skipped.
    """
    keyed = clean.withColumn("priority_short", priority_short("priority"))
    long = long_by_horizon(series_features(keyed, ["priority_short"], start)).filter(F.col("horizon") == "D+1")
    split = temporal_split(long, "day", share, partition=["series"])
    sizes = (split.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("n_test"))
             .filter((F.col("n") >= min_rows) & (F.col("n_test") >= min_test)))
    staged = with_roles(split.join(sizes.select("series"), "series", "left_semi"))
    by_ridge = F.col("series").isin(list(ridge_for))
    found = (group_predictions(staged.filter(by_ridge), ridge_forecast, "prediction").withColumn("model", F.lit("ridge"))
             .unionByName(group_predictions(staged.filter(~by_ridge), boosted_forecast, "prediction")
                          .withColumn("model", F.lit("boosting"))))
    tested = staged.filter("role = 'predict'").select("series", "day", "target", "persistence")
    errors = tested.join(found, ["series", "day"]).groupBy("series", "model").agg(
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("mae"),
        F.avg(F.abs(F.col("persistence") - F.col("target"))).alias("persistence_mae"))
    return errors.join(sizes, "series").select(F.col("series").alias("priority"), "model", "n", "n_test", "mae", "persistence_mae")


FEATURE_SETS = {
    "lags": ["lag_1", "lag_7"],
    "lags_means": ["lag_1", "lag_7", "mean_7", "mean_30"],
    "all": RIDGE_FEATURES,
}


def feature_selection(clean: DataFrame, share: float = 0.8, trees: int = 50,
                      start=None, seed: int = 42) -> DataFrame:
    """Test MAE of a D+1 boosted model per candidate feature set, and the ranked tree
    importances of the model on all features."""
    long = long_by_horizon(series_features(clean, None, start)).filter(F.col("horizon") == "D+1")
    split = gathered(temporal_split(long, "day", share), "day").cache()
    spark = clean.sparkSession
    rows = []
    importances = None
    for name, cols in FEATURE_SETS.items():
        feats = VectorAssembler(inputCols=cols, outputCol="features").transform(split)
        model = GBTRegressor(featuresCol="features", labelCol="target", maxIter=trees, maxDepth=3,
                             seed=seed).fit(feats.filter(F.col("split") == "train"))
        mae = (model.transform(feats.filter(F.col("split") == "test"))
               .agg(F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("m")).first()["m"])
        rows.append(("feature_set", name, float(mae), None))
        if name == "all":
            importances = sorted(zip(cols, model.featureImportances.toArray()), key=lambda t: (-t[1], t[0]))
    for rank, (feat, imp) in enumerate(importances or [], start=1):
        rows.append(("importance", feat, float(imp), rank))
    return spark.createDataFrame(rows, "kind string, name string, value double, rank int")
