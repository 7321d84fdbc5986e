"""Ticket-volume forecasting: daily D+1 / D+7 boosted trees and per-shift model selection.

Series are built from the clean table by Spark (dense day or day x shift
counts); their size grows with the number of days, not tickets. Features are
window expressions, and models are MLlib estimators fitted on the training
days only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import shift_order
from deskpulse.models.common import gathered, side_by_side, temporal_split
from deskpulse.operators.evaluation import regression_metrics
from deskpulse.operators.measures import _date, _ts
from deskpulse.operators.series import dense_series

DAILY_FEATURES = ["lag_1", "lag_7", "mean_7", "alert_share", "month"]
HORIZON_PARAMS = {"D+1": (1, 4, 0.03), "D+7": (7, 2, 0.05)}  # days ahead, depth, learning rate


def daily_feature_table(clean: DataFrame, start=config.SERIES_START) -> DataFrame:
    """Gap-filled daily series from ``start`` with lag features and both targets."""
    base = clean.filter(F.col("opened_at") >= _ts(_date(start)))
    series = dense_series(base)
    w = Window.partitionBy("series").orderBy("day")
    return series.select(
        "series", "day", "tickets", "alert_share",
        F.month("day").cast("double").alias("month"),
        F.lag("tickets", 1).over(w).alias("lag_1"),
        F.lag("tickets", 7).over(w).alias("lag_7"),
        F.when(F.count("tickets").over(w.rowsBetween(-6, 0)) >= 7,
               F.avg("tickets").over(w.rowsBetween(-6, 0))).alias("mean_7"),
        F.lead("tickets", 1).over(w).alias("target_1"),
        F.lead("tickets", 7).over(w).alias("target_7"))


def forecast_daily_volume(clean: DataFrame, start=config.SERIES_START, share: float = 0.8,
                          trees: int = 100, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Fit D+1 and D+7 boosted trees on the first 80% of complete days and predict the rest.

    One row per test day and horizon: feature date, target date, rounded
    prediction and the actual target count.
    """
    table = daily_feature_table(clean, start).dropna(
        subset=DAILY_FEATURES + ["target_1", "target_7"])
    split = temporal_split(table, "day", share)
    # One row per day: a small table, so a single partition avoids per-task overhead
    # in each boosting iteration.
    assembled = VectorAssembler(inputCols=DAILY_FEATURES, outputCol="features").transform(gathered(split, "day")).cache()
    train = assembled.filter(F.col("split") == "train")
    test = assembled.filter(F.col("split") == "test")

    def forecast(horizon: str) -> DataFrame:
        ahead, depth, rate = HORIZON_PARAMS[horizon]
        label = f"target_{ahead}"
        model = GBTRegressor(featuresCol="features", labelCol=label, maxIter=trees, maxDepth=depth,
                             stepSize=rate, seed=seed).fit(train)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/volume_{horizon.replace('+', '')}")
        return model.transform(test).select(
            F.lit(horizon).alias("horizon"), F.col("day").alias("feature_date"),
            F.date_add("day", ahead).alias("target_date"),
            F.round("prediction").cast("int").alias("predicted"),
            F.col(label).cast("double").alias("actual"))

    return reduce(DataFrame.unionByName, side_by_side(forecast, HORIZON_PARAMS))


def persistence_mae(clean: DataFrame, start=config.SERIES_START, share: float = 0.8) -> DataFrame:
    """Test MAE of repeating the feature day's count, per horizon (the naive baseline)."""
    table = daily_feature_table(clean, start).dropna(subset=DAILY_FEATURES + ["target_1", "target_7"])
    test = temporal_split(table, "day", share).filter(F.col("split") == "test")
    return test.select(
        F.avg(F.abs(F.col("tickets") - F.col("target_1"))).alias("D+1"),
        F.avg(F.abs(F.col("tickets") - F.col("target_7"))).alias("D+7"))


SHIFT_FEATURES = ["lag_1", "lag_7", "lag_14", "mean_7", "mean_14", "weekday", "shift_no"]


def shift_feature_table(clean: DataFrame, start=config.SERIES_START) -> DataFrame:
    """Day x shift counts from ``start``, zero-filled, with within-shift lags and trailing
    means that exclude the current day."""
    base = clean.filter(F.col("opened_at") >= _ts(_date(start)))
    series = dense_series(base, grain="day_shift")
    w = Window.partitionBy("series", "shift").orderBy("day")
    return series.select(
        "day", "shift", "tickets",
        *[F.lag("tickets", k).over(w).cast("double").alias(f"lag_{k}") for k in (1, 7, 14)],
        F.avg("tickets").over(w.rowsBetween(-7, -1)).alias("mean_7"),
        F.avg("tickets").over(w.rowsBetween(-14, -1)).alias("mean_14"),
        F.weekday("day").cast("double").alias("weekday"),
        shift_order("shift").cast("double").alias("shift_no"))


def _day_split(df: DataFrame, share: float, col: str = "split") -> DataFrame:
    """Split by day: the first floor(share x days) days (all shifts) get 'train'."""
    days = df.select("day").distinct()
    # One row per day: a bounded table, numbered in one task.
    ranked = days.select("day", F.row_number().over(Window.orderBy("day")).alias("_d"),
                         F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_nd"))
    cut = ranked.select("day", F.when(F.col("_d") <= F.floor(F.col("_nd") * share), F.lit("train"))
                        .otherwise(F.lit("test")).alias(col))
    return df.join(F.broadcast(cut), "day")


def _candidates(seed: int):
    return {
        "random_forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=100,
                                               maxDepth=8, seed=seed),
        "boosted_absolute": GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                                         maxIter=100, maxDepth=4, stepSize=0.05, seed=seed),
    }


def _score(pred: DataFrame) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    return pred.agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))


def forecast_shift_volume(clean: DataFrame, start=config.SERIES_START, share: float = 0.8,
                          validation_share: float = 0.2, seed: int = 42,
                          model_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Choose among tree ensembles and lag-1 persistence on validation days, refit the
    winner on all training days and forecast the test days per shift.

    Returns the predictions and per-shift test errors of the winner and of persistence.
    """
    table = (shift_feature_table(clean, start).dropna(subset=["lag_14"])
             .withColumn("label", F.col("tickets").cast("double")))
    table = VectorAssembler(inputCols=SHIFT_FEATURES, outputCol="features",
                            handleInvalid="keep").transform(gathered(_day_split(table, share), "day", "shift")).cache()
    train = table.filter(F.col("split") == "train").drop("split")
    fit_part = gathered(_day_split(train, 1 - validation_share, "part"), "day", "shift")
    fit_rows = fit_part.filter(F.col("part") == "train")
    val_rows = fit_part.filter(F.col("part") == "test")

    def validated(name: str) -> tuple:
        s = _score(_candidates(seed)[name].fit(fit_rows).transform(val_rows)).first()
        return s["mae"], s["rmse"], name

    scores = side_by_side(validated, _candidates(seed))
    p = _score(val_rows.withColumn("prediction", F.col("lag_1"))).first()
    scores.append((p["mae"], p["rmse"], "persistence"))
    best = min(scores, key=lambda t: (t[0], t[1]))[2]  # a handful of candidate scores

    test = table.filter(F.col("split") == "test")
    if best == "persistence":
        pred = test.withColumn("prediction", F.col("lag_1"))
    else:
        model = _candidates(seed)[best].fit(train)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/shift_volume")
        pred = model.transform(test)
    out = pred.select("day", "shift",
                      F.round(F.greatest(F.col("prediction"), F.lit(0.0))).cast("int").alias("predicted"),
                      F.col("tickets").cast("int").alias("actual"), F.lit(best).alias("model"))
    errors = (regression_metrics(out, by="shift").withColumn("model", F.lit(best))
              .unionByName(regression_metrics(
                  test.select("shift", F.col("lag_1").alias("predicted"), F.col("tickets").alias("actual")),
                  by="shift").withColumn("model", F.lit("persistence"))))
    return out, errors


