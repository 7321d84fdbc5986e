"""Forecasts of many series: models per series, folds without a view of the future, and principal components."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deskpulse.models import forecasting, regimes
from deskpulse.models.boosting import boosted_forecast
from deskpulse.models.common import gathered
from deskpulse.operators import cleaning
from deskpulse.sources.tables import read_incidents

FIRST = date(2024, 1, 1)


def _tickets(spark, counts):
    """Tickets of each priority, as many a day as its list says."""
    rows = [(FIRST + timedelta(days=k), priority, n) for priority, days in counts.items() for k, n in enumerate(days)]
    return (spark.createDataFrame(rows, "day date, priority string, n int")
            .select(F.col("day").cast("timestamp").alias("opened_at"), "priority", F.lit("x").alias("description"),
                    F.explode(F.sequence(F.lit(1), "n")).alias("k")))


def test_boosted_trees_learn_an_interaction_and_constants():
    x = np.random.default_rng(1).random((400, 3))
    y = np.where((x[:, 0] > 0.5) & (x[:, 1] > 0.3), 8.0, 2.0)
    assert np.abs(boosted_forecast(x[:300], y[:300], x[300:]) - y[300:]).mean() < 0.3
    assert boosted_forecast(x[:3], np.full(3, 7.0), x[:2]).tolist() == [7.0, 7.0]


def test_each_priority_has_its_own_model_and_short_series_are_skipped(spark):
    week, other = [9, 9, 9, 9, 9, 1, 1], [1, 1, 12, 1, 1, 12, 1]
    tickets = _tickets(spark, {"1 - Crítica": week * 30, "2 - Alta": other * 30, "3 - Média": [2, 10] * 105, "4 - Baixa": week * 8})
    found = {r["priority"]: r for r in forecasting.forecast_by_priority(tickets).collect()}
    assert {p: r["model"] for p, r in found.items()} == {"P1": "boosting", "P2": "boosting", "P3": "ridge"}
    assert all(found[p]["mae"] < 0.1 < found[p]["persistence_mae"] for p in ("P1", "P2"))
    assert found["P3"]["mae"] < 0.5 and found["P3"]["persistence_mae"] == 8


def test_folds_do_not_see_targets_from_their_own_days(spark):
    # The one fold starts on day 110; from day 111 on the counts jump.
    tickets = _tickets(spark, {"1 - Crítica": [3] * 111 + [50] * 39})
    found = forecasting.rolling_origin_backtest(tickets, None, folds=1, fold_days=10).filter("horizon = 'D+7'").orderBy("day").toPandas()
    assert found.day[0] == FIRST + timedelta(days=110) and len(found) == 10
    assert found.ridge.to_numpy() == pytest.approx(3.0) and set(found.actual) == {50.0}


def test_the_best_candidate_wins(spark):
    tickets = _tickets(spark, {"1 - Crítica": [5, 9, 2, 14, 7, 1, 3] * 40})
    scores = forecasting.rolling_origin_backtest(tickets, None, folds=2)
    best = {r["horizon"]: r for r in forecasting.select_champion(scores).collect()}
    assert {r["champion"] for r in best.values()} <= {"persistence", "week_ago"} and all(r["val_mae"] == 0 for r in best.values())


def test_components_equal_those_of_the_dense_matrix(spark, odd_dir):
    clean = cleaning.clean_tickets(read_incidents(spark, odd_dir))
    frame = regimes.regime_frame(clean)
    features = regimes.feature_pipeline().fit(frame).transform(frame).select(vector_to_array("features").alias("x"))
    x = np.array([r["x"] for r in features.collect()])
    spread = x.std(axis=0, ddof=1)
    values = np.linalg.eigvalsh(np.cov((x / np.where(spread > 0, spread, 1)).T))[::-1]
    found = [r["explained"] for r in regimes.pca_variance(clean).orderBy("component").collect()]
    assert found == pytest.approx(values / values.sum(), abs=1e-6)


def test_gathering_a_series_leaves_earlier_steps_spread(spark):
    rows = spark.range(0, 80, 1, 8).withColumn("task", F.spark_partition_id())
    found = gathered(rows, "id")
    assert found.rdd.getNumPartitions() == 1
    assert [(r["id"], r["task"]) for r in found.collect()] == [(k, k // 10) for k in range(80)]
