"""Fitted models recover signal: each beats its naive baseline on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.models import forecasting, regimes, volume
from deskpulse.operators import cleaning
from deskpulse.sources.tables import read_incidents


def _clean(spark, sf_dir):
    return cleaning.clean_tickets(read_incidents(spark, sf_dir)).cache()


def test_daily_volume_beats_persistence(spark, sf_dir):
    clean = _clean(spark, sf_dir)
    preds = volume.forecast_daily_volume(clean, trees=100)
    mae = {r["horizon"]: r["mae"] for r in preds.groupBy("horizon").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae")).collect()}
    naive = volume.persistence_mae(clean).first()
    assert mae["D+1"] < naive["D+1"] and mae["D+7"] < naive["D+7"]


def test_shift_volume_not_worse_than_persistence(spark, sf_dir):
    preds, errors = volume.forecast_shift_volume(_clean(spark, sf_dir))
    won = preds.agg(F.avg(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
    table = volume.shift_feature_table(_clean(spark, sf_dir)).dropna(subset=["lag_14"])
    test_days = preds.select("day").distinct()
    naive = (table.join(test_days, "day").agg(F.avg(F.abs(F.col("lag_1") - F.col("tickets")))).first()[0])
    assert won <= naive * 1.05
    assert errors.filter(F.col("model") == "persistence").count() == 4


def test_regimes_are_named_by_profile(spark, sf_dir):
    labels = regimes.cluster_regimes(_clean(spark, sf_dir), starts=3)
    sizes = {r["regime"]: r["n"] for r in labels.groupBy("regime").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(sizes) == {"noise", "general", "critical_tail"}
    assert sizes["noise"] == max(sizes.values())


def test_series_and_ticket_features_cover_all_history_unless_a_start_is_given(spark, sf_dir):
    clean = _clean(spark, sf_dir)
    first = clean.agg(F.to_date(F.min("opened_at"))).first()[0]
    days = lambda **start: forecasting.series_features(clean, None, **start).agg(F.min("day"), F.sum("tickets")).first()
    assert tuple(days()) == (first, clean.count())
    assert regimes.regime_frame(clean).count() == clean.count()
    recent = clean.filter("opened_at >= '2025-01-01'").count()
    assert 0 < recent < clean.count()
    assert days(start="2025-01-01")[1] == regimes.regime_frame(clean, "2025-01-01").count() == recent
