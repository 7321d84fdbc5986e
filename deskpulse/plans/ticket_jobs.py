"""Batch jobs over a folder of ticket tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. Jobs use the operators' default parameters,
which are the dashboard defaults (as-of date, windows, top-k sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.features import ticket_features as _ticket_features
from deskpulse.functions.features import with_ticket_features
from deskpulse.operators import (backlog, cleaning, evaluation, fixes, handover, lights, marts, measures, predictions,
                                 quality, recurrence, scorecards, series, themes, trends)
from deskpulse.plans.pipelines import output_root
from deskpulse.sources.tables import read_incidents, read_table


def clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """The clean ticket table derived from the raw incidents in ``tables``, as a lazy plan.

    Every use reads the tables as they are then. A caller that uses it several times may
    persist it and release it again.
    """
    return cleaning.clean_tickets(read_incidents(spark, tables))


def _output(spark: SparkSession, tables: str, name: str) -> str:
    return f"{output_root(spark, tables)}/{name}"


def clean_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the clean table (full overwrite, partitioned by opening year and month) and
    return it as written."""
    path = _output(spark, tables, "clean_tickets")
    cleaning.write_clean_tickets(clean_table(spark, tables), path)
    return spark.read.parquet(path).select(*cleaning.CLEAN_COLUMNS)


def validate_clean_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_clean_tickets(clean_table(spark, tables))


def _mart(spark: SparkSession, tables: str, name: str, mart: DataFrame) -> DataFrame:
    path = _output(spark, tables, f"marts/{name}")
    marts.write_mart(mart, path)
    return spark.read.parquet(path)


def kpi_by_team_day(spark: SparkSession, tables: str) -> DataFrame:
    return _mart(spark, tables, "team_day", marts.kpi_by_team_day(clean_table(spark, tables)))


def kpi_by_priority_day(spark: SparkSession, tables: str) -> DataFrame:
    return _mart(spark, tables, "priority_day", marts.kpi_by_priority_day(clean_table(spark, tables)))


def daily_volume_mart(spark: SparkSession, tables: str) -> DataFrame:
    return _mart(spark, tables, "daily", marts.daily_volume_mart(clean_table(spark, tables)))


def profile_columns(spark: SparkSession, tables: str) -> DataFrame:
    return quality.profile_columns(read_incidents(spark, tables))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    return quality.numeric_summary(clean_table(spark, tables))


def duration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duration_histogram(clean_table(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return quality.correlation_matrix(with_ticket_features(clean_table(spark, tables)))


def ticket_features(spark: SparkSession, tables: str) -> DataFrame:
    return _ticket_features(clean_table(spark, tables))


def normalize_labels(spark: SparkSession, tables: str) -> DataFrame:
    return measures.normalize_labels(read_incidents(spark, tables))


def slice_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return measures.slice_tickets(clean_table(spark, tables)).select(
        "ticket_id", "opened_at", "team", "priority", "product")


def mttr_stats(spark: SparkSession, tables: str) -> DataFrame:
    return measures.mttr_stats(clean_table(spark, tables))


def deadline_bands(spark: SparkSession, tables: str) -> DataFrame:
    return measures.deadline_bands(clean_table(spark, tables))


def effort_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return measures.effort_by_category(clean_table(spark, tables))


def duration_hours(spark: SparkSession, tables: str) -> DataFrame:
    return measures.duration_hours(clean_table(spark, tables))


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    return measures.top_values(clean_table(spark, tables))


def pareto(spark: SparkSession, tables: str) -> DataFrame:
    return measures.pareto(clean_table(spark, tables))


def crosstab_counts(spark: SparkSession, tables: str) -> DataFrame:
    return measures.crosstab_counts(with_ticket_features(clean_table(spark, tables)))


def seasonality(spark: SparkSession, tables: str) -> DataFrame:
    return measures.seasonality(clean_table(spark, tables))


def automation_mix(spark: SparkSession, tables: str) -> DataFrame:
    return measures.automation_mix(clean_table(spark, tables))


def sla_compliance(spark: SparkSession, tables: str) -> DataFrame:
    return measures.sla_compliance(clean_table(spark, tables))


def error_budget_burn(spark: SparkSession, tables: str) -> DataFrame:
    return measures.error_budget_burn(clean_table(spark, tables))


def cumulative_flow(spark: SparkSession, tables: str) -> DataFrame:
    return measures.cumulative_flow(clean_table(spark, tables))


def hourly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return measures.hourly_anomalies(clean_table(spark, tables))


def cap_categories(spark: SparkSession, tables: str) -> DataFrame:
    return measures.cap_categories(clean_table(spark, tables)).select(
        "ticket_id", "config_item", "category", "subcategory", "priority")


# ---------------------------------------------------------------- published outputs

def _latest_scores(spark, tables):
    return predictions.latest_breach_scores(read_table(spark, tables, "breach_scores"))


def _latest_forecasts(spark, tables):
    return predictions.latest_predictions(read_table(spark, tables, "volume_forecasts"))


def _latest_durations(spark, tables):
    return predictions.latest_duration_predictions(read_table(spark, tables, "duration_predictions"))


def _labelled(spark, tables):
    clean = clean_table(spark, tables)
    labels = predictions.attach_labels(clean, read_table(spark, tables, "ticket_clusters"))
    return themes.labelled_tickets(clean, labels)


def latest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return _latest_forecasts(spark, tables)


def latest_breach_scores(spark: SparkSession, tables: str) -> DataFrame:
    return _latest_scores(spark, tables)


def normalize_percent(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.normalize_percent(read_table(spark, tables, "breach_scores"))


def risk_bands(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.risk_bands(_latest_scores(spark, tables))


def enrich_risk(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.enrich_risk(_latest_scores(spark, tables), clean_table(spark, tables))


def risk_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.risk_ranking(enrich_risk(spark, tables))


def risk_exposure(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.risk_exposure(enrich_risk(spark, tables))


def risk_queue(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.risk_queue(enrich_risk(spark, tables))


def forecast_as_of(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.forecast_as_of(_latest_forecasts(spark, tables))


def forecast_table(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.forecast_table(_latest_forecasts(spark, tables))


def forecast_bands(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.forecast_bands(_latest_forecasts(spark, tables))


def attach_labels(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.attach_labels(clean_table(spark, tables),
                                     read_table(spark, tables, "ticket_clusters"))


# ---------------------------------------------------------------- evaluation

def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.regression_metrics(forecast_table(spark, tables).filter("origin = 'backtest'"))


def threshold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.threshold_metrics(_latest_scores(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.roc_auc(_latest_scores(spark, tables))


def calibration(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.calibration(_latest_scores(spark, tables))


def gain_curve(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.gain_curve(_latest_scores(spark, tables))


def duration_tolerance(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.duration_tolerance(_latest_durations(spark, tables))


def duration_band_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.duration_band_accuracy(_latest_durations(spark, tables))


def model_trust(spark: SparkSession, tables: str) -> DataFrame:
    volume = regression_metrics(spark, tables).filter("grp = 'D+1'").select(F.col("mape").alias("value"))
    volume = volume.unionByName(spark.range(1).select(F.lit(None).cast("double").alias("value"))) \
        .agg(F.max("value").alias("value"))
    return evaluation.model_trust(volume, roc_auc(spark, tables),
                                  evaluation.within_one_band_overall(_latest_durations(spark, tables)))


# ---------------------------------------------------------------- recurrence

def recurrence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.recurrence_gaps(clean_table(spark, tables))


def failure_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.failure_episodes(clean_table(spark, tables))


def repeat_offenders(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.repeat_offenders(clean_table(spark, tables))


def relapse_by_team(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.relapse_by_team(clean_table(spark, tables))


def item_failure_calendar(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.item_failure_calendar(clean_table(spark, tables))


def weekly_repeat_rate(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.weekly_repeat_rate(clean_table(spark, tables))


def theme_repeat_rate(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_table(spark, tables)
    labels = predictions.attach_labels(clean, read_table(spark, tables, "ticket_clusters"))
    return recurrence.theme_repeat_rate(clean, labels)


def parent_storms(spark: SparkSession, tables: str) -> DataFrame:
    return recurrence.parent_storms(clean_table(spark, tables))


# ---------------------------------------------------------------- trends

def deviation_from_normal(spark: SparkSession, tables: str) -> DataFrame:
    return trends.deviation_from_normal(clean_table(spark, tables))


def weekly_growth(spark: SparkSession, tables: str) -> DataFrame:
    return trends.weekly_growth(clean_table(spark, tables))


def monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    return trends.monthly_trend(clean_table(spark, tables))


def period_mix_shift(spark: SparkSession, tables: str) -> DataFrame:
    return trends.period_mix_shift(clean_table(spark, tables))


def spike_attribution(spark: SparkSession, tables: str) -> DataFrame:
    return trends.spike_attribution(clean_table(spark, tables))


def segment_drilldown(spark: SparkSession, tables: str) -> DataFrame:
    return trends.segment_drilldown(clean_table(spark, tables))


# ---------------------------------------------------------------- themes and regimes

def theme_profile(spark: SparkSession, tables: str) -> DataFrame:
    return themes.theme_profile(_labelled(spark, tables))


def regime_profile(spark: SparkSession, tables: str) -> DataFrame:
    return themes.regime_profile(_labelled(spark, tables))


def addressable_volume(spark: SparkSession, tables: str) -> DataFrame:
    return themes.addressable_volume(_labelled(spark, tables))


def _themed(spark: SparkSession, tables: str) -> DataFrame:
    return themes.themed_tickets(clean_table(spark, tables), read_table(spark, tables, "ticket_clusters"))


def sla_by_theme(spark: SparkSession, tables: str) -> DataFrame:
    return themes.sla_by_theme(_themed(spark, tables))


def theme_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    return themes.theme_monthly_trend(_themed(spark, tables))


def status_lights(spark: SparkSession, tables: str) -> DataFrame:
    return lights.status_lights(clean_table(spark, tables), _themed(spark, tables))


def team_backlog(spark: SparkSession, tables: str) -> DataFrame:
    return backlog.team_backlog(clean_table(spark, tables))


def theme_priority_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return themes.theme_priority_matrix(_labelled(spark, tables), _latest_scores(spark, tables))


def root_cause_backlog(spark: SparkSession, tables: str) -> DataFrame:
    return themes.root_cause_backlog(_labelled(spark, tables))


# ---------------------------------------------------------------- scorecards and shifts

def operations_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    return scorecards.operations_scorecard(clean_table(spark, tables), _latest_forecasts(spark, tables),
                                           _latest_scores(spark, tables))


def executive_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    return scorecards.executive_scorecard(clean_table(spark, tables), _latest_scores(spark, tables),
                                          _latest_durations(spark, tables))


def health_index(spark: SparkSession, tables: str) -> DataFrame:
    return scorecards.health_index(clean_table(spark, tables), _latest_forecasts(spark, tables),
                                   _latest_scores(spark, tables))


def shift_handover(spark: SparkSession, tables: str) -> DataFrame:
    return handover.shift_handover(clean_table(spark, tables))


def handover_worklist(spark: SparkSession, tables: str) -> DataFrame:
    return handover.handover_worklist(shift_handover(spark, tables), _latest_scores(spark, tables),
                                      _latest_durations(spark, tables))


def shift_summary(spark: SparkSession, tables: str) -> DataFrame:
    return handover.shift_summary(clean_table(spark, tables), read_table(spark, tables, "shift_forecasts"),
                                  _latest_scores(spark, tables))


# ---------------------------------------------------------------- series

def dense_series(spark: SparkSession, tables: str) -> DataFrame:
    return series.dense_series(clean_table(spark, tables))


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    return series.lag_features(dense_series(spark, tables)).select(
        "series", "day", "tickets", "lag_1", "lag_7", "mean_7", "std_7", "mean_30", "target_1", "target_7")


def shift_features(spark: SparkSession, tables: str) -> DataFrame:
    dense = series.dense_series(clean_table(spark, tables), grain="day_shift")
    return series.shift_features(dense).select("day", "shift", "tickets", "lag_1", "lag_7", "lag_14",
                                               "mean_7", "mean_14")


def naive_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return series.naive_forecasts(series.lag_features(dense_series(spark, tables)))


def suggest_fixes(spark: SparkSession, tables: str) -> DataFrame:
    """How tickets similar to those still open were closed."""
    return fixes.suggest_fixes(clean_table(spark, tables))
