"""Per-ticket calendar and category features used by dashboards and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import col_, priority_number, shift_of


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col_(ts))


def log_duration(seconds: str | Column) -> Column:
    """ln(1 + seconds); null for missing or negative durations."""
    s = col_(seconds)
    return F.when(s.isNotNull() & (s >= 0), F.log1p(s.cast("double")))


def app_monitoring(description: str | Column) -> Column:
    """True when the description mentions application monitoring, case ignored."""
    return F.coalesce(F.lower(col_(description)).contains("application monitoring"), F.lit(False))


def ticket_features(clean: DataFrame) -> DataFrame:
    """Hour, weekday, month, weekend, off-hours, shift, monitoring, priority number,
    log duration and the application-monitoring flag, one row per ticket."""
    hour = F.hour("opened_at")
    wd = weekday("opened_at")
    return clean.select(
        "ticket_id",
        hour.alias("hour"),
        wd.alias("weekday"),
        F.month("opened_at").alias("month"),
        (wd >= 5).alias("weekend"),
        ((hour < 8) | (hour >= 18)).alias("off_hours"),
        shift_of("opened_at").alias("shift"),
        (F.col("opened_by") == config.OPENED_BY_MONITORING).alias("monitoring"),
        priority_number("priority").alias("priority_no"),
        log_duration("duration_s").alias("log_duration"),
        app_monitoring("description").alias("app_monitoring"),
    )


def with_ticket_features(clean: DataFrame) -> DataFrame:
    """The clean table with the feature columns appended (no join: same rows)."""
    hour = F.hour("opened_at")
    wd = weekday("opened_at")
    return clean.select(
        "*",
        hour.alias("hour"),
        wd.alias("weekday"),
        F.month("opened_at").alias("month"),
        (wd >= 5).alias("weekend"),
        ((hour < 8) | (hour >= 18)).alias("off_hours"),
        shift_of("opened_at").alias("shift"),
        (F.col("opened_by") == config.OPENED_BY_MONITORING).alias("monitoring"),
        priority_number("priority").alias("priority_no"),
        log_duration("duration_s").alias("log_duration"),
        app_monitoring("description").alias("app_monitoring"),
    )
