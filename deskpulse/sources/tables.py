"""Reading the ticket tables and the published model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TICKET_FIELDS = (
    ("ticket_id", T.StringType()),
    ("priority", T.StringType()),
    ("product", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("team", T.StringType()),
    ("config_item", T.StringType()),
    ("opened_at", T.TimestampNTZType()),
    ("resolved_at", T.TimestampNTZType()),
    ("closed_at", T.TimestampNTZType()),
    ("duration_s", T.LongType()),
    ("close_code", T.StringType()),
    ("description", T.StringType()),
    ("solution", T.StringType()),
    ("opened_by", T.StringType()),
    ("parent_id", T.StringType()),
    ("status", T.StringType()),
    ("sla_eligible", T.StringType()),
    ("sla_state", T.StringType()),
)
RAW_TICKET_COLUMNS = tuple(name for name, _ in RAW_TICKET_FIELDS)

RAW_TICKET_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_TICKET_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

BREACH_SCORES_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("actual", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("risk_pct", T.DoubleType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

DURATION_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("actual_s", T.DoubleType()),
    T.StructField("predicted_s", T.DoubleType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

TICKET_CLUSTERS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("cluster", T.LongType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

VOLUME_FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("predicted", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

SHIFT_FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("shift", T.StringType()),
    T.StructField("predicted", T.LongType()),
    T.StructField("actual", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "incidents": RAW_TICKET_SCHEMA,
    "breach_scores": BREACH_SCORES_SCHEMA,
    "duration_predictions": DURATION_PREDICTIONS_SCHEMA,
    "ticket_clusters": TICKET_CLUSTERS_SCHEMA,
    "volume_forecasts": VOLUME_FORECASTS_SCHEMA,
    "shift_forecasts": SHIFT_FORECASTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables, with its declared schema when known.

    A declared schema skips footer-based inference and fixes the column order, so
    every downstream plan sees the same types whatever files a folder holds.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")
