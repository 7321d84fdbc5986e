"""Multi-step runs: the nightly database-path refresh and publishing for consumers.

Every step replaces its target in full, so a rerun after success or after a stop
at any step gives the same tables. Later steps read what earlier steps wrote,
which also cuts the lineage between steps.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.models.common import side_by_side
from deskpulse.operators import cleaning, deliveries, marts, quality
from deskpulse.session import shared_path
from deskpulse.sources import exports

log_ = logging.getLogger(__name__)

STEP_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def output_root(spark: SparkSession, tables: str) -> str:
    """Shared output folder for the jobs run over one folder of tables."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", tables.strip("/")).strip("_") or "tables"
    return shared_path(spark, "deskpulse", slug)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the row count read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def run_steps(spark: SparkSession, steps: list[tuple[str, Callable[[], int]]], together: Collection[str] = ()) -> DataFrame:
    """Run steps in order; one that raises is logged as 'failed', and all that have not begun by then are 'skipped'.

    Neighbouring steps that are named in ``together`` run at the same time. Each step returns the rows
    it wrote. The step log is a small driver-side list (one entry per step), returned as a DataFrame.
    """
    log, failed = [], []

    def run(step: tuple[int, tuple[str, Callable[[], int]]]) -> tuple:
        i, (name, fn) = step
        if failed:
            return i, name, "skipped", None
        try:
            return i, name, "ok", int(fn())
        except Exception:
            log_.exception("step %s failed; later steps are skipped", name)
            failed.append(name)
            return i, name, "failed", None

    for _, group in groupby(enumerate(steps, start=1), lambda step: 0 if step[1][0] in together else step[0]):
        log += side_by_side(run, group)
    return spark.createDataFrame(log, STEP_SCHEMA)


def nightly_refresh(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Raw layer, clean table, quality gate, then the three marts; stop at the first failure.

    The gate's report stays in ``gate_report``, so a stopped run tells which rules failed.
    """
    paths = {name: f"{out}/{name}" for name in
             ("raw", "clean", "gate_report", "mart_team_day", "mart_priority_day", "mart_daily")}

    def load_raw() -> int:
        return replace_table(raw, paths["raw"])

    def clean() -> int:
        table = cleaning.clean_tickets(spark.read.parquet(paths["raw"]))
        return cleaning.write_clean_tickets(table, paths["clean"])

    def validate() -> int:
        replace_table(quality.validate_clean_tickets(spark.read.parquet(paths["clean"])), paths["gate_report"])
        quality.enforce_quality_gate(spark.read.parquet(paths["gate_report"]))
        return 0

    def mart(builder, name):
        return lambda: replace_table(builder(spark.read.parquet(paths["clean"])), paths[name])

    return run_steps(spark, [
        ("load_raw", load_raw),
        ("clean", clean),
        ("validate", validate),
        ("mart_team_day", mart(marts.kpi_by_team_day, "mart_team_day")),
        ("mart_priority_day", mart(marts.kpi_by_priority_day, "mart_priority_day")),
        ("mart_daily", mart(marts.daily_volume_mart, "mart_daily")),
    ])


def apply_export_files(tickets: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Apply delivered export lines to the loaded tickets and report what happened to each.

    Writes below ``out``: the ``quarantine`` of unusable lines, the ``delivered`` rows (the
    newest per ticket), the ``clean`` table of all tickets and the ``report``, which is
    returned: one row per delivered ticket with its action and its values in the clean table.
    """
    spark = tickets.sparkSession
    rows, quarantine = exports.parse_export_lines(lines, required=("ticket_id", "opened_at"))
    replace_table(quarantine, f"{out}/quarantine")
    replace_table(deliveries.newest_export_rows(rows), f"{out}/delivered")
    newest = spark.read.parquet(f"{out}/delivered")
    cleaning.write_clean_tickets(cleaning.clean_tickets(deliveries.with_deliveries(tickets, newest)), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean").select("ticket_id", "opened_at", "status", "sla_state")
    replace_table(deliveries.delivery_actions(newest, tickets).join(clean, "ticket_id"), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def publish_outputs(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Replace each consumer copy in full; one row per table with the rows written.

    Rows are copied unchanged: nulls stay null and every column keeps its own
    name (the numeric breach flag and the text breach state are distinct columns).
    """
    rows = []
    for name, df in tables.items():
        rows.append((name, replace_table(df, f"{out}/{name}")))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def export_csv(df: DataFrame, path: str, order: list, sep: str = ";") -> DataFrame:
    """Write a globally sorted delimited extract with a header and read it back.

    ``orderBy`` range-partitions the rows, so the part files, in name order, hold
    the global order; each task writes its own part.
    """
    (df.orderBy(*order).write.mode("overwrite").option("header", True).option("sep", sep)
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return df.sparkSession.read.schema(df.schema).option("header", True).option("sep", sep).csv(path)

