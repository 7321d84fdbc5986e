"""Physical plans: column pruning at the scan, keyed windows for per-item sequences,
bounded broadcasts."""

from __future__ import annotations

import datetime as dt
import os

from deskpulse.operators import cleaning, marts, recurrence
from deskpulse.sources.tables import read_incidents


# A fixed run time keeps these plans distinct from any clean table cached by other tests.
RUN = dt.datetime(2030, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_reads_only_needed_columns(spark, sf_dir):
    clean = cleaning.clean_tickets(read_incidents(spark, sf_dir), run_ts=RUN)
    plan = _plan(marts.kpi_by_priority_day(clean))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "close_code" not in scan


def test_item_sequences_are_windowed_per_item_and_day(spark, sf_dir):
    clean = cleaning.clean_tickets(read_incidents(spark, sf_dir), run_ts=RUN)
    plan = _plan(recurrence.recurrence_gaps(clean))
    assert "_bucket" in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("config_item" in w and "_bucket" in w for w in windows)


def test_date_filter_reaches_scan_on_written_clean_table(spark, sf_dir, scratch_dir):
    path = os.path.join(scratch_dir, "clean_for_plan")
    cleaning.write_clean_tickets(cleaning.clean_tickets(read_incidents(spark, sf_dir), run_ts=RUN), path)
    df = spark.read.parquet(path).filter("open_year = 2025 AND open_month = 12 AND opened_at >= '2025-12-01'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(open_year" in plan and "PushedFilters: [IsNotNull(opened_at)" in plan
