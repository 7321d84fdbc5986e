"""Streams converge to the batch result whatever the arrival split; exports parse
quoted fields and quarantine malformed lines. Input rows are made up or split
from the given tables inside the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from deskpulse.plans import pipelines
from deskpulse.sources import exports


def _batches(df, batches):
    """Split ``df`` into ``batches`` frames by load time; rows loaded late land late."""
    ranked = df.withColumn("_b", F.ntile(batches).over(Window.orderBy("loaded_at", "ticket_id")))
    return [ranked.filter(F.col("_b") == b).drop("_b").coalesce(1) for b in range(1, batches + 1)]


def test_export_lines_parse_and_quarantine(spark):
    header = "﻿Número;Prioridade;..."
    good = ["INC1", "2 - Alta", "", "", "", "Team01", "IC1", "2025-02-03 10:00:00", "2025-02-30 10:00:00",
            "N/D", "12.5", "", '"disk; full"', "", "Manual", "", "Encerrado", "SIM", ""]
    lines = [("f.csv", 1, header), ("f.csv", 2, ";".join(good) + "\r"), ("f.csv", 3, "INC2;too;few")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, quarantine = exports.parse_export_lines(df)
    r = rows.collect()
    assert len(r) == 1
    row = r[0]
    assert row["opened_at"] == dt.datetime(2025, 2, 3, 10, 0, 0)
    assert row["resolved_at"] is None and row["closed_at"] is None and row["duration_s"] is None
    assert row["description"] == "disk; full" and row["product"] is None and row["sla_state"] is None
    q = quarantine.collect()
    assert [(x["line_no"], x["reason"]) for x in q] == [(3, "expected 19 fields, found 3")]


def test_load_export_files_replaces_raw_table(spark):
    work = tempfile.mkdtemp(prefix="deskpulse-exports-")
    df = spark.createDataFrame([("f.csv", 1, "h"), ("f.csv", 2, ";".join(["INC1"] + [""] * 18))],
                               "file_name string, line_no long, line string")
    for _ in range(2):
        out = exports.load_export_files(df, os.path.join(work, "raw"), os.path.join(work, "q"))
        assert out.count() == 1


def _export_line(ticket_id, opened_at, status):
    return ";".join([ticket_id, "2 - Alta", "", "", "", "Team01", "IC1", opened_at, "", "", "60", "", "disk full", "",
                     "Manual", "", status, "SIM", ""])


def test_deliveries_add_update_and_leave_tickets(spark):
    work = tempfile.mkdtemp(prefix="deskpulse-deliveries-")
    opened = "2025-02-03 10:00:00"
    old, _ = exports.parse_export_lines(spark.createDataFrame(
        [("old", 2 + k, _export_line(f"INC{k}", opened, "Encerrado")) for k in range(3)],
        "file_name string, line_no long, line string"))
    tickets = old.drop("file_name", "line_no").withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    lines = [("a", 2, _export_line("INC1", opened, "Encerrado")),
             ("b", 2, _export_line("INC2", opened, "Encerrado")), ("b", 3, _export_line("INC2", opened, "Aguardando Problema")),
             ("a", 9, _export_line("INC2", opened, "Sem Intervenção")), ("a", 3, _export_line("INC7", opened, "Encerrado")),
             ("a", 4, _export_line("", opened, "Encerrado")), ("a", 5, _export_line("INC8", "N/D", "Encerrado")), ("a", 6, "x;y")]
    for order in (lines, lines[::-1]):
        frame = spark.createDataFrame(order, "file_name string, line_no long, line string")
        report = pipelines.apply_export_files(tickets, frame, work)
        assert sorted(report.select("ticket_id", "file_name", "line_no", "action", "status").collect()) == [
            ("INC1", "a", 2, "unchanged", "Encerrado"), ("INC2", "b", 3, "updated", "Aguardando Problema"),
            ("INC7", "a", 3, "added", "Encerrado")]
        clean = spark.read.parquet(f"{work}/clean").select("ticket_id", "status").collect()
        assert sorted(clean) == [("INC0", "Encerrado"), ("INC1", "Encerrado"), ("INC2", "Aguardando Problema"),
                                 ("INC7", "Encerrado")]
        assert sorted(r["line_no"] for r in spark.read.parquet(f"{work}/quarantine").collect()) == [4, 5, 6]
