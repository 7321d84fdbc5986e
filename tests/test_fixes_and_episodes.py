"""Fixes of similar tickets and alert episodes, on made-up tickets."""

from __future__ import annotations

import datetime as dt
import tempfile

from deskpulse.operators.fixes import suggest_fixes
from deskpulse.sources.tables import RAW_TICKET_SCHEMA
from deskpulse.streaming.episodes import stream_alert_episodes

DAY = dt.datetime(2025, 3, 10)


def test_open_tickets_get_fixes_of_similar_ones(spark):
    before, after = DAY - dt.timedelta(days=2), DAY + dt.timedelta(days=1)
    rows = [("A", None, "x", "Conexão perdida, servidor 12"), ("B", after, "x", "disk"), ("C", None, "x", "12 ab"), ("D", None, "x", None),
            ("S1", before, "restart", "conexão servidor"), ("S2", before, "restart", "CONEXÃO perdida"),
            ("S3", before - dt.timedelta(1), "cable", "conexão perdida servidor rede nova sala"), ("S4", before, "cable", "conexão rede nova sala"),
            ("S5", before, "NAO_DOCUMENTADO", "conexão perdida servidor"), ("S6", before, "restart", "conexao perdida firewall"),
            ("S7", after, "swap", "disk"), ("S8", before, "swap", "12 ab"), ("S9", before, None, "disk")]
    clean = spark.createDataFrame([(t, DAY - dt.timedelta(days=9), r, c, d) for t, r, c, d in rows],
                                  "ticket_id string, opened_at timestamp_ntz, resolved_at timestamp_ntz, close_code string, description string")
    got = sorted((r.ticket_id, r.close_code, r.similar, round(r.share_pct, 2), r.example) for r in suggest_fixes(clean, DAY.date()).collect())
    assert got == [("A", "cable", 1, 33.33, "S3"), ("A", "restart", 2, 66.67, "S1")]
    assert suggest_fixes(clean.limit(0)).isEmpty()


def test_late_and_moved_tickets_correct_the_episodes(spark):
    work = tempfile.mkdtemp(prefix="deskpulse-episodes-")

    def land(*tickets):
        rows = []
        for ticket, item, minute, load in tickets:
            row = dict.fromkeys(RAW_TICKET_SCHEMA.names)
            row |= {"ticket_id": ticket, "config_item": item, "opened_at": DAY + dt.timedelta(minutes=minute),
                    "loaded_at": DAY + dt.timedelta(days=load)}
            rows.append(tuple(row.values()))
        spark.createDataFrame(rows, RAW_TICKET_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        found = stream_alert_episodes(spark, f"{work}/landing", f"{work}/table", f"{work}/checkpoint", parts=3)
        return sorted((r.config_item, (r.start_at - DAY).total_seconds() / 60, (r.end_at - DAY).total_seconds() / 60, r.tickets, r.first_ticket)
                      for r in found.collect())

    assert land(("T1", " ic ", 0, 1), ("T2", "ic", 60, 1), ("T3", "other", 0, 1), ("T4", "SEM_IC", 0, 1), ("T5", None, 0, 1), ("T6", " ", 0, 1)) == [
        ("ic", 0, 0, 1, "T1"), ("ic", 60, 60, 1, "T2"), ("other", 0, 0, 1, "T3")]
    # A late ticket, 30 minutes from both, joins the two episodes.
    assert land(("T0", "ic", 30, 2), ("T1", "ic", 0, 1)) == [("ic", 0, 60, 3, "T1"), ("other", 0, 0, 1, "T3")]
    # The only ticket of an item moves away, and an older row of another changes nothing.
    assert land(("T3", "ic", 91, 3), ("T2", "other", 0, 0)) == [("ic", 0, 60, 3, "T1"), ("ic", 91, 91, 1, "T3")]
    assert land(("T3", "SEM_IC", 91, 4)) == [("ic", 0, 60, 3, "T1")]
