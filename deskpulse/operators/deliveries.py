"""Delivered export rows against the tickets already loaded."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.cleaning import latest_rows, latest_ticket_rows
from deskpulse.sources.tables import RAW_TICKET_COLUMNS


def newest_export_rows(rows: DataFrame) -> DataFrame:
    """One row per ticket: its last by file name, then line number, in whatever order they are read."""
    return latest_rows(rows, ["ticket_id"], [F.col("file_name").desc(), F.col("line_no").desc(),
                                             F.xxhash64(*RAW_TICKET_COLUMNS)])


def delivery_actions(newest: DataFrame, tickets: DataFrame) -> DataFrame:
    """What each delivered ticket does to ``tickets``: 'added', 'updated' or 'unchanged'.

    A ticket is unchanged if all its source fields equal those of its row with the latest
    ``loaded_at``; nulls are equal.
    """
    delivered = tickets.join(newest.select("ticket_id"), "ticket_id", "left_semi")
    stored = latest_ticket_rows(delivered).select(
        "ticket_id", F.struct(*RAW_TICKET_COLUMNS).alias("_stored"))
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(f"_stored.{name}")) for name in RAW_TICKET_COLUMNS])
    action = F.when(F.col("_stored").isNull(), "added").when(same, "unchanged").otherwise("updated")
    return newest.join(stored, "ticket_id", "left").select("ticket_id", "file_name", "line_no", action.alias("action"))


def with_deliveries(tickets: DataFrame, newest: DataFrame) -> DataFrame:
    """Raw rows of all tickets, in which a delivered row stands for all older rows of its ticket."""
    others = tickets.join(newest.select("ticket_id"), "ticket_id", "left_anti")
    return (others.select(*RAW_TICKET_COLUMNS, "loaded_at")
            .unionByName(newest.select(*RAW_TICKET_COLUMNS, F.localtimestamp().alias("loaded_at"))))
