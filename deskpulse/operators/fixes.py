"""Known fixes for open tickets: how earlier tickets with similar descriptions were closed.

Most tickets repeat a description word for word, so all work runs on distinct word sets with
counts; only the last join goes back to tickets. Similar sets are found by their rarest words:
two sets that share half of their words must share one of the rarer half of either.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskpulse import config
from deskpulse.operators.measures import _date, _ts

#: Close codes that don't tell how a ticket was solved.
FILLER_CODES = ("AUTO_SEM_INTERVENCAO", "AUTO_ENCERRADO", "NAO_DOCUMENTADO")


@F.arrow_udf(StringType())
def _composed(texts: pa.Array) -> pa.Array:
    """Texts with accents in one piece with their letters."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def word_set(text: str | Column) -> Column:
    """The distinct words of three or more letters, sorted; none for a null text."""
    words = F.regexp_extract_all(_composed(F.lower(text)), F.lit(r"\p{L}{3,}"), F.lit(0))
    return F.coalesce(F.array_sort(F.array_distinct(words)), F.array().cast("array<string>"))


def similar_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``left_words``, ``right_words``) of word sets that share at least half of all their words.

    Both tables have the column ``words`` with each set once. Words are ordered from the rarest on, and only
    sets that share a word of their rarer halves meet. A pair that shares several is kept at the first.
    """
    exploded = (left.select("words", F.lit(True).alias("_left")).unionByName(right.select("words", F.lit(False).alias("_left")))
                .select("words", "_left", F.explode("words").alias("_word")))
    frequency = exploded.groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("_n", "_word"))), lambda w: w["_word"])
    ordered = exploded.join(frequency, "_word").groupBy("words", "_left").agg(rarest.alias("_ordered"))
    keyed = (ordered.select("words", "_left", F.slice("_ordered", F.lit(1), F.floor(F.size("words") / 2).cast("int") + 1).alias("_rare"))
             .select("*", F.explode("_rare").alias("_word")))

    def side(is_left: bool, name: str) -> DataFrame:
        return keyed.filter(F.col("_left") == is_left).select(
            "_word", F.col("words").alias(f"{name}_words"), F.col("_rare").alias(f"{name}_rare"))

    sizes = F.size("left_words"), F.size("right_words")
    shared = F.size(F.array_intersect("left_words", "right_words"))
    return (side(True, "left").join(side(False, "right"), "_word")
            .filter((2 * sizes[0] >= sizes[1]) & (2 * sizes[1] >= sizes[0])
                    & (F.array_intersect("left_rare", "right_rare")[0] == F.col("_word"))
                    & (2 * shared >= sizes[0] + sizes[1] - shared))
            .select("left_words", "right_words"))


def suggest_fixes(clean: DataFrame, ref=config.DEFAULT_REF) -> DataFrame:
    """Close codes of solved tickets similar to each ticket still open at the end of the day ``ref``.

    Returns per open ticket and close code the number of ``similar`` solved tickets, their share of all similar
    ones and the one resolved last as ``example``. Open tickets without words or without similar ones are absent.
    """
    end = _ts(_date(ref)) + F.expr("INTERVAL 1 DAY")
    tickets = clean.select("ticket_id", "opened_at", "resolved_at", "close_code", "description")
    opened = (tickets.filter((F.col("opened_at") < end) & (F.col("resolved_at").isNull() | (F.col("resolved_at") >= end)))
              .select("ticket_id", word_set("description").alias("words")).filter(F.size("words") > 0))
    # The latest first, ties by the lowest ticket: the least of these.
    latest = F.min(F.struct((-F.unix_micros(F.col("resolved_at").cast("timestamp"))).alias("_ago"), "ticket_id"))
    solved = (tickets.filter((F.col("resolved_at") < end) & F.col("close_code").isNotNull() & ~F.col("close_code").isin(*FILLER_CODES))
              .groupBy("description", "close_code").agg(F.count(F.lit(1)).alias("_n"), latest.alias("_last"))
              .withColumn("words", word_set("description")).filter(F.size("words") > 0)
              .groupBy("words", "close_code").agg(F.sum("_n").alias("_n"), F.min("_last").alias("_last")))
    pairs = similar_sets(opened.select("words").distinct(), solved.select("words").distinct())
    found = (pairs.join(solved.withColumnRenamed("words", "right_words"), "right_words").groupBy("left_words", "close_code")
             .agg(F.sum("_n").alias("similar"), F.min("_last").alias("_last")))
    totals = found.groupBy("left_words").agg(F.sum("similar").alias("_all"))
    fixes = found.join(totals, "left_words").select(
        F.col("left_words").alias("words"), "close_code", "similar", (F.col("similar") * 100.0 / F.col("_all")).alias("share_pct"),
        F.col("_last.ticket_id").alias("example"))
    return opened.join(fixes, "words").select("ticket_id", "close_code", "similar", "share_pct", "example")
