"""Mixing the sources of a corpus to target weights, to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.blocks import numbered, saved
from deskpulse.llm.running import shuffled_running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                   most_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for a table of ``source`` and ``size``.

    Sources by code point, null last, take the ``weights`` in turn and divide ``share`` of all
    words in their proportion. A source gives ``most_epochs`` times its words at most; what
    it can't give is divided again among the others by weight. That ends at one level per
    unit of weight, found here at once: with the sources in the order in which they run
    out, it is the first level at which the next source does not.
    """
    # One row per source from here on, so windows over all of them stay small.
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1))
               .withColumn("_most", F.col("source_size") * most_epochs).withColumn("_ends_at", F.col("_most") / F.col("_weight")))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_end = Window.orderBy("_ends_at", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("_most").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (share * F.sum("source_size").over(everything) - spent) / F.sum("_weight").over(
        by_end.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("_level", level).withColumn(
        "_first", F.min(F.when(F.col("_level") <= F.col("_ends_at"), F.struct("_ends_at", "_level"))).over(everything))
    return levelled.select("source", "source_size", F.when(F.col("_first").isNull(), F.col("_most")).otherwise(
        F.least(F.col("_first._level") * F.col("_weight"), F.col("_most"))).cast("double").alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                most_epochs: int = 3, seed: int = 0, keys: tuple[str, ...] = ()) -> DataFrame:
    """How many words the mix takes of each document.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per row of ``documents`` with
    ``doc_id``, ``source``, ``size`` (words; none in null or empty texts), ``source_size``,
    ``target`` (words of its source in the mix), ``taken``, and what it consists of: ``epochs``
    whole copies and the first ``part`` words of one more. Columns named in ``keys`` are returned
    too; others are ignored.

    Documents of a source are put in an order by hash and repeated in it until the target is
    reached, which falls inside a document as a rule. So the sum over a source is its target
    rounded to a word. The order depends on ``doc_id``, the size and ``seed`` alone, and
    on the text where ``doc_id`` is null; rows equal in these stand in the order of ``keys``.
    """
    sizes = saved(documents.select(
        *keys, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("_text_key")))
    targets = source_targets(sizes, weights, share, most_epochs)
    ordered = shuffled_running_total(sizes, ["source"], [F.col("doc_id"), F.col("size"), F.col("_text_key")],
                                     F.col("size"), seed, ties=keys)
    goal = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, goal - F.col("epochs") * F.col("source_size")).otherwise(0)
    return (ordered.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long"))
            .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))).cast("long"))
            .select(*keys, "doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"), "epochs", "part"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                F.lit(1), count.cast("int")), "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: documents as often as it takes them, the last one of a source cut.

    Returns the columns of ``documents``, with ``n_chars``, if there, for the new text.
    Documents of which the mix takes nothing are absent. Every row counts
    by itself, also those that share a ``doc_id`` or have none.
    """
    # In a struct, no column of the documents can meet one that is added here.
    rows = numbered(documents.select(F.struct("*").alias("document")))
    taken = mix_sources(rows.select("_row", "document.doc_id", "document.text", "document.source"), keys=("_row",), **options)
    copies = F.sequence(F.lit(1), F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0))
    last = (F.col("_copy") > F.col("epochs")) & (F.col("part") < F.col("size"))
    text = F.when(last, first_words(F.col("document.text"), F.col("part"))).otherwise(F.col("document.text"))
    out = (rows.join(taken.filter("taken > 0").select("_row", "size", "epochs", "part"), "_row")
           .withColumn("_copy", F.explode(copies)).withColumn("_text", text))
    changed = {"text": F.col("_text"), "n_chars": F.when(last, F.length("_text").cast("long")).otherwise(F.col("document.n_chars"))
               if "n_chars" in documents.columns else None}
    return out.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
