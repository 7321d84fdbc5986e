"""Words of documents that also stand in benchmark texts, found by winnowing.

A text is cut into runs of k words. Of each w neighbouring runs, the one with the smallest hash
is kept as a fingerprint. Texts that share k + w - 1 words in a row share such a fingerprint, at
the same place of the shared words. Where fingerprints meet, the words around them are compared
in full. Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import saved

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows that may be broadcast, at under 100 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, with A-Z lower-cased; none in null."""
    folded = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def run_lengths(span: int) -> tuple[int, int]:
    """k and w with which texts that share ``span`` words share a fingerprint."""
    k = (span + 1) // 2
    return k, span - k + 1


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def run_marks(words: Column, span: int) -> Column:
    """A hash of each run of k words, in order; null for texts of fewer than ``span`` words."""
    k, _ = run_lengths(span)
    return F.when(F.size(words) >= span, F.transform(F.sequence(F.lit(0), F.size(words) - k), lambda at: F.xxhash64(
        F.lit(span), *[F.get(words, at + j) for j in range(k)])))


def fingerprints(marks: Column, span: int) -> Column:
    """Places (from 0) of the runs that are the smallest of any w neighbours they belong to."""
    _, w = run_lengths(span)
    last = lambda array, of: of(*[F.get(array[0], array[1] - j) for j in range(w)]) if w > 1 else F.get(*array)
    least = F.transform(F.sequence(F.lit(w - 1), F.size(marks) - 1), lambda at: last((marks, at), F.least))
    # ``least`` starts w - 1 places late, so its last w entries before a place end w - 1 places on.
    chosen = lambda low: F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda at: F.get(marks, at) == last((low, at), F.greatest))
    return F.when(marks.isNotNull(), with_value(least, chosen))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every distinct run of ``window`` words of the items, or a whole item of fewer.

    Returns ``length`` and ``digest`` of the words, the ``items`` that hold them, and the ``span``
    for which the words' first fingerprint is taken, with its ``mark`` and its place ``skip``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    cut = (items.filter(F.size("words") > 0)
           .select("item_id", length.alias("length"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
           .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("words"))
           .groupBy("length", "words").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    # Short items need fingerprints of their own: each length takes those of the next span below it.
    spans = [window]
    while spans[-1] > 1:
        spans.append(spans[-1] // 2)
    span = F.lit(spans[-1])
    marks = run_marks(F.slice("words", 1, spans[-1]), spans[-1])
    for s in reversed(spans[:-1]):
        span, marks = F.when(F.col("length") >= s, s).otherwise(span), F.when(F.col("length") >= s, run_marks(F.slice("words", 1, s), s)).otherwise(marks)
    return (cut.select("length", digest(F.col("words")).alias("digest"), "items", span.alias("span"), marks.alias("_marks"))
            .withColumn("mark", F.array_min("_marks"))
            .select("length", "digest", "items", "span", "mark", (F.array_position("_marks", F.col("mark")) - 1).cast("int").alias("skip")))


def digest(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ")))


def covered(spans: Column) -> Column:
    """Words inside any of the spans of ``start`` and ``length``, which are sorted."""
    def step(done: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct((done["words"] + F.greatest(F.lit(0), end - F.greatest(span["start"], done["end"]))).alias("words"),
                        F.greatest(end, done["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), step)["words"].cast("long")


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in benchmark texts, and in which.

    Takes ``doc_id`` and ``text``, and a benchmark of ``item_id`` and ``text``. A word is hit if it
    lies in ``window`` consecutive words that an item also has, or in a whole item of fewer words.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the sorted
    ``items`` that share words with it, and ``hits``, the sorted places (``start``, ``length``)
    of the shared windows. A document without hits has empty lists.

    Null and empty texts have no words. Items without words match nothing; words of items without
    an ``item_id`` are hit, but no item is named for them. Items that repeat an id count as one.
    Rows equal in ``doc_id`` and text are one document; other rows that repeat a ``doc_id``, or have
    none, are judged by their own text. Other columns are ignored.

    The texts are read once per length class of the items, of which there is one if none is
    shorter than ``window``.
    """
    windows = saved(benchmark_windows(benchmark, window))
    spans = [row.span for row in windows.select("span").distinct().orderBy(F.desc("span")).collect()] or [window]
    small = F.broadcast if windows.count() <= BROADCAST_WINDOWS else lambda df: df
    # A window of no words stands in every document once, so that all documents come out of the joins.
    everywhere = documents.sparkSession.range(1).select(F.lit(0).alias("length"), digest(F.array()).alias("digest"))
    # Windows name their items by a hash of the list: many documents share few such lists.
    named = F.xxhash64("items")
    places = windows.select("mark", "skip", "length").union(everywhere.select(F.lit(0), F.lit(0), "length")).distinct()
    known = windows.select("length", "digest", named.alias("_list")).union(everywhere.select("length", "digest", F.lit(None)))

    def met(span: int) -> DataFrame:
        """Windows to compare: those around fingerprints that an item has too."""
        at = F.coalesce(fingerprints(F.col("_marks"), span), F.array().cast("array<int>"))
        return (documents.select("doc_id", F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("_words"))
                .withColumn("_marks", run_marks(F.col("_words"), span))
                .withColumn("_runs", F.concat(F.array(F.lit(-1)), at) if span == spans[0] else at)
                # Not ``explode``: it would add a filter that computes the runs anew for every word.
                .withColumn("_at", F.explode_outer("_runs"))
                .withColumn("mark", F.when(F.col("_at") < 0, 0).otherwise(F.get("_marks", F.col("_at"))))
                .join(small(places), "mark")
                .withColumn("start", F.greatest("_at", F.lit(0)) - F.col("skip"))
                .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("_words")))
                .select("doc_id", "_text", F.size("_words").alias("n_words"), "start", "length",
                        digest(F.slice("_words", F.greatest("start", F.lit(0)) + 1, F.col("length"))).alias("digest")))

    windows_met = reduce(DataFrame.union, [met(span) for span in spans])
    judged = saved(windows_met.join(small(known), ["length", "digest"]).groupBy("doc_id", "_text", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length")))).alias("hits"),
        F.array_sort(F.collect_set("_list")).alias("_lists")))
    lists = (judged.select("_lists").distinct().select("_lists", F.explode("_lists").alias("_list"))
             .join(windows.select(named.alias("_list"), "items").distinct(), "_list")
             .select("_lists", F.explode_outer("items").alias("_item"))
             .groupBy("_lists").agg(F.array_sort(F.collect_set("_item")).alias("items")))
    # Documents without hits share one empty list, so they stay out of the join.
    listed = judged.filter(F.size("_lists") > 0).join(lists, "_lists").select(*judged.columns, "items")
    return listed.union(judged.filter(F.size("_lists") == 0).withColumn("items", F.lit(None))).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), covered(F.col("hits")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "hits")
