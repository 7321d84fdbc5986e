"""Shared model plumbing: deterministic splits, class weights, capped categorical encoding.

Splits are functions of the ticket key and a seed (a hash), so they are the
same on every run and every cluster layout, and need no shuffle or sort.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.operators.measures import _date, _ts
from deskpulse.session import ensure_checkpoint_dir


def unit_hash(key: str | Column, seed: int = 42) -> Column:
    """A uniform number in [0, 1) from a key and a seed."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)


def hash_split(df: DataFrame, key: str = "ticket_id", share: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): rows whose seeded key hash is below ``share`` train.

    The cut is independent of the label, so every class keeps ``share`` of its
    rows (a stratified split in expectation) with no sort and no shuffle, and a
    ticket lands in the same split on every run.
    """
    u = unit_hash(key, seed)
    return df.withColumn("split", F.when(u < share, F.lit("train")).otherwise(F.lit("test")))


def opened_from(clean: DataFrame, start=None) -> DataFrame:
    """The tickets with an opening time, all of them or those from the day ``start`` on."""
    return clean.filter(F.col("opened_at").isNotNull() if start is None else F.col("opened_at") >= _ts(_date(start)))


def gathered(series: DataFrame, *order: str) -> DataFrame:
    """The rows of a small table stored in one partition, in ``order``, so that fits don't pay for many tasks.

    ``coalesce(1)`` would also put the joins and windows before it into one task, which then holds the
    memory of all their partitions at once. A fit runs hundreds of short tasks, and each would load the
    whole plan behind its rows if they were not stored.
    """
    ensure_checkpoint_dir(series.sparkSession)
    return series.repartition(1).sortWithinPartitions(*order).checkpoint()


def side_by_side(fit: Callable, choices: Iterable) -> list:
    """``fit`` of each of a few choices, in their order, all at the same time.

    Fits on small tables are hundreds of short jobs that leave most cores idle, so their jobs can share the cluster.
    """
    choices, spark = list(choices), SparkSession.active()
    with ThreadPoolExecutor(max(1, len(choices))) as pool:
        # Wrapped once for each, as the threads must not share their Spark properties.
        return list(pool.map(lambda run, choice: run(choice),
                             [inheritable_thread_target(spark)(fit) for _ in choices], choices))


def laid_out(rows: DataFrame, key: str = "ticket_id") -> DataFrame:
    """``rows`` stored in two partitions per core, in the order of ``key``, for fits that pass over them hundreds of times.

    Each pass costs a task per partition, and each task loads all that its rows are derived from, such as
    the tables of an encoder. Stored rows are derived from nothing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    partitions = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(partitions, key).sortWithinPartitions(key).checkpoint()


def temporal_split(df: DataFrame, order: str = "day", share: float = 0.8,
                   partition: list[str] | None = None) -> DataFrame:
    """First floor(share x n) rows of each series by ``order`` train, the rest test."""
    part = partition or ["series"]
    w = Window.partitionBy(*part).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*part))
    return (df.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
            .withColumn("split", F.when(F.col("_rn") <= F.floor(F.col("_n") * share), F.lit("train"))
                        .otherwise(F.lit("test")))
            .drop("_rn", "_n"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per-class weight n / (classes x class size), joined back as ``weight``.

    The class table has one row per class, so it is broadcast.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    weights = counts.crossJoin(totals).select(label, (F.col("_n") / (F.col("_k") * F.col("_c"))).alias("weight"))
    return df.join(F.broadcast(weights), label)


class MeanEncoder(Estimator):
    """Encodes indexed categories as the smoothed mean of ``label`` over the rows of each.

    A category of n rows counts as if ``smoothing`` rows more had the mean of all rows, which unseen
    categories get. The fitted stage finds a mean by its place in an array, so a row costs
    the same however many categories there are.
    """

    def __init__(self, columns: list[str], smoothing: float = 20.0):
        super().__init__()
        self.columns, self.smoothing = columns, smoothing

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        places = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__idx").cast("int").alias("place")) for c in self.columns])
        overall = dataset.agg(F.avg("label")).first()[0] or 0.0
        means = {c: {} for c in self.columns}
        # One row per category, of which the index holds the names as well.
        for r in (dataset.select("label", F.inline(places)).groupBy("column", "place")
                  .agg(F.count("label").alias("n"), F.avg("label").alias("mean")).toLocalIterator()):
            share = r["n"] / (r["n"] + self.smoothing)
            means[r["column"]][r["place"]] = share * r["mean"] + (1 - share) * overall
        found = []
        for c, known in means.items():
            values = json.dumps([known.get(k, overall) for k in range(max(known, default=-1) + 1)])
            found.append(f"coalesce(get(from_json('{values}', 'array<double>'), int({c}__idx)), {overall!r}D) AS {c}__mean")
        return SQLTransformer(statement=f"SELECT *, {', '.join(found)} FROM __THIS__")


def encoder_pipeline(categorical: list[str], numeric: list[str], output: str = "features",
                     by_mean: tuple[str, ...] = ()) -> Pipeline:
    """Index and one-hot encode categories (unseen values get their own slot, so they
    encode as all zeros in the known slots) and assemble them with numeric columns.

    Categories in ``by_mean`` have very many values. Each value is encoded as the training
    rows' smoothed mean of ``label``, so that rare values keep a number of their own.
    """
    one_hot = [c for c in categorical if c not in by_mean]
    means = [c for c in categorical if c in by_mean]
    stages = [StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical], handleInvalid="keep",
                            stringOrderType="frequencyDesc")]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in one_hot], outputCols=[f"{c}__vec" for c in one_hot],
                                    handleInvalid="keep", dropLast=True))
    if means:
        stages.append(MeanEncoder(means))
    stages.append(VectorAssembler(inputCols=[f"{c}__vec" for c in one_hot] + [f"{c}__mean" for c in means] + numeric,
                                  outputCol=output, handleInvalid="keep"))
    return Pipeline(stages=stages)


def fill_categories(df: DataFrame, columns: list[str], missing: str = "(null)") -> DataFrame:
    return df.fillna({c: missing for c in columns})

