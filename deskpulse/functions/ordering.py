"""Positions and running totals over a global order without a single-task window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the order, each range is numbered
locally, and the small table of per-range totals supplies each range's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import ensure_checkpoint_dir


def global_running(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                   position: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Append a 1-based ``position`` in the total ``order`` and inclusive running sums.

    ``order`` must be a total order (end it with a unique key). ``sums`` maps an
    output column name to a numeric expression summed from the first row through
    the current one. The range-partitioned rows are checkpointed to the shared
    checkpoint folder so both passes below see the same split, and lineage is cut.
    """
    spark = df.sparkSession
    sums = sums or {}
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    staged = df.select("*", *[expr.cast("double").alias(f"_v_{name}") for name, expr in sums.items()])
    ranged = (staged.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))

    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_v_{name}").alias(f"_tot_{name}") for name in sums])
    # One row per range partition: a bounded table, so a single-task window is fine.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0.0)).alias(f"_off_{name}")
          for name in sums])

    local = Window.partitionBy("_part").orderBy(*order)
    running = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.select(
        "*", F.row_number().over(local).alias("_local_pos"),
        *[F.sum(f"_v_{name}").over(running).alias(f"_run_{name}") for name in sums])
    out = numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_off_cnt") + F.col("_local_pos")).cast("long").alias(position),
        *[(F.col(f"_off_{name}") + F.col(f"_run_{name}")).alias(name) for name in sums])
    return out


def _running_counts(counts: DataFrame, keys: list[str], slices: int) -> DataFrame:
    """``_upto`` and ``_n`` of ``grouped_quantiles``, with the windows cut to slices of a group's values.

    Approximate quantiles only say where to cut; counts per slice give the exact rank at which each begins.
    """
    cuts = counts.groupBy(*keys).agg(F.percentile_approx("_x", [k / slices for k in range(1, slices)], 10 * slices).alias("_cuts"))
    dealt = (counts.join(F.broadcast(cuts), keys)
             .withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut < F.col("_x")))).drop("_cuts"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_s"))
              .select(*keys, "_slice", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_start"), F.sum("_s").over(group).alias("_n")))
    inside = Window.partitionBy(*keys, "_slice").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn("_inside", F.sum("_c").over(inside)).join(starts, [*keys, "_slice"])
            .select(*keys, "_x", "_c", (F.col("_start") + F.col("_inside")).alias("_upto"), "_n"))


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], slices: int = 1) -> DataFrame:
    """Exact quantiles (linear interpolation between closest ranks) per group.

    Equal values are counted before the shuffle, so a value that most rows share is one row;
    a running sum over the counts then gives the ranks. Returns one row per group with its
    count of values ``n`` and one column per entry of ``probs``. Groups without values are absent.

    With more than one of ``slices``, a group's distinct values are spread over so many tasks; use that
    for continuous values in few groups. Keys must not be null then.
    """
    counts = (df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
              .groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c")))
    group = Window.partitionBy(*keys)
    ranked = _running_counts(counts, keys, slices) if slices > 1 else (counts.withColumn("_upto", F.sum("_c").over(group.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("_c").over(group)))
    at, ranks = [], {}
    for name, p in probs.items():
        ranks[name] = (F.col("_n") - 1) * F.lit(p)
        low = F.floor(ranks[name]) + 1
        at += [F.min(F.when(F.col("_upto") >= low, F.col("_x"))).alias(f"_lo_{name}"),
               F.min(F.when(F.col("_upto") >= F.least(low + 1, F.col("_n")), F.col("_x"))).alias(f"_hi_{name}")]
    found = ranked.groupBy(*keys, "_n").agg(*at)
    return found.select(*keys, F.col("_n").alias("n"), *[
        (F.col(f"_lo_{name}") + (rank - F.floor(rank)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        for name, rank in ranks.items()])


def quantiles_by_key_and_total(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """``grouped_quantiles`` per non-null ``key`` plus one row for all rows, whose key
    is null and ``_total`` true."""
    per_key = grouped_quantiles(df.filter(F.col(key).isNotNull()), [key], value, probs)
    total = grouped_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], value, probs)
    return (per_key.withColumn("_total", F.lit(False))
            .unionByName(total.drop("_all").withColumn(key, F.lit(None).cast(df.schema[key].dataType))
                         .withColumn("_total", F.lit(True))))


def ranked_by_hash(df: DataFrame, group: str, key: str, seed: int = 42) -> DataFrame:
    """Add ``rank``, each row's exact place (from 1) in a random order of its group, and ``of``, the group's size.

    The order is that of a hash of ``key``, so the same rows get the same ranks in any layout. Rows are
    ranked inside slices of the hash's range; counts per slice, at most 65,536 for a group, give
    the ranks at which slices begin. So no task sorts a whole group. Rows without a group
    are left out.
    """
    mark = F.xxhash64(F.col(key), F.lit(seed))
    rows = df.withColumns({"_mark": mark, "_slice": F.shiftright(mark, 48)})
    whole = Window.partitionBy(group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("of")))
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy("_mark", key))
    return (rows.withColumn("_inside", inside).join(starts, [group, "_slice"])
            .select(*df.columns, (F.col("_start") + F.col("_inside")).alias("rank"), "of"))
