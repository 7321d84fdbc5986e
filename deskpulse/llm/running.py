"""Running totals in a random order inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled_running_total(df: DataFrame, group: list[str], row_id: list[Column], value: Column,
                           seed: int = 0, name: str = "before", ties: tuple[str, ...] = ()) -> DataFrame:
    """Add to each row the sum of ``value`` over the rows of its group that precede it.

    The order is that of a hash of ``row_id`` and ``seed``, so it is random but the same in
    every run; the columns ``ties`` order rows that are equal in ``row_id``. The range of the hash is cut into equal slices, sorted one by one, and a
    slice starts at the total of those before it: a group with most of all rows is
    still spread over many tasks. Null groups count as one group.
    """
    keyed = df.withColumn("_key", F.xxhash64(*row_id, F.lit(seed))).withColumn(
        "_slice", F.shiftright("_key", 56)).withColumn("_value", value)
    per_slice = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(*group, "_slice").agg(F.sum("_value").alias("_total"))
              .select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_slice").alias("_s"),
                      F.coalesce(F.sum("_total").over(per_slice), F.lit(0)).alias("_start")))
    same = F.col("_slice") == F.col("_s")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    inside = Window.partitionBy(*group, "_slice").orderBy("_key", *row_id, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(starts, same)
            .select(*df.columns, (F.col("_start") + F.col("_inside")).cast("long").alias(name)))
