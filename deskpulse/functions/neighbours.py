"""Previous and next row per key without putting a hot key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a configuration item that fires in bursts can hold a large share of
all tickets. Here rows are windowed per (key, time bucket) instead, and the
first and last row of each bucket borrow their missing neighbour from a small
table with one row per (key, bucket). The result equals the plain per-key
lag/lead for any bucket that is non-decreasing in the row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                    prev_cols: dict[str, str], next_cols: dict[str, str]) -> DataFrame:
    """Append columns taken from the previous and next row of the same key.

    ``order`` names the ascending sort columns (a total order within a key);
    ``bucket`` must never decrease along that order, e.g. the day of the first
    order column. ``prev_cols`` and ``next_cols`` map an output name to the
    source column read from the previous or next row; the first row of a key
    gets nulls in ``prev_cols``, the last one in ``next_cols``.
    """
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    part = [*keys, b]
    w = Window.partitionBy(*part).orderBy(*order)
    # One sort serves every window below: the first and last rows of a bucket are
    # the rows whose lag / lead of a constant is null.
    local = staged.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias("_first_in_bucket"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last_in_bucket"),
        *[F.lag(src).over(w).alias(f"_lp_{out}") for out, src in prev_cols.items()],
        *[F.lead(src).over(w).alias(f"_ln_{out}") for out, src in next_cols.items()])

    # First and last row of each (key, bucket): struct ordering is lexicographic,
    # so min/max of (order..., values...) picks the row at either end.
    first = F.min(F.struct(*[F.col(c) for c in order],
                           *[F.col(src).alias(out) for out, src in next_cols.items()]))
    last = F.max(F.struct(*[F.col(c) for c in order],
                          *[F.col(src).alias(out) for out, src in prev_cols.items()]))
    edges = staged.groupBy(*part).agg(first.alias("_first"), last.alias("_last"))
    # One row per (key, bucket): even a hot key has only as many rows as buckets.
    we = Window.partitionBy(*keys).orderBy(b)
    links = edges.select(*part, F.lag("_last").over(we).alias("_prev_last"),
                         F.lead("_first").over(we).alias("_next_first"))

    joined = local.join(links, part, "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_first_in_bucket"), F.col("_prev_last")[out])
          .otherwise(F.col(f"_lp_{out}")).alias(out) for out in prev_cols],
        *[F.when(F.col("_last_in_bucket"), F.col("_next_first")[out])
          .otherwise(F.col(f"_ln_{out}")).alias(out) for out in next_cols])
    return out
