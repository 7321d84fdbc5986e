"""Comparing the rows of unequal groups in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import ensure_checkpoint_dir, shared_path


def saved(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, so that lost executors cost no rerun."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number ``_row`` of its own in every row, whatever else the rows share.

    It is read back from a table in the shared folder: numbers given anew in each use could
    differ. Columns that a use doesn't need are not read.
    """
    folder = shared_path(df.sparkSession, "numbered", uuid4().hex)
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_pairs(members: DataFrame, group: list[str], row_id: Column, max_rows: int) -> DataFrame:
    """Deal the members of each group of two or more into pairs of blocks.

    A group of n rows is cut by hash into ceil(n / max_rows) blocks, and each pair of
    blocks, a block with itself included, becomes one unit of work. Adds ``block``, the
    unit's key, and ``side``: 0 in a block with itself, else 1 or 2 by the row's block.
    Every pair of rows of a group meets exactly once: on side 0, or across sides 1 and 2.
    """
    sizes = (members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
             .select(*group, F.ceil(F.col("_n") / max_rows).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.xxhash64(*group, F.least(F.col("_own"), other), F.greatest(F.col("_own"), other)).alias("block"),
        F.when(F.col("_own") == other, 0).when(F.col("_own") < other, 1).otherwise(2).alias("side")))
    return (members.join(sizes, group).withColumn("_own", own)
            .withColumn("_unit", F.explode(pairs))
            .select(*members.columns, "_unit.block", "_unit.side"))


def by_block(df: DataFrame) -> DataFrame:
    """Rows of a block together and in a row, ready for ``grouped``."""
    return df.repartition(partitions(df), "block").sortWithinPartitions("block")


def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``block`` after the other, from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end == start:
                continue
            if held and held[0]["block"][0].as_py() != keys[start]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def smallest_linked(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that its links lead to."""
    out, open_ = ids.copy(), links.any(axis=1)
    for first in np.argsort(ids, kind="stable"):
        if not open_[first]:
            continue
        reached = np.zeros(len(ids), dtype=bool)
        front = np.array([first])
        reached[first] = True
        while len(front):
            found = links[front].any(axis=0) & ~reached
            reached |= found
            front = np.flatnonzero(found)
        out[reached] = ids[first]
        open_ &= ~reached
    return out
