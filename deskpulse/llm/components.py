"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``edges`` has two columns of node ids in any direction; rows with a null or with the
    same node twice say nothing. Alternates the "large star" and "small star" steps of
    Kiveris et al. (2014): each pulls a node's neighbours to its smallest one, so a few
    rounds leave one star per component. Minima are combined before they are shuffled,
    and a node with very many edges is split by the adaptive skew join.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = saved(pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    seen = None
    while (mark := _mark(pairs)) != seen:
        seen = mark
        pairs = saved(_small_star(_large_star(pairs)))
    centres = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def _mark(pairs: DataFrame) -> tuple:
    key = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(key), F.sum(F.shiftright(key, 32))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Each larger neighbour of a node moves to the node's smallest neighbour."""
    least = pairs.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    return pairs.join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Each smaller neighbour of a node, and the node, move to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
