"""The skew-safe helpers equal their single-partition definitions, including with one
key holding most rows. Rows are generated in the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.functions.neighbours import with_neighbours
from deskpulse.functions.ordering import global_running


def test_global_running_matches_window(spark):
    rng = random.Random(7)
    rows = [(f"k{i:05d}", rng.choice([0.1, 0.2, 0.5, rng.random()]), rng.randint(0, 1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, score double, flag int")
    order = [F.col("score").desc(), F.col("key").asc()]
    got = global_running(df, order, sums={"run": F.col("flag")}, num_partitions=7)
    w = Window.orderBy(*order)
    want = df.select("key", F.row_number().over(w).alias("position"),
                     F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("run"))
    assert sorted(got.select("key", "position", "run").collect()) == sorted(want.collect())


def test_neighbours_match_plain_lag_lead_with_hot_key(spark):
    rng = random.Random(11)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(4000):
        key = "hot" if i % 3 else f"item{rng.randint(0, 40)}"
        rows.append((f"t{i:05d}", key, start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30))))
    df = spark.createDataFrame(rows, "ticket_id string, item string, opened_at timestamp_ntz")
    got = with_neighbours(df, ["item"], ["opened_at", "ticket_id"], F.to_date("opened_at"),
                          prev_cols={"prev": "opened_at"}, next_cols={"nxt": "opened_at"})
    w = Window.partitionBy("item").orderBy("opened_at", "ticket_id")
    want = df.select("ticket_id", F.lag("opened_at").over(w).alias("prev"), F.lead("opened_at").over(w).alias("nxt"))
    assert sorted(got.select("ticket_id", "prev", "nxt").collect()) == sorted(want.collect())


def test_grouped_quantiles_match_percentile(spark):
    from deskpulse.functions.ordering import grouped_quantiles
    rng = random.Random(3)
    rows = [("hot" if i % 2 else f"g{i % 7}", float(rng.randint(0, 500))) for i in range(5000)]
    rows += [("single", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = grouped_quantiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9})
    want = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.percentile("x", 0.5).alias("p50"),
                               F.percentile("x", 0.9).alias("p90"))
    g = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in got.collect()}
    w = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0]
        assert abs(g[k][1] - w[k][1]) < 1e-9 and abs(g[k][2] - w[k][2]) < 1e-9
