"""What models are fitted on: encoded categories and the layout of training rows."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from deskpulse.models.common import encoder_pipeline, gathered, laid_out, side_by_side


def test_categories_are_encoded_by_mean_with_one_lookup(spark, scratch_dir):
    # Made-up rows: 3,000 items, of which the first has 40 rows with the label 1 and every other one row with 0.
    rows = [("i0", "x", 1.0)] * 40 + [(f"i{k}", "y", 0.0) for k in range(1, 3000)]
    train = spark.createDataFrame(rows, "item string, kind string, label double")
    encoder_pipeline(["item", "kind"], [], by_mean=("item",)).fit(train).write().overwrite().save(f"{scratch_dir}/encoder")
    encoder = PipelineModel.load(f"{scratch_dir}/encoder")
    found = encoder.transform(spark.createDataFrame([("i0", "x"), ("i7", "y"), ("new", "x")], "item string, kind string"))
    overall = 40 / 3039
    expected = {"i0": (40 + 20 * overall) / 60, "i7": 20 * overall / 21, "new": overall}
    assert {r["item"]: r["features"][-1] for r in found.collect()} == pytest.approx(expected)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("WHEN") < 10


def test_training_rows_are_laid_out_by_cores_and_cut_from_their_source(spark):
    source = spark.range(1000).selectExpr("cast(id as string) ticket_id", "id * 2 label").repartition(50)
    rows = laid_out(source)
    assert rows.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert "Range" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(rows.collect()) == sorted(source.collect())


def test_a_gathered_series_is_cut_from_its_source(spark):
    rows = gathered(spark.range(100).selectExpr("id day", "id * 2 tickets"), "day")
    assert "Range" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [r["tickets"] for r in rows.collect()] == [2 * k for k in range(100)]


def test_fits_run_at_the_same_time_and_keep_their_order(spark):
    meet = Barrier(3, timeout=20)  # lets nobody pass until all three wait
    assert side_by_side(lambda k: (meet.wait(), k)[1], [3, 1, 2]) == [3, 1, 2]
