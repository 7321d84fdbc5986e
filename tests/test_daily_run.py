"""The daily model run: which steps run together, and how often the clean tickets are derived for them."""

from __future__ import annotations

import random
from threading import Barrier

from pyspark.sql import functions as F

from deskpulse.models import regimes, text_themes
from deskpulse.plans import model_jobs
from deskpulse.plans.pipelines import output_root, run_steps


def _counted(spark, rows, column):
    """``rows`` with a counter of how many values of ``column`` were derived."""
    derived = spark.sparkContext.accumulator(0)
    return derived, rows.withColumn(column, F.udf(lambda value: (derived.add(1), value)[1])(column))


def test_model_jobs_share_the_stored_clean_table_and_run_at_the_same_time(spark, monkeypatch):
    outputs = dict(zip(model_jobs.MODEL_STEPS, ("volume_forecasts", "breach_scores", "shift_forecasts", "duration_predictions",
                                                "regimes", "themes", "regime_demand"), strict=True))
    root, meet = output_root(spark, "daily run"), Barrier(7, timeout=60)  # lets nobody pass until all seven wait
    derived = []
    monkeypatch.setattr(model_jobs, "clean_table", lambda *_: derived.append(1) or spark.range(3))

    def job(name):
        def run(spark, tables, clean):
            meet.wait()
            clean.write.mode("overwrite").parquet(f"{root}/model_outputs/{outputs[name]}")
            return clean
        return run

    for name in outputs:
        monkeypatch.setattr(model_jobs, name, job(name))
    log = [tuple(r) for r in model_jobs.model_refresh(spark, "daily run").orderBy("step_no").collect()]
    assert log == [(i, name, "ok", 24 if name == "publish" else 3)
                   for i, name in enumerate(("clean", *model_jobs.MODEL_STEPS, "publish"), start=1)]
    assert len(derived) == 1


def test_nothing_begins_after_a_failure(spark):
    steps = [("a", lambda: 1), ("b", lambda: 2), ("c", lambda: 1 // 0), ("d", lambda: 4), ("e", lambda: 5)]
    found = {r["step"]: r["status"] for r in run_steps(spark, steps, together=("b", "c")).collect()}
    assert found == {"a": "ok", "b": "ok", "c": "failed", "d": "skipped", "e": "skipped"}


def test_regime_features_derive_each_ticket_once(spark):
    tickets = spark.range(60).selectExpr(
        "cast(id as string) ticket_id", "timestamp_ntz'2025-03-01 08:00:00' + make_interval(0, 0, 0, int(id % 30)) opened_at",
        "id * 100 duration_s", "int(id % 2) has_parent", "'SIM' sla_eligible",
        *[f"concat('{c}', id % 3) {c}" for c in regimes.REGIME_CATEGORICAL])
    derived, tickets = _counted(spark, tickets, "team")
    assert regimes.choose_k(tickets, ks=(2, 3)).count() == 2 and derived.value == 60
    assert regimes.cluster_regimes(tickets, starts=2).count() == 60 and derived.value == 120


def test_themes_derive_each_description_once(spark, monkeypatch):
    pick, words = random.Random(8), ("disk", "full", "volume", "login", "password", "locked", "printer", "paper", "toner")
    rows = [(f"INC{k:03}", " ".join(pick.sample(words, 3))) for k in range(40)]
    derived, tickets = _counted(spark, spark.createDataFrame(rows, "ticket_id string, description string"), "description")
    compare = text_themes.compare_groupings
    monkeypatch.setattr(text_themes, "compare_groupings", lambda clean: compare(clean, ("words 1-2",), (3,)))
    assert model_jobs.publish_ticket_themes(spark, "themes once", tickets).count() == 40
    assert derived.value == 40
