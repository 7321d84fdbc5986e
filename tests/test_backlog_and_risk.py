"""Backlog, training set, aging risk and theme measures on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.ordering import grouped_quantiles, ranked_by_hash
from deskpulse.models.aging import eligible_tickets, rescore_open_tickets
from deskpulse.models.serving import score_and_log
from deskpulse.models.volume import DAILY_FEATURES
from deskpulse.operators import themes
from deskpulse.operators.text import clean_text
from deskpulse.plans import model_jobs, ticket_jobs
from deskpulse.sources.published import conform_columns

DAY = dt.datetime(2025, 12, 9)


def test_ranks_are_a_permutation_of_each_group(spark):
    rows = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") % 10 == 0).cast("int").alias("group"))
    ranks = ranked_by_hash(rows, "group", "key").collect()
    for group, size in ((1, 300), (0, 2700)):
        assert sorted(r["rank"] for r in ranks if r.group == group) == list(range(1, size + 1))
    again = ranked_by_hash(rows.orderBy(F.desc("key")).repartition(7), "group", "key").collect()
    assert {(r.key, r["rank"]) for r in ranks} == {(r.key, r["rank"]) for r in again}


@pytest.fixture(scope="module")
def aging_tickets(spark):
    rng, rows = random.Random(1), []
    for k in range(4000):
        opened = DAY - dt.timedelta(hours=rng.uniform(-24, 400))
        slow = k % 2
        done = opened + dt.timedelta(hours=rng.expovariate(1 / (30 if slow else 3)))
        rows.append((f"T{k}", "3 - Média", "Manual" if slow else "Monitoramento", "Team01", None, "SIM", opened, done))
    return spark.createDataFrame(rows, "ticket_id string, priority string, opened_by string, team string, category string, "
                                       "sla_eligible string, opened_at timestamp_ntz, resolved_at timestamp_ntz").cache()


def test_later_facts_leave_the_risk_alone(spark, aging_tickets):
    """Tickets that close after the day began close much later instead: the shared rows keep their scores."""
    later = aging_tickets.withColumn("resolved_at", F.when(F.col("resolved_at") < F.lit(DAY), F.col("resolved_at")))
    first = {(r.as_of, r.ticket_id): r.probability for r in rescore_open_tickets(aging_tickets, DAY.date()).collect()}
    second = {(r.as_of, r.ticket_id): r.probability for r in rescore_open_tickets(later, DAY.date()).collect()}
    assert first.keys() <= second.keys() and all(second[k] == pytest.approx(p, abs=1e-12) for k, p in first.items())


def test_rescoring_a_day_again_replaces_that_day(spark, sf_dir):
    first = model_jobs.rescore_open_tickets(spark, sf_dir).count()
    other = model_jobs.rescore_open_tickets(spark, sf_dir, dt.date(2025, 12, 8)).count()
    again = model_jobs.rescore_open_tickets(spark, sf_dir)
    assert again.count() == first > 0 and other > 0
    assert again.select("as_of").distinct().count() <= 24
    assert eligible_tickets(ticket_jobs.clean_table(spark, sf_dir)).filter("limit_h not in (4, 12, 24, 96)").count() == 0


def themed(spark, rows):
    base = dict(team="Team01", has_parent=0, sla_eligible="SIM", sla_breached=0, priority="4 - Baixa", status="Encerrado")
    rows = [{**base, "ticket_id": f"T{k}", "config_item": f"IC{k}", **r} for k, r in enumerate(rows)]
    for r in rows:
        r["resolved_at"] = r["opened_at"] + dt.timedelta(hours=2)
    return spark.createDataFrame([tuple(r[c] for c in sorted(r)) for r in rows], ", ".join(
        f"{c} {'timestamp_ntz' if c.endswith('_at') else 'int' if c in ('has_parent', 'sla_breached', 'theme_cluster') else 'string'}"
        for c in sorted(rows[0])))


def test_backlog_scores_the_last_thirty_days(spark):
    recent = [dict(theme_cluster=1, opened_at=DAY - dt.timedelta(days=k), sla_breached=int(k < 2), config_item="IC1") for k in range(12)]
    small = [dict(theme_cluster=2, opened_at=DAY, sla_breached=1)] * 9
    old = [dict(theme_cluster=1, opened_at=DAY - dt.timedelta(days=30 + k), sla_breached=1) for k in range(40)]
    found = {r.theme_cluster: r for r in themes.root_cause_backlog(themed(spark, recent + small + old), DAY.date()).collect()}
    one, two = found[1], found[2]
    assert (one.n, float(one.breach_pct), round(float(one.repeat_pct), 1)) == (12, pytest.approx(100 * 2 / 12, abs=0.01), 91.7)
    # 7 tickets in the last week, 5 in the three weeks before: 1 a day against 5/21.
    assert float(one.growth_pct) == pytest.approx(320, abs=0.1) and one.level == "high"
    assert (two.n, two.breach_pct, two.repeat_pct) == (9, None, None)


def test_theme_matrix_uses_the_window_and_both_measures(spark):
    rows = [dict(theme_cluster=1, opened_at=DAY, priority="2 - Alta")] * 6 + [dict(theme_cluster=2, opened_at=DAY)] * 5
    tickets = themed(spark, rows + [dict(theme_cluster=2, opened_at=DAY - dt.timedelta(days=30))] * 20)
    none = spark.createDataFrame([], "ticket_id string, probability double")
    found = {r.theme_cluster: (r.n, r.axis, r.value, r.quadrant) for r in themes.theme_priority_matrix(tickets, none).collect()}
    assert found == {1: (6, "high_priority_pct", 100.0, "high_volume_high_risk"), 2: (5, "high_priority_pct", 0.0, "low_volume_low_risk")}
    scores = tickets.select("ticket_id", F.when(F.col("theme_cluster") == 2, 0.75).otherwise(0.25).alias("probability"))
    found = {r.theme_cluster: (r.axis, r.value, r.quadrant) for r in themes.theme_priority_matrix(tickets, scores).collect()}
    assert found == {1: ("mean_risk_pct", 25.0, "high_volume_low_risk"), 2: ("mean_risk_pct", 75.0, "low_volume_high_risk")}


@pytest.mark.parametrize("text, clean", [
    ("Link de 10gbps caiu por covid-19", "link gbps caiu covid"),
    ("Host SRV-api-pagto-029 e INC 0012345: veja https://a.b/c ou ana@b.com", "host veja"),
    ("vm_12a team07 ic0000001 incidente", "incidente"), ("Conexão conexão", "conexao conexao")])
def test_only_ids_addresses_and_urls_leave_descriptions(spark, text, clean):
    assert spark.createDataFrame([(text,)], "t string").select(clean_text("t")).first()[0] == clean


def test_medians_in_slices_equal_plain_ones(spark):
    rng = random.Random(2)
    rows = [(k % 3, rng.choice([rng.random(), 0.5])) for k in range(5000)] + [(3, 1.0), (4, None)]
    found = {r.g: (r.n, r.m, r.q) for r in grouped_quantiles(
        spark.createDataFrame(rows, "g int, x double"), ["g"], "x", {"m": 0.5, "q": 0.9}, slices=16).collect()}
    for g in range(4):
        values = np.array([x for k, x in rows if k == g])
        assert found.pop(g) == (len(values), pytest.approx(np.median(values)), pytest.approx(np.quantile(values, 0.9)))
    assert not found


def test_columns_of_merged_files_become_one(spark):
    merged = spark.createDataFrame([("1", None, "5", 1), (None, "2", "x", 0)], "`Número` string, numero string, `Risco %` string, violado int")
    schema = T.StructType().add("numero", "long").add("risco_pct", "double").add("violado", "string").add("other", "date")
    rows, missing = conform_columns(merged, schema, yes_no=("violado",))
    assert [tuple(r) for r in rows.collect()] == [(1, 5.0, "SIM", None), (2, None, "NAO", None)] and missing == ["other"]


def test_a_repeated_scoring_run_adds_no_rows(spark, scratch_dir):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=k), *[float(k % 5)] * len(DAILY_FEATURES), float(k % 5)) for k in range(40)]
    features = spark.createDataFrame(days, ", ".join(["day date", *[f"{c} double" for c in DAILY_FEATURES], "target double"]))
    model = GBTRegressor(labelCol="target", maxIter=1).fit(
        VectorAssembler(inputCols=DAILY_FEATURES, outputCol="features").transform(features))
    log = f"{scratch_dir}/score_log"
    for rows in (30, 30, 40):
        latest = score_and_log(model, features.orderBy("day").limit(rows), log)
    assert spark.read.parquet(log).count() == 70 and latest.first().feature_date == days[-1][0]
