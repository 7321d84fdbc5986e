"""Hand-computed boundary cases on small tickets built in the test.

All ticket rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.labels import hours_between, priority_short, shift_of
from deskpulse.functions.numeric import ratio_half_up
from deskpulse.operators import cleaning, handover, measures, predictions, quality, recurrence, series
from deskpulse.plans import pipelines
from deskpulse.sources.tables import RAW_TICKET_SCHEMA

T0 = dt.datetime(2025, 12, 9, 0, 0, 0)


def raw_row(ticket_id, **kw):
    base = dict(ticket_id=ticket_id, priority="3 - Média", product=None, category=None, subcategory=None,
                team="Team01", config_item="IC0000001", opened_at=T0, resolved_at=None, closed_at=T0,
                duration_s=60, close_code=None, description="made-up alert text", solution=None,
                opened_by="Manual", parent_id=None, status="Encerrado", sla_eligible="NAO", sla_state=None,
                loaded_at=T0 + dt.timedelta(days=1))
    base.update(kw)
    return tuple(base[f.name] for f in RAW_TICKET_SCHEMA.fields)


def clean_of(spark, rows):
    return cleaning.clean_tickets(spark.createDataFrame(rows, RAW_TICKET_SCHEMA))


def test_close_code_outro_and_monitoring_fill(spark):
    rows = [raw_row("INC1", close_code=" outro ", status="Encerrado"),
            raw_row("INC2", opened_by="Monitoramento", status="Sem Intervenção")]
    out = {r["ticket_id"]: r for r in clean_of(spark, rows).collect()}
    assert out["INC1"]["has_close_code"] == 1
    assert out["INC1"]["close_code"] == "NAO_DOCUMENTADO"
    assert (out["INC2"]["product"], out["INC2"]["category"], out["INC2"]["subcategory"]) == (
        "MONITORING_AUTO", "INFRA_Monitoramento", "INFRA_Monitoramento_Geral")
    assert out["INC2"]["close_code"] == "AUTO_SEM_INTERVENCAO"


def test_sla_limit_is_strict(spark):
    rows = [raw_row("INC1", priority="2 - Alta", sla_eligible="SIM", duration_s=14400),
            raw_row("INC2", priority="2 - Alta", sla_eligible="SIM", duration_s=14401),
            raw_row("INC3", priority="P2", sla_eligible="SIM", duration_s=99999),
            raw_row("INC4", sla_eligible="NAO", duration_s=99999)]
    out = {r["ticket_id"]: r["sla_state"] for r in clean_of(spark, rows).collect()}
    assert out == {"INC1": "NAO", "INC2": "SIM", "INC3": "NAO", "INC4": "NAO_APLICAVEL"}


def test_latest_row_per_ticket_wins(spark):
    rows = [raw_row("INC1", status="Encerrado", loaded_at=T0 + dt.timedelta(days=2)),
            raw_row("INC1", status="Aguardando Problema", loaded_at=T0 + dt.timedelta(days=1)),
            raw_row("INC1", status="Encerrado", loaded_at=T0 + dt.timedelta(days=2))]
    out = clean_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["status"] == "Encerrado"


def test_shift_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 5, 59, 59),), (dt.datetime(2025, 1, 1, 6, 0, 0),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(shift_of("ts")).collect()] == ["Madrugada", "Manhã"]


def test_priority_short_variants(spark):
    texts = ["2-Alta", "P2", " 2 - Alta", "3 - Média", "Muito Baixa", None, "Urgente"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(priority_short("p")).collect()]
    assert got == ["P2", "P2", "P2", "P3", "P5", "-", "Urgente"]


def test_eleven_copies_collapse(spark):
    rows = [(dt.date(2025, 12, 9), "D+1", 211, None, T0)] * 11
    df = spark.createDataFrame(rows, "forecast_date date, horizon string, predicted bigint, actual double, run_ts timestamp_ntz")
    out = predictions.latest_predictions(df).collect()
    assert len(out) == 1 and out[0]["predicted"] == 211


def test_quality_gate_reports_every_failure(spark):
    rows = [raw_row("INC1"), raw_row("INC2", closed_at=T0 - dt.timedelta(hours=1))]
    clean = clean_of(spark, rows)
    dup = clean.unionByName(clean.filter("ticket_id = 'INC1'"))
    report = {r["rule"]: r["failures"] for r in quality.validate_clean_tickets(dup).collect()}
    assert report["unique_key"] == 1 and report["closed_after_opened"] == 1
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_quality_gate(quality.validate_clean_tickets(dup))
    assert {"unique_key", "closed_after_opened"} <= {r for r, _ in err.value.failures}


def test_mttr_outlier_rule(spark):
    rows = [raw_row(f"INC{i}", resolved_at=T0 + dt.timedelta(hours=h), closed_at=T0 + dt.timedelta(hours=h))
            for i, h in enumerate([0, 2, 720, 721])]
    out = measures.mttr_stats(clean_of(spark, rows)).filter(F.col("priority").isNull()).first()
    assert (out["n"], out["mean_h"], out["outliers"]) == (2, 361.0, 1)


def test_relapse_window(spark):
    rows = [raw_row("INC1", opened_at=T0, resolved_at=T0 + dt.timedelta(hours=1)),
            raw_row("INC2", opened_at=T0 + dt.timedelta(hours=25), resolved_at=T0 + dt.timedelta(hours=30)),
            raw_row("INC3", opened_at=T0 + dt.timedelta(hours=29), resolved_at=T0 + dt.timedelta(hours=31))]
    out = {r["ticket_id"]: r["relapse"] for r in recurrence.recurrence_gaps(clean_of(spark, rows)).collect()}
    assert out == {"INC1": True, "INC2": False, "INC3": False}


def test_failure_episodes_mtbf(spark):
    rows = [raw_row(f"INC{i}", opened_at=T0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 30, 61])]
    clean = clean_of(spark, rows)
    stats = recurrence.episode_stats(recurrence.recurrence_gaps(clean, keep=("opened_at",))).first()
    assert stats["episodes"] == 2 and stats["mtbf_h"] == pytest.approx(61 / 60)
    assert recurrence.failure_episodes(clean).count() == 0


def test_error_budget_burn(spark):
    rows = [raw_row(f"INC{i}", sla_eligible="SIM", sla_state="SIM" if i < 2 else "NAO") for i in range(20)]
    out = measures.error_budget_burn(clean_of(spark, rows)).filter(F.col("day") == dt.date(2025, 12, 9)).first()
    assert out["burn"] == 2.0 and out["hot"]


def test_resolved_at_shift_end_is_not_handed_over(spark):
    end = dt.datetime(2025, 12, 9, 18, 0, 0)
    rows = [raw_row("INC1", opened_at=dt.datetime(2025, 12, 9, 13), resolved_at=end, closed_at=end),
            raw_row("INC2", opened_at=dt.datetime(2025, 12, 9, 13), resolved_at=end + dt.timedelta(seconds=1),
                    closed_at=end + dt.timedelta(seconds=1), priority="2 - Alta")]
    out = handover.shift_handover(clean_of(spark, rows), dt.date(2025, 12, 9), "Tarde").collect()
    assert [r["ticket_id"] for r in out] == ["INC2"]
    assert out[0]["age_h"] == 5.0 and out[0]["band"] == "breached" and out[0]["own"]


def test_lag_and_shift_means(spark):
    days = [(dt.date(2025, 1, d), d) for d in range(1, 9)]
    daily = spark.createDataFrame([("s", d, n) for d, n in days], "series string, day date, tickets bigint")
    feats = series.lag_features(daily).filter(F.col("day") == dt.date(2025, 1, 8)).first()
    assert feats["mean_7"] == 5.0
    shifted = spark.createDataFrame([("s", d, "Tarde", n) for d, n in days],
                                    "series string, day date, shift string, tickets bigint")
    sf = series.shift_features(shifted).filter(F.col("day") == dt.date(2025, 1, 8)).first()
    assert sf["mean_7"] == 4.0


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (-1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 100, 2, 8)).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, 33.33, -12.5, None]


def test_spike_attributed_to_planted_product(spark):
    rows = []
    for d in range(60):
        day = dt.datetime(2025, 1, 1) + dt.timedelta(days=d)
        rows.append(raw_row(f"B{d}", opened_at=day, product="steady"))
        if d >= 40:
            rows += [raw_row(f"S{d}{k}", opened_at=day, product="surge") for k in range(3)]
    out = trends_attribution(spark, rows)
    assert out["surge"] == pytest.approx(100.0)


def trends_attribution(spark, rows):
    from deskpulse.operators import trends
    res = trends.spike_attribution(clean_of(spark, rows), dims=("product",),
                                   before=(dt.date(2025, 1, 21), dt.date(2025, 2, 9)),
                                   during=(dt.date(2025, 2, 10), dt.date(2025, 3, 1)))
    return {r["value"]: r["contribution_pct"] for r in res.collect()}


def test_hours_do_not_depend_on_the_time_zone(spark):
    day = spark.createDataFrame([(dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 9, 12))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks change on that day
    try:
        assert day.select(hours_between("a", "b")).first()[0] == 12.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_nightly_run_reaches_the_marts_or_names_the_failed_rules(spark, scratch_dir):
    good = dict(duration_s=3600, resolved_at=T0 + dt.timedelta(hours=1), closed_at=T0 + dt.timedelta(hours=1), product="P",
                category="C", subcategory="S", close_code="X", solution="restarted", sla_state="NAO")
    for name, change, statuses in (("good", {}, ["ok"] * 6),
                                   ("bad", {"closed_at": T0 - dt.timedelta(hours=1)}, ["ok", "ok", "failed"] + ["skipped"] * 3)):
        raw = spark.createDataFrame([raw_row("INC1", **good), raw_row("INC2", **{**good, **change})], RAW_TICKET_SCHEMA)
        steps = pipelines.nightly_refresh(spark, raw, f"{scratch_dir}/nightly_{name}").orderBy("step_no").collect()
        assert [s["status"] for s in steps] == statuses
    report = spark.read.parquet(f"{scratch_dir}/nightly_bad/gate_report").filter("failures > 0")
    assert "closed_after_opened" in {r["rule"] for r in report.collect()}


def test_percent_text(spark):
    texts = ["12,5%", "1.234,5%", " 7 % ", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [r[0] for r in df.select(predictions.parse_percent_text("p")).collect()] == [12.5, 1234.5, 7.0, None, None, None]
