"""Quality gate and profiling of ticket tables.

Every rule of the gate is computed in one aggregate pass plus one keyed
aggregate for uniqueness, instead of one query per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.ordering import quantiles_by_key_and_total
from deskpulse.operators.cleaning import FLAG_COLUMNS
from deskpulse.sources.tables import RAW_TICKET_COLUMNS

REQUIRED_COLUMNS = tuple(c for c in RAW_TICKET_COLUMNS if c not in ("ticket_id", "parent_id"))
SLA_STATES = ("SIM", "NAO", "NAO_APLICAVEL")


class QualityGateError(RuntimeError):
    """Raised when the clean table fails one or more quality rules."""

    def __init__(self, failures: list[tuple[str, int]]):
        self.failures = failures
        detail = ", ".join(f"{rule}={n}" for rule, n in failures)
        super().__init__(f"{len(failures)} quality rule(s) failed: {detail}")


def validate_clean_tickets(clean: DataFrame) -> DataFrame:
    """One row per rule with its failure count; every rule is evaluated.

    Nulls never fail a domain, flag or ordering rule; comparisons are exact.
    """
    def fails(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    rules = [F.count(F.lit(1)).alias("_rows")]
    rules += [F.count_if(F.col(c).isNull()).alias(f"required_{c}") for c in REQUIRED_COLUMNS]
    rules += [
        fails(~F.col("status").isin(list(config.STATUSES))).alias("domain_status"),
        fails(~F.col("sla_eligible").isin("SIM", "NAO")).alias("domain_sla_eligible"),
        fails(~F.col("sla_state").isin(list(SLA_STATES))).alias("domain_sla_state"),
        fails(~F.col("priority").isin(list(config.PRIORITY_TEXTS))).alias("domain_priority"),
    ]
    rules += [fails(~F.col(c).isin(0, 1)).alias(f"flag_{c}") for c in FLAG_COLUMNS]
    rules += [fails(F.col("closed_at") < F.col("opened_at")).alias("closed_after_opened")]
    counts = clean.agg(*rules)

    dup_keys = (clean.groupBy("ticket_id").count().filter(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("unique_key")))
    one_row = (counts.crossJoin(dup_keys)  # both sides are single-row aggregates
               .withColumn("not_empty", (F.col("_rows") == 0).cast("long")))
    names = (["not_empty", "unique_key"] + [f"required_{c}" for c in REQUIRED_COLUMNS]
             + ["domain_status", "domain_sla_eligible", "domain_sla_state", "domain_priority"]
             + [f"flag_{c}" for c in FLAG_COLUMNS] + ["closed_after_opened"])
    long = one_row.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot(
        ids=[], values=names, variableColumnName="rule", valueColumnName="failures")
    return long.select("rule", "failures", (F.col("failures") == 0).alias("passed"))


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` listing every failed rule; return the report when clean."""
    failed = [(r["rule"], r["failures"]) for r in
              report.filter(~F.col("passed")).select("rule", "failures").collect()]
    if failed:
        raise QualityGateError(failed)
    return report


def profile_columns(df: DataFrame) -> DataFrame:
    """Null and exact distinct counts per column, plus the number of duplicate rows.

    Distinct values are counted by unpivoting to (column, value) and deduplicating
    with partial aggregation, which keeps the shuffle proportional to the distinct
    values rather than materialising one hash set per column in a single task.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nulls = totals.unpivot(ids=["rows"], values=cols, variableColumnName="column_name",
                           valueColumnName="nulls")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    distinct = (pairs.distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct")))
    dup = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_rows")))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return (nulls.join(distinct, "column_name", "left")
            .crossJoin(dup)  # single-row aggregate
            .select("column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
                    F.col("duplicate_rows").cast("long"))
            .orderBy(order[F.col("column_name")]))


PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def numeric_summary(clean: DataFrame, value: str = "duration_s", by: str = "priority",
                    exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, max and percentiles per group and overall.

    A rollup gives the per-group rows and the overall row in one aggregate; the
    grouping id separates the overall row from a group whose key is null. Exact
    percentiles run over range partitions, so no group is merged in one task.
    """
    base = clean.filter(F.col(value).isNotNull())
    x = F.col(value).cast("double")
    names = ["p25", "p50", "p75", "p90", "p95", "p99"]
    approx = ([] if exact else [F.percentile_approx(x, F.array(*[F.lit(p) for p in PERCENTILES]),
                                                    F.lit(10000)).alias("_p")])
    agg = (base.rollup(by)
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"),
                F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                F.min(value).alias("min"), F.max(value).alias("max"), *approx)
           .filter((F.col("_gid") == 1) | F.col(by).isNotNull())
           .withColumn("_total", F.col("_gid") == 1))
    if exact:
        q = quantiles_by_key_and_total(base, by, value, dict(zip(names, PERCENTILES)))
        q = q.select(F.col(by).alias("_q_key"), F.col("_total").alias("_q_total"), *names)
        agg = agg.join(q, F.col(by).eqNullSafe(F.col("_q_key")) & (F.col("_total") == F.col("_q_total")),
                       "left").drop("_q_key", "_q_total")
        pcols = [F.col(nm).cast("double").alias(nm) for nm in names]
    else:
        pcols = [F.col("_p")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    return agg.select(
        F.when(~F.col("_total"), F.col(by)).alias(by), "n", "mean",
        F.when(F.col("n") > 1, F.col("stddev")).alias("stddev"),
        F.col("min").cast("long").alias("min"), F.col("max").cast("long").alias("max"), *pcols)


def duration_histogram(clean: DataFrame, bins: int = 50, value: str = "duration_s") -> DataFrame:
    """Equal-width histograms of the raw value and of ln(1 + value), empty bins included."""
    base = clean.filter(F.col(value).isNotNull() & (F.col(value) >= 0))
    scaled = base.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("scale"), F.col(value).cast("double").alias("x")),
        F.struct(F.lit("log").alias("scale"), F.log1p(F.col(value).cast("double")).alias("x")),
    )).alias("s")).select("s.*")
    ranges = scaled.groupBy("scale").agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    width = (F.col("x_max") - F.col("x_min")) / F.lit(float(bins))
    # The range table has two rows, so broadcasting it is always safe.
    binned = (scaled.join(F.broadcast(ranges), "scale")
              .select("scale", F.when(width > 0, F.least(
                  F.floor((F.col("x") - F.col("x_min")) / width).cast("int") + 1, F.lit(bins)))
                  .otherwise(F.lit(bins)).alias("bin"))
              .groupBy("scale", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("scale", "x_min", "x_max",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["scale", "bin"], "left")
            .select("scale", "bin",
                    (F.col("x_min") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("x_min") + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


CORRELATION_VARIABLES = ("duration_s", "hour", "weekday", "month", "priority_no",
                         "has_parent", "sla_breached")


def correlation_matrix(df: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair in one aggregate pass.

    Each pair uses the rows where both values are present; a pair with a
    zero-variance side gives null.
    """
    vs = list(variables)
    aggs = []
    for i, a in enumerate(vs):
        for b in vs[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [F.count_if(both).alias(f"n__{a}__{b}"),
                     F.corr(xa, xb).alias(f"r__{a}__{b}"),
                     F.var_pop(xa).alias(f"va__{a}__{b}"),
                     F.var_pop(xb).alias(f"vb__{a}__{b}")]
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(vs):
        for j, b in enumerate(vs):
            x, y = (a, b) if i <= j else (b, a)
            ok = (F.col(f"va__{x}__{y}") > 0) & (F.col(f"vb__{x}__{y}") > 0)
            r = F.lit(1.0) if a == b else F.col(f"r__{x}__{y}")
            rows.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                 F.col(f"n__{x}__{y}").cast("long").alias("n"),
                                 F.when(ok, r).cast("double").alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
