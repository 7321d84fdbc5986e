"""Open tickets per team at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.labels import sla_limit_hours


def team_backlog(clean: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Per team and day: tickets opened, resolved, still open at midnight, and those past their limit.

    Each ticket is a handful of changes (opened, resolved, limit passed), which are added up per team
    and day before any shuffle; the running sums then pass over days, not tickets. Days on
    which nothing happened have a row too.
    """
    known = clean.filter(F.col("team").isNotNull() & F.col("opened_at").isNotNull())
    resolved = F.when(F.col("resolved_at").isNotNull(), F.greatest("resolved_at", "opened_at"))
    limit = sla_limit_hours("priority", limits)
    dated = known.select(
        "team", F.to_date("opened_at").alias("opened_on"), F.to_date(resolved).alias("resolved_on"),
        # The first midnight after the limit ends the day on which the limit passes.
        F.to_date(F.col("opened_at") + F.make_dt_interval(hours=limit.cast("int"))).alias("late_on"))
    late = F.col("late_on").isNotNull() & (F.col("resolved_on").isNull() | (F.col("late_on") < F.col("resolved_on")))
    change = lambda day, opened, resolved, overdue: F.struct(
        day.alias("day"), F.lit(opened).alias("opened"), F.lit(resolved).alias("resolved"), F.lit(overdue).alias("overdue"))
    changes = F.array(change(F.col("opened_on"), 1, 0, 0), change(F.col("resolved_on"), 0, 1, 0),
                      change(F.when(late, F.col("late_on")), 0, 0, 1), change(F.when(late, F.col("resolved_on")), 0, 0, -1))
    per_day = (dated.select("team", F.inline(changes)).filter(F.col("day").isNotNull())
               .groupBy("team", "day").agg(*[F.sum(c).alias(c) for c in ("opened", "resolved", "overdue")]))
    first = per_day.filter("opened > 0").groupBy("team").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # One row per team, so a window over all of them is small.
    spans = first.withColumn("last", F.max("last").over(Window.partitionBy()))
    days = spans.select("team", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(per_day, ["team", "day"], "left").fillna(0, ["opened", "resolved", "overdue"])
            .select("team", "day", "opened", "resolved",
                    F.sum(F.col("opened") - F.col("resolved")).over(so_far).alias("open_end"),
                    F.sum("overdue").over(so_far).alias("overdue")))
