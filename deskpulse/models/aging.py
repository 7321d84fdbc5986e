"""Breach risk of open tickets, which rises while they stay open.

The model is a table of closing rates: how many tickets close per unit of time spent open,
for each part of the SLA limit. A ticket's risk is the chance to get through the parts
still ahead of it without being closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import hours_between, sla_limit_hours
from deskpulse.operators.measures import _date, _ts

#: Ends of the parts into which the SLA limit is cut; most tickets close early.
PARTS = (0.0, 1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 1.0)
#: From the broadest groups to the narrowest; each leans on the one before.
GROUPS = (["priority"], ["priority", "opened_by"], ["priority", "opened_by", "team"], ["priority", "opened_by", "team", "category"])
_SPANS = list(zip(PARTS[:-1], PARTS[1:], strict=True))


def eligible_tickets(clean: DataFrame) -> DataFrame:
    """Tickets that count for the SLA and have a limit, in hours."""
    return clean.filter(F.col("sla_eligible") == "SIM").withColumn("limit_h", sla_limit_hours("priority").cast("int")).filter("limit_h is not null")


def closing_rates(tickets: DataFrame, known_at: dt.date, lean: float = 20.0) -> DataFrame:
    """Closing rates per part of the limit (``rates``) for each group of ``GROUPS[-1]``.

    Only what was known when the day ``known_at`` began counts: tickets opened before, as closed
    if they were by then, else as open until then. A group's rates lean on those of the broader group
    as if it had seen ``lean`` tickets more that behave like them.
    """
    end = _ts(known_at)
    closed = F.coalesce(F.col("resolved_at") < end, F.lit(False))
    age = F.greatest(F.lit(0.0), hours_between(F.col("opened_at"), F.when(closed, F.col("resolved_at")).otherwise(end)) / F.col("limit_h"))
    seen = tickets.filter(F.col("opened_at") < end).select(*GROUPS[-1], age.alias("_age"), closed.alias("_closed"))
    sums = []
    for k, (start, stop) in enumerate(_SPANS):
        sums += [F.sum(F.greatest(F.lit(0.0), F.least("_age", F.lit(stop)) - start)).alias(f"_open{k}"),
                 F.count_if(F.col("_closed") & (F.col("_age") >= start) & (F.col("_age") < stop)).alias(f"_closed{k}")]
    names = [f"_{what}{k}" for k in range(len(_SPANS)) for what in ("open", "closed")]
    counts = seen.groupBy(*GROUPS[-1]).agg(*sums)
    rates = None
    for group in GROUPS:
        found = counts.groupBy(*group).agg(*[F.sum(c).alias(c) for c in names])
        if rates is None:
            own = [(F.col(f"_closed{k}") + 1.0) / (F.col(f"_open{k}") + stop - start) for k, (start, stop) in enumerate(_SPANS)]
            rates = found.select(*group, F.array(*own).alias("rates"))
            continue
        own = [(F.col(f"_closed{k}") + lean * (stop - start) * F.col("rates")[k]) / (F.col(f"_open{k}") + lean * (stop - start))
               for k, (start, stop) in enumerate(_SPANS)]
        broader = rates.toDF(*[f"_b_{c}" for c in rates.columns[:-1]], "rates")
        same = [found[c].eqNullSafe(broader[f"_b_{c}"]) for c in rates.columns[:-1]]
        rates = found.join(broader, same).select(*group, F.array(*own).alias("rates"))
    return rates


def breach_chance(age: Column, rates: Column) -> Column:
    """Chance that a ticket open for ``age`` limits is still open when the limit passes."""
    ahead = sum(F.greatest(F.lit(0.0), stop - F.greatest(age, F.lit(start))) * rates[k] for k, (start, stop) in enumerate(_SPANS))
    return F.when(age >= 1, 1.0).otherwise(F.exp(-ahead))


def rescore_open_tickets(clean: DataFrame, ref: dt.date | str = config.DEFAULT_REF) -> DataFrame:
    """Breach risk of each ticket open at each full hour of ``ref``.

    Returns ``as_of``, ``ticket_id``, ``age_h``, ``limit_h`` and ``probability``. A group that
    no earlier ticket belongs to takes the rates of the broadest group that has any; if none
    has, the rates are those of one closing ticket per limit.
    """
    day = _date(ref)
    tickets = eligible_tickets(clean)
    rates = closing_rates(tickets, day)
    hours = F.sequence(_ts(day), _ts(day) + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    still = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("as_of"))
    open_ = (tickets.filter((F.col("opened_at") < _ts(day + dt.timedelta(days=1))) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > _ts(day))))
             .select("ticket_id", "opened_at", "resolved_at", "limit_h", *GROUPS[-1], F.explode(hours).alias("as_of"))
             .filter((F.col("opened_at") <= F.col("as_of")) & still))
    # A group unseen before the day falls back on the mean rates of its priority.
    broad = rates.groupBy("priority").agg(F.array(*[F.avg(F.col("rates")[k]) for k in range(len(_SPANS))]).alias("_broad"))
    known = rates.toDF(*[f"_r_{c}" for c in GROUPS[-1]], "rates")
    same = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in GROUPS[-1]]
    age_h = hours_between("opened_at", "as_of")
    used = F.coalesce("rates", "_broad", F.array(*[F.lit(1.0)] * len(_SPANS)))
    return (open_.join(known, same, "left").join(broad, "priority", "left")
            .select("as_of", "ticket_id", age_h.alias("age_h"), "limit_h", breach_chance(age_h / F.col("limit_h"), used).alias("probability")))
