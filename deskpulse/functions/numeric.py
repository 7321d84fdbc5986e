"""Numeric column helpers: exact rounding, safe ratios and percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, multiplier: int = 1, decimals: int = 2,
                  precision: int = 18) -> Column:
    """multiplier x num / den rounded half up (away from zero) as decimal(precision, decimals).

    Integral num and den are divided with SQL's integral ``div``, so the result is
    exact: no double rounding through an intermediate scale. Null when den is 0.
    """
    scale = 10 ** decimals
    n = num.cast("long")
    d = den.cast("long")
    doubled = F.abs(n) * F.lit(2 * scale * multiplier) + F.abs(d)
    q = F.call_function("div", doubled, F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal({precision},{decimals})"))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def quantile(c: Column | str, p: float, exact: bool = True, accuracy: int = 10000) -> Column:
    """The p-quantile by linear interpolation between closest ranks.

    ``exact=False`` switches to a mergeable sketch (percentile_approx) for groups
    too large to hold their values in one task.
    """
    c = F.col(c) if isinstance(c, str) else c
    if exact:
        return F.percentile(c.cast("double"), F.lit(p))
    return F.percentile_approx(c.cast("double"), F.lit(p), F.lit(accuracy)).cast("double")
