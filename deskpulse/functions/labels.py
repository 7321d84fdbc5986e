"""Column expressions for labels: priorities, shifts, SLA limits and placeholders.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse import config

# Lower-case accented letters and their plain forms, for folding composed accents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: str | Column) -> Column:
    """Lower-case and strip accents, whether they are composed or decomposed."""
    lowered = F.lower(col_(c))
    return F.regexp_replace(F.translate(lowered, _ACCENTED, _PLAIN), r"\p{M}", "")


def sla_limit_hours(priority: str | Column, limits: dict[str, float] | None = None) -> Column:
    """SLA limit in hours for an exact priority text; null for any other text."""
    limits = limits or config.SLA_LIMIT_HOURS
    expr = None
    p = col_(priority)
    for text, hours in limits.items():
        expr = (F.when(p == text, F.lit(float(hours))) if expr is None
                else expr.when(p == text, F.lit(float(hours))))
    return expr


def shift_of(ts: str | Column, shifts=config.SHIFTS) -> Column:
    """Name of the six-hour shift an instant falls in."""
    hour = F.hour(col_(ts))
    ordered = sorted(shifts, key=lambda s: s[1], reverse=True)
    expr = None
    for name, start in ordered:
        expr = (F.when(hour >= start, F.lit(name)) if expr is None
                else expr.when(hour >= start, F.lit(name)))
    return F.when(col_(ts).isNotNull(), expr)


def shift_order(shift: str | Column, shifts=config.SHIFTS) -> Column:
    """Ordinal of a shift name (0 for the first shift of the day)."""
    s = col_(shift)
    expr = None
    for i, (name, _) in enumerate(shifts):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr


def priority_short(priority: str | Column) -> Column:
    """Map free priority text to P1-P5.

    After trimming and folding accents and case: a leading digit 1-5, optionally
    preceded by 'p', gives that level; else a level word inside the text; else the
    trimmed text itself. Null becomes '-'.
    """
    raw = col_(priority)
    folded = F.trim(fold_accents(raw))
    digit = F.regexp_extract(folded, r"^p?\s*([1-5])", 1)
    return (
        F.when(raw.isNull(), F.lit("-"))
        .when(digit != "", F.concat(F.lit("P"), digit))
        .when(folded.contains("critica"), F.lit("P1"))
        .when(folded.contains("alta"), F.lit("P2"))
        .when(folded.contains("media"), F.lit("P3"))
        .when(folded.contains("muito baixa"), F.lit("P5"))
        .when(folded.contains("baixa"), F.lit("P4"))
        .otherwise(F.trim(raw))
    )


def priority_number(priority: str | Column) -> Column:
    """Leading digit of the priority text as an int, null when it does not start with one."""
    digit = F.regexp_extract(col_(priority), r"^([0-9])", 1)
    return F.when(digit != "", digit.cast("int"))


def clean_dimension(c: str | Column, placeholders=config.PLACEHOLDER_VALUES) -> Column:
    """Trimmed value, null when empty or a placeholder such as 'nan' or 'sem_grupo'."""
    trimmed = F.trim(col_(c))
    return F.when(
        (trimmed == "") | F.lower(trimmed).isin(list(placeholders)), F.lit(None)
    ).otherwise(trimmed)


def is_auto(status: str | Column) -> Column:
    """True when the ticket closed without human action."""
    return col_(status).isin(list(config.AUTO_STATUSES))


def is_closed_status(status: str | Column) -> Column:
    return col_(status).isin(list(config.CLOSED_STATUSES))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours of wall time from start to end, as a double, in any session time zone."""
    between = col_(end).cast("timestamp_ntz") - col_(start).cast("timestamp_ntz")
    return between.cast("interval second").cast("decimal(24,6)").cast("double") / F.lit(3600.0)
