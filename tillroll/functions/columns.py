"""Reusable column expressions.

All helpers return ``Column`` objects built from built-in Spark functions, so
they stay inside whole-stage code generation. Where a result feeds a threshold
(``> 0``, ``<= 1.05``) or a rank, it is computed from exact integer or decimal
sums followed by a single division, which makes it independent of row order and
of how Spark splits the work across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide decimal used to sum integer measures without overflow (ANSI mode raises
# on long overflow) and without rounding.
EXACT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(date: str | Column) -> Column:
    """ISO week-year * 100 + ISO week number (weeks start on Monday).

    ``year(d) * 100 + weekofyear(d)`` is wrong around New Year, e.g.
    2021-01-03 belongs to 202053, so the ISO week-year is used.
    """
    d = _col(date)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def iso_monday(year_week: str | Column) -> Column:
    """Monday of an ISO week given as ``yyyyww``."""
    yw = _col(year_week)
    # Monday of ISO week 1 is the Monday on or before 4 January.
    jan4 = F.make_date((yw / 100).cast("int"), F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), ((yw % 100).cast("int") - 1) * 7)


def iso_weekday(date: str | Column) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def count_true(pred: Column) -> Column:
    """Number of rows where ``pred`` is true (NULL counts as false); 0 on empty input."""
    return F.count_if(pred)


def sum_true(pred: Column) -> Column:
    """SQL ``SUM(pred)``: like ``count_true`` but NULL on empty or all-NULL input."""
    return F.sum(pred.cast("int")).cast("bigint")


def avg_if(pred: Column, value: str | Column) -> Column:
    """Mean of ``value`` over rows where ``pred`` holds (NULL values skipped)."""
    return F.avg(F.when(pred, _col(value)))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(value, places).cast("double")


def ratio_rounded(num: Column, den: Column, places: int, scale: float = 1) -> Column:
    """``scale * num / den`` rounded half away from zero, computed in decimal.

    NULL when ``den`` is 0 or NULL. Operands are narrow decimals so the quotient
    keeps 18 decimal places (a ``decimal(38,0)`` quotient keeps only 6, and
    rounding twice can move a value such as 0.27294 to 0.2730); values that sit
    exactly on a rounding boundary (1/8 = 0.125) round as written.
    """
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    if scale != 1:
        q = q * F.lit(int(scale))
    return F.round(q, places).cast("double")


def pct(pred: Column, total: Column | None = None, places: int = 2) -> Column:
    """``100 * count(pred) / total`` rounded; ``total`` defaults to ``count(*)``."""
    tot = F.count(F.lit(1)) if total is None else total
    return ratio_rounded(count_true(pred), tot, places, scale=100)


def exact_mean(value: str | Column, places: int | None = None) -> Column:
    """Mean of an integer column from an exact decimal sum and a count.

    With ``places`` it is rounded half away from zero; otherwise it is returned
    as a double from one correctly rounded division.
    """
    v = _col(value)
    s = F.sum(v.cast(EXACT))
    n = F.count(v)
    if places is None:
        return F.try_divide(s.cast("double"), n.cast("double"))
    # decimal(22,0) / decimal(16,0) keeps 16 decimal places before rounding.
    return F.round(F.try_divide(s.cast("decimal(22,0)"), n.cast("decimal(16,0)")), places).cast(
        "double"
    )


def moments_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares.

    ``s1`` and ``s2`` must be exact (decimal) sums. The variance numerator
    ``n * s2 - s1^2`` is then exact, so a constant series gives exactly 0 and
    the result does not depend on summation order. NULL below two values.
    """
    num = n.cast(EXACT) * s2 - s1 * s1
    var = F.try_divide(num.cast("double"), (n * (n - 1)).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def stable_avg(value: str | Column, scale: int = 10) -> Column:
    """Mean of a double column that does not depend on summation order.

    Each value is first fixed to ``scale`` decimal places, the decimals are
    summed exactly and divided once. Partial aggregates from different tasks
    then always combine to the same bits, so signs (``lift > 0``) and rank ties
    are stable across partitionings.
    """
    v = _col(value)
    s = F.sum(v.cast(f"decimal(38,{scale})"))
    return F.try_divide(s, F.count(v).cast("decimal(20,0)")).cast("double")
