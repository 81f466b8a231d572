"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.

Money: prices and costs are cent amounts stored as doubles. Sums are taken as
``decimal`` (exact and independent of row order across tasks) and turned back into
doubles only for rounding and output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A cent amount as an exact decimal."""
    return col(c).cast(MONEY)


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def rnd(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal form of the value, as a double."""
    return F.round(as_double(c), digits)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """100 x num / den, optionally rounded; null when den is 0."""
    value = F.try_divide(as_double(num) * F.lit(100.0), as_double(den))
    return value if digits is None else F.round(value, digits)


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def month_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 12 x years + months."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def quarter_label(c: str | Column) -> Column:
    """'YYYY-Qn' of a date."""
    d = col(c)
    return F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))


def year_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy")


def flag(cond: Column) -> Column:
    """A condition as 0/1, for max/sum aggregation."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def any_flag(cond: Column) -> Column:
    """Aggregate: 1 if any row satisfies the condition, else 0."""
    return F.max(flag(cond))


def is_exactly(c: str | Column, value: str) -> Column:
    """Exact, null-safe text equality (case and spaces matter)."""
    return col(c).eqNullSafe(F.lit(value))


def not_exactly(c: str | Column, value: str) -> Column:
    return ~is_exactly(c, value)
