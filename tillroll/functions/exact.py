"""Column helpers shared by the reports.

Money stays in decimals. Ratios are computed with decimal division at a
scale wide enough that rounding the quotient half away from zero gives the
same digits as rounding the exact fraction, and a zero or NULL divisor gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
MONEY = "decimal(38,2)"


def ratio(
    numerator: Column,
    denominator: Column,
    digits: int,
    numerator_scale: int = 2,
    denominator_scale: int = 0,
) -> Column:
    """numerator / denominator rounded half away from zero to ``digits``.

    The operands are cast so that the integer parts keep 22 and 18 digits;
    Spark's decimal division then keeps ``16 - denominator_scale`` fraction
    digits, enough for exact rounding at the small scales used here.
    """
    n = numerator.cast(f"decimal({22 + numerator_scale},{numerator_scale})")
    d = denominator.cast(f"decimal({18 + denominator_scale},{denominator_scale})")
    return F.round(F.try_divide(n, d), digits).cast(f"decimal(38,{digits})")


def percent(part: Column, whole: Column, digits: int) -> Column:
    """100 x part / whole for counts, rounded half away from zero."""
    return ratio(F.lit(100) * part, whole, digits, numerator_scale=0)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column as decimal(38,2); NULL when all inputs are NULL."""
    return F.sum(c).cast(MONEY)


def money_or_zero(c: Column) -> Column:
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month as a date."""
    return F.trunc(F.to_date(c) if isinstance(c, str) else c, "month")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return F.weekday(d) + F.lit(1)


def is_completed(status: str = COMPLETED) -> Column:
    """Status equal to ``status`` exactly: case and trailing spaces matter."""
    return F.col("status") == F.lit(status)


def in_signup_window(event_date: Column, registration_date: Column, days: int) -> Column:
    """event_date in [registration_date, registration_date + days); NULLs never match."""
    return (event_date >= registration_date) & (event_date < F.date_add(registration_date, days))
