"""Exact money and ratio arithmetic with half-to-even rounding.

Money stays DECIMAL until the output edge; ratios are divided as decimals so
that half-even rounding sees the exact quotient, then become DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(18,2)"


def money_sum(col: Column | str) -> Column:
    """Exact sum of a DECIMAL(12,2) column, typed like the bucket tables."""
    return F.sum(col).cast(MONEY_SUM)


def money_double(amount: Column) -> Column:
    """Round an exact amount half to even to 2 decimals and hand it out as DOUBLE."""
    return F.bround(amount, 2).cast("double")


def ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half to even to `scale` decimals; NULL when den is 0 or NULL.

    Both sides are widened to DECIMAL(20,0) so the quotient keeps 18 exact
    decimals before the final rounding step.
    """
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    return F.when(d != 0, F.bround(n / d, scale)).cast("double")


def money_ratio(amount: Column, count: Column, scale: int = 2) -> Column:
    """Exact amount / count (e.g. average order value), half-even, as DOUBLE."""
    a = amount.cast("decimal(28,2)")
    return F.when(count != 0, F.bround(a / count.cast("decimal(20,0)"), scale)).cast("double")


def plain_ratio(num: Column, den: Column) -> Column:
    """Unrounded num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def double_half_even(value: Column, scale: int) -> Column:
    """Half-even rounding of a DOUBLE at `scale` decimals."""
    return F.bround(value, scale)
