"""Ratios with exact decimal rounding, independent of row summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide a decimal by an integer, rounding half away from zero. Return null if the denominator is 0.

    Decimal division rounds its own result, so double rounding would turn 0.0499999 into 0.05 and then 0.1.
    Subtracting the remainder first truncates the quotient to scale + 1 decimal places.
    """
    divisor = F.nullif(denominator, F.lit(0))
    modulus = divisor * F.lit(Decimal(1).scaleb(-scale - 1))
    return F.round((numerator - numerator % modulus) / divisor, scale)


def percent(numerator_col: str, denominator_col: str) -> Column:
    """Compute a percentage to one decimal place, not capped at 100. Return null if the denominator is 0."""
    return rounded_ratio(
        F.col(numerator_col).cast("decimal(20,0)") * 100, F.col(denominator_col), 1
    ).cast("double")


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows that satisfy the condition, treating null as false."""
    return F.count_if(condition) / F.count("*")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
