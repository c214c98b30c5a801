"""Sums, percentages and rounding on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions.text import ColumnOrName

# Currency units in one lakh, the unit in which value targets are planned.
LAKH = 100_000

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"
TARGET_SUM_TYPE = "decimal(28,4)"
SHARE_SUM_TYPE = "decimal(28,8)"


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return null_to_zero(F.sum(value))


def to_currency(target_value: Column, scale: int = LAKH) -> Column:
    """Convert a value target from planning units to currency units."""
    return (target_value * scale).cast(TARGET_SUM_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` for a positive decimal denominator, rounded half up to two places.

    Decimal division rounds at its own scale, which could cause a double-rounding error near a tie. Subtracting the
    remainder first makes the division exact.
    """
    scaled = F.abs(numerator) * 20_000 + denominator
    hundredths = (scaled - scaled % (denominator * 2)) / (denominator * 2)
    return (F.when(numerator < 0, -hundredths).otherwise(hundredths) / 100).cast(
        AMOUNT_SUM_TYPE
    )
