"""Column expressions for the April-to-March fiscal calendar and upload timestamps.

Fiscal month 1 is April, and a fiscal year is named after the calendar year in which it starts. Stored targets are the
exception: they pair the fiscal month with the *calendar* year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions.text import ColumnOrName

PERIOD_COLUMNS = ("period_year", "period_month")

# Month names as the target sheets spell them, in fiscal order.
MONTH_NAMES = (
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
    "JAN",
    "FEB",
    "MARCH",
)
FISCAL_JANUARY = 10
YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year of a date."""
    return F.year(F.add_months(day, -3))


def fiscal_month(day: ColumnOrName) -> Column:
    """Return the fiscal month of a date."""
    return F.month(F.add_months(day, -3))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a month label, e.g. ``Jan-27``."""
    return F.date_format(day, "MMM-yy")


def target_fiscal_year() -> Column:
    """Return the fiscal year of a stored target row, or null if its year or month is null."""
    return F.col("year") - (F.col("month_num") >= FISCAL_JANUARY).cast("int")


def target_period() -> dict[str, Column]:
    """Return the period columns used to join stored targets to sales."""
    return {"period_year": target_fiscal_year(), "period_month": F.col("month_num")}


def has_period() -> Column:
    """Return whether both the period year and month are non-null."""
    return F.isnotnull("period_year") & F.isnotnull("period_month")


def has_valid_period() -> Column:
    """Return whether the period year is non-null and the month is between 1 and 12."""
    return F.isnotnull("period_year") & F.col("period_month").between(1, 12)


def in_periods(years: list[int], months: range = range(1, 13)) -> Column:
    """Build a filter on the given fiscal years and months that supports partition pruning."""
    return F.col("period_year").isin(years) & F.col("period_month").isin(list(months))


def period_sort_order() -> list[Column]:
    """Return ascending period sort keys, with nulls last so that total rows follow their months."""
    return [F.asc_nulls_last(name) for name in PERIOD_COLUMNS]


def period_index() -> Column:
    """Convert the period to a month index, so that consecutive months differ by one across year boundaries."""
    return F.col("period_year").cast("long") * 12 + F.col("period_month") - 1


def since_year_one(stamp: str) -> Column:
    """Return the interval from 0001-01-01 to a ``TIMESTAMP_NTZ`` value."""
    return F.expr(f"{stamp} - {YEAR_ONE}")


def upload_minute(stamp: str = "uploaded_at") -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` value to the minute, which identifies an upload.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    return F.expr(YEAR_ONE) + since_year_one(stamp).cast("interval minute")


def upload_group_id(stamp: str) -> Column:
    """The name of a stamp's upload, like ``2026-05-03 14:07``."""
    return F.substring(F.col(stamp).cast("string"), 1, 16)
