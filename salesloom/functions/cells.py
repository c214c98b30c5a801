"""Column expressions for spreadsheet rows.

A sheet row is an array of ``struct<kind, text>`` cells, left to right. The kind is ``text``, ``number``, ``date`` or
``empty``. Positions are 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions.text import ColumnOrName, matches, strip

PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
ZERO = r"\A[+-]?(?:0+(?:\.0*)?|\.0+)\z"
NON_ZERO = r"\A(?=.*[1-9])" + PLAIN_DECIMAL
POSITIVE = r"\A(?!-)" + NON_ZERO
YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Number of leading cells checked to detect a blank row.
LEADING_CELLS = 5


def text_at(cells: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the cell text at ``position``, or null if the position is null or out of bounds."""
    return F.try_element_at(cells, position)["text"]


def any_matches(texts: ColumnOrName, pattern: str) -> Column:
    """Return whether any string in the array matches the pattern."""
    return F.exists(texts, lambda text: matches(text, pattern))


def positions_matching(texts: ColumnOrName, pattern: str) -> Column:
    """Return the positions of the strings that match the pattern, in ascending order."""
    return F.array_compact(
        F.transform(
            texts, lambda text, index: F.when(matches(text, pattern), index + 1)
        )
    )


def is_number(cell: Column, pattern: str) -> Column:
    """Return whether a cell is numeric and its text matches the pattern (``ZERO``, ``NON_ZERO`` or ``POSITIVE``)."""
    return cell["kind"].eqNullSafe("number") & matches(strip(cell["text"]), pattern)


def is_blank_row(cells: ColumnOrName) -> Column:
    """Return whether all leading cells are empty or numeric zero, as in spacer and total rows."""
    return ~F.exists(
        F.slice(cells, 1, LEADING_CELLS),
        lambda cell: _has_text(cell) & ~is_number(cell, ZERO),
    )


def has_leading_text(cells: str) -> Column:
    """Return whether any leading cell is non-empty and non-numeric. Rules out blank rows without using a lambda."""
    cell_exprs = [f"get({cells}, {index})" for index in range(LEADING_CELLS)]
    return F.expr(
        " OR ".join(
            f"({cell}.kind != 'number' AND {cell}.text != '')" for cell in cell_exprs
        )
    )


def last_number(cells: ColumnOrName, pattern: str) -> Column:
    """Return the text of the rightmost numeric cell that matches the pattern."""
    return strip(
        text_at(F.filter(cells, lambda cell: is_number(cell, pattern)), F.lit(-1))
    )


def as_code(cell: Column) -> Column:
    """Normalize a code entered as a number: remove a trailing ``.0`` and set the text to null if the value is zero."""
    digits = F.when(
        ~is_number(cell, ZERO), F.regexp_replace(cell["text"], r"\.0*\z", "")
    )
    return F.when(cell["kind"] == "number", cell.withField("text", digits)).otherwise(
        cell
    )


def parse_decimal(text: Column, data_type: str, allow_commas: bool = False) -> Column:
    """Parse digits with an optional sign and decimal point, rounding half up. Invalid input returns null."""
    digits = strip(F.replace(text, F.lit(",")) if allow_commas else text)
    return F.when(matches(digits, PLAIN_DECIMAL), digits.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse the year-month-day prefix of a date or timestamp string. Invalid dates return null."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(matches(date_prefix, YEAR_MONTH_DAY), date_prefix.try_cast("date"))


def _has_text(cell: Column) -> Column:
    return F.coalesce(cell["text"] != "", F.lit(False))
