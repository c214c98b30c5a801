"""Detect the header row and column positions in sheets whose layout varies between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import any_matches, positions_matching
from salesloom.functions.text import matches
from salesloom.operators.keyed import first_per_key, project


@dataclass(frozen=True)
class ColumnLocator:
    """Locates a column by heading pattern, fixed position, or both.

    ``pick`` chooses among several matching headings.
    """

    pattern: str | None = None
    position: int | None = None
    pick: Literal["first", "last", "all"] = "first"

    def occurs_in(self, headings_col: str) -> Column:
        if self.pattern is None:
            return F.lit(True)
        if self.position is None:
            return any_matches(headings_col, self.pattern)
        return matches(F.get(headings_col, self.position - 1), self.pattern)

    def positions_in(self, headings_col: str) -> Column:
        """Return the selected 1-based positions, or an empty array if nothing matches."""
        if self.position is not None:
            return F.array_compact(
                F.array(F.when(self.occurs_in(headings_col), self.position))
            )
        positions = positions_matching(headings_col, self.pattern)
        return (
            positions
            if self.pick == "all"
            else F.slice(positions, 1 if self.pick == "first" else -1, 1)
        )

    def position_in(self, headings_col: str) -> Column:
        """Return the first selected position, or null if nothing matches."""
        return F.get(self.positions_in(headings_col), 0)


def detect_headers(
    df: DataFrame, row_range: range, required_columns: Sequence[ColumnLocator] = ()
) -> DataFrame:
    """Return each file's ``header_row`` and ``headings``: the first row in ``row_range`` with all required columns."""
    rows_in_range = df.filter(F.col("row_no").between(row_range[0], row_range[-1]))
    candidates = project(
        rows_in_range, "file_name", header_row="row_no", headings="cells.text"
    )
    has_required_columns = reduce(
        and_,
        [locator.occurs_in("headings") for locator in required_columns],
        F.lit(True),
    )
    return first_per_key(
        candidates.filter(has_required_columns), ["file_name"], "header_row"
    )


def resolve_columns(
    headers: DataFrame, fields: Mapping[str, ColumnLocator]
) -> DataFrame:
    """Add each field's position as ``<field>_col``. Headings are matched once per file, not once per row."""
    return headers.withColumns(
        {
            f"{name}_col": locator.position_in("headings")
            for name, locator in fields.items()
        }
    )
