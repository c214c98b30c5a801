"""Parse raw sales reports with varying layouts into one typed table of sales lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions import cells
from salesloom.functions.fiscal import PERIOD_COLUMNS, fiscal_month, fiscal_year
from salesloom.functions.money import AMOUNT_TYPE, AMOUNT_SUM_TYPE, total
from salesloom.functions.text import (
    contains_any_pattern,
    stripped_equals_pattern,
    strip_to_null,
)
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.operators.layouts import ColumnLocator, detect_headers, resolve_columns
from salesloom.sources.scratch import materialize

TEXT_FIELDS = (
    "distributor_code",
    "stockist_code",
    "stockist_name",
    "hq_code",
    "hq_name",
    "raw_product_code",
)
LINE_COLUMNS = ("bill_date", *PERIOD_COLUMNS, *TEXT_FIELDS, "quantity", "amount")
# Optional report fields that audits do not need. They are read only if the profile defines locators for them.
PRINTED_FIELDS = ("mr_emp_id", "mr_name", "raw_product_name")
LINE_STATUSES = ("accepted", "blank", "bad_date", "no_amount")
BELOW_HEADER = "row_no > header_row"

# Lines loaded into the sales table are rounded individually; audits round only their totals.
UNROUNDED_TYPE = "decimal(28,10)"


@dataclass(frozen=True)
class ReportProfile:
    """Parsing configuration for one family of reports.

    A line's amount is the first cell under ``amount`` that contains a valid number. Otherwise it is the line's last
    number that matches ``fallback``, if the profile has one.
    """

    header_rows: range
    header_marks: tuple[ColumnLocator, ...]
    fields: Mapping[str, ColumnLocator]
    amount: tuple[ColumnLocator, ...]
    fallback: str | None = None
    allow_commas: bool = False
    skip_zeros: bool = False
    empty_is_zero: bool = False
    needs_date: bool = True
    amount_type: str = UNROUNDED_TYPE

    @property
    def text_fields(self) -> tuple[str, ...]:
        return (*TEXT_FIELDS, *(name for name in PRINTED_FIELDS if name in self.fields))


# The exact column headers used by the depots' billing systems.
_EXACT_FIELDS = {
    "stockist_code": ColumnLocator(
        stripped_equals_pattern("Stockist Code"), pick="last"
    ),
    "stockist_name": ColumnLocator(
        stripped_equals_pattern("Stockist Name"), pick="last"
    ),
    "hq_code": ColumnLocator(stripped_equals_pattern("HQ Code"), pick="last"),
    "hq_name": ColumnLocator(stripped_equals_pattern("HQ"), pick="last"),
    "distributor_code": ColumnLocator(
        stripped_equals_pattern("Distributor Code"), pick="last"
    ),
}

# Generic layout: columns are matched by keyword, and the amount comes from the leftmost matching column.
STANDARD_PROFILE = ReportProfile(
    header_rows=range(1, 11),
    header_marks=(
        ColumnLocator(contains_any_pattern("stockist", "bill date", "billno")),
    ),
    fields={
        "date": ColumnLocator(contains_any_pattern("date")),
        "stockist_code": ColumnLocator(
            contains_any_pattern("stockist code", "stockist_code")
        ),
        "stockist_name": ColumnLocator(
            contains_any_pattern("stockist name", "stockist_name")
        ),
        "hq_code": ColumnLocator(contains_any_pattern("hq code", "hq_code")),
        "hq_name": ColumnLocator(
            contains_any_pattern("hq name")
            + "|"
            + stripped_equals_pattern("hq", ignore_case=True)
        ),
        "distributor_code": ColumnLocator(
            contains_any_pattern("distributor code", "distributor_code")
        ),
        "raw_product_code": ColumnLocator(
            contains_any_pattern("product code", "product_code")
        ),
        "quantity": ColumnLocator(contains_any_pattern("qty", "quantity")),
    },
    amount=(ColumnLocator(contains_any_pattern("net amt", "amount", "value")),),
    fallback=cells.NON_ZERO,
    allow_commas=True,
    amount_type=AMOUNT_TYPE,
)

# The standard profile plus the reported rep and product name, for lines that will be stored.
EXTENDED_PROFILE = replace(
    STANDARD_PROFILE,
    fields={
        **STANDARD_PROFILE.fields,
        "mr_emp_id": ColumnLocator(contains_any_pattern("mr code")),
        "mr_name": ColumnLocator(contains_any_pattern("mr name")),
        "raw_product_name": ColumnLocator(contains_any_pattern("product name")),
    },
)

# One report per month: amount columns are tried from left to right.
MONTHLY_PROFILE = ReportProfile(
    header_rows=range(1, 11),
    header_marks=(
        ColumnLocator(
            contains_any_pattern("stockist", "bill date", "distributor code")
        ),
    ),
    fields={
        "date": ColumnLocator(
            contains_any_pattern("bill date")
            + "|"
            + stripped_equals_pattern("date", ignore_case=True)
        ),
        **_EXACT_FIELDS,
    },
    amount=(ColumnLocator(contains_any_pattern("amount", "value", "net"), pick="all"),),
    fallback=cells.POSITIVE,
    allow_commas=True,
    skip_zeros=True,
)

# The fixed layout that spans several months: amount columns are tried from the most to the least specific keyword.
MULTI_MONTH_PROFILE = ReportProfile(
    header_rows=range(3, 4),
    header_marks=(ColumnLocator(stripped_equals_pattern("Bill Date"), position=6),),
    fields={"date": ColumnLocator(position=6), **_EXACT_FIELDS},
    amount=tuple(
        ColumnLocator(contains_any_pattern(keyword), pick="all")
        for keyword in ("net value", "net amt", "amount", "value", "net")
    ),
    fallback=cells.NON_ZERO,
    skip_zeros=True,
)

# The wide sales register, whose net value is always the 50th cell.
REGISTER_PROFILE = ReportProfile(
    header_rows=range(3, 5),
    header_marks=(
        ColumnLocator(contains_any_pattern("stockist code")),
        ColumnLocator(contains_any_pattern("bill date")),
    ),
    fields={
        "date": ColumnLocator(contains_any_pattern("bill date")),
        "stockist_code": ColumnLocator(contains_any_pattern("stockist code")),
    },
    amount=(ColumnLocator(position=50),),
    empty_is_zero=True,
)
UNDATED_REGISTER_PROFILE = replace(REGISTER_PROFILE, needs_date=False)

PROFILES = {
    "standard": STANDARD_PROFILE,
    "monthly": MONTHLY_PROFILE,
    "multi-month": MULTI_MONTH_PROFILE,
    "register": REGISTER_PROFILE,
}


def detect_report_layouts(
    raw_rows: DataFrame, profile: ReportProfile = STANDARD_PROFILE
) -> DataFrame:
    """Detect each file's header row and column positions; all are null for a file without a header."""
    layouts = (
        _detect_layouts(raw_rows, profile)
        .withColumn("amount_col", F.get("amount_cols", 0))
        .drop("amount_cols")
    )
    return raw_rows.select("file_name").distinct().join(layouts, "file_name", "left")


def parse_reports(
    raw_rows: DataFrame, profile: ReportProfile = STANDARD_PROFILE
) -> DataFrame:
    """Assign a ``status`` to every sheet row, and populate ``LINE_COLUMNS`` for accepted rows.

    The status is ``no_header`` in a file without a header, ``heading`` up to and including the header row, and one of
    ``LINE_STATUSES`` below it. Rows that are not accepted keep their ``cells``. ``amount_guessed`` flags fallback amounts.
    """
    return _parse(_with_layouts(raw_rows, profile), profile)


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that were accepted as sales lines."""
    optional_fields = [name for name in PRINTED_FIELDS if name in parsed.columns]
    return parsed.filter(F.col("status") == "accepted").select(
        "file_name", "row_no", *LINE_COLUMNS, *optional_fields
    )


def extract_report_lines(
    raw_rows: DataFrame, profile: ReportProfile = STANDARD_PROFILE
) -> DataFrame:
    """Parse raw reports and return only the accepted sales lines."""
    return get_accepted_lines(
        _parse(_with_layouts(raw_rows, profile).filter(BELOW_HEADER), profile)
    )


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return failed lines and rows from files without a header, with their raw cells for review."""
    return project(
        parsed.filter(is_rejected()),
        "file_name",
        "row_no",
        reject_reason="status",
        cells="cells",
    )


def is_rejected() -> Column:
    """Return a predicate that matches the parsed rows to quarantine."""
    return ~F.col("status").isin("accepted", "heading")


def build_ingest_audit(parsed: DataFrame) -> DataFrame:
    """Summarize each file's load outcome, row counts by status, fallback count, total amount and bill date range."""
    outcome = (
        F.when(F.bool_or(F.col("status") == "no_header"), "no_header")
        .when(F.count("amount") == 0, "no_lines")
        .otherwise("loaded")
    )
    return summarize(
        parsed,
        ["file_name"],
        outcome=outcome,
        total_rows=F.count("*"),
        **{
            f"{status}_rows": F.count_if(F.col("status") == status)
            for status in LINE_STATUSES
        },
        fallback_rows=F.count_if("amount_guessed"),
        total_amount=total("amount").cast(AMOUNT_SUM_TYPE),
        first_bill_date=F.min("bill_date"),
        last_bill_date=F.max("bill_date"),
    )


def _detect_layouts(raw_rows: DataFrame, profile: ReportProfile) -> DataFrame:
    headers = resolve_columns(
        detect_headers(raw_rows, profile.header_rows, profile.header_marks),
        profile.fields,
    )
    amount_positions = F.array_distinct(
        F.concat(*[locator.positions_in("headings") for locator in profile.amount])
    )
    return headers.withColumn("amount_cols", amount_positions).drop("headings")


def _with_layouts(raw_rows: DataFrame, profile: ReportProfile) -> DataFrame:
    # Materializing gives Spark the size of the layouts, so it can broadcast a small set and not shuffle the wide rows.
    return skew_safe_join(
        raw_rows,
        materialize(_detect_layouts(raw_rows, profile), "layouts"),
        ["file_name"],
        "left",
    )


def _parse(rows_with_layouts: DataFrame, profile: ReportProfile) -> DataFrame:
    valid_amounts = F.array_compact(
        F.transform("amount_cols", lambda position: _amount_at(position, profile))
    )
    fallback_amount = F.when(
        F.expr(BELOW_HEADER),
        cells.last_number("cells", profile.fallback) if profile.fallback else None,
    )
    status = (
        F.when(F.isnull("header_row"), "no_header")
        .when(~F.expr(BELOW_HEADER), "heading")
        .when(cells.is_blank_row("cells"), "blank")
        .when(F.isnull("bill_date") & profile.needs_date, "bad_date")
        .when(F.isnull("amount"), "no_amount")
        .otherwise("accepted")
    )
    extracted = _extract_fields(rows_with_layouts, profile).withColumn(
        "stated", F.coalesce("first_amount", F.get(valid_amounts, 0))
    )
    rows_with_amount = extracted.withColumn(
        "amount", F.coalesce("stated", fallback_amount.try_cast(profile.amount_type))
    )
    # The generator blocks predicate pushdown, which would copy the parsing expressions into each downstream filter.
    parsed_columns = F.inline(
        F.array(F.struct(status.alias("status"), "bill_date", "stated", "amount"))
    )
    line_columns = {
        "bill_date": F.col("bill_date"),
        "period_year": fiscal_year("bill_date"),
        "period_month": fiscal_month("bill_date"),
        **{name: strip_to_null(F.col(name)) for name in profile.text_fields},
        "quantity": cells.parse_decimal(
            F.col("quantity"), AMOUNT_TYPE, allow_commas=True
        ),
        "amount": F.col("amount"),
        "amount_guessed": F.isnull("stated"),
    }
    is_accepted = F.col("status") == "accepted"
    return project(
        rows_with_amount.select(
            "file_name",
            "row_no",
            "cells",
            *profile.text_fields,
            "quantity",
            parsed_columns,
        ),
        *("file_name", "row_no", "status"),
        **{name: F.when(is_accepted, value) for name, value in line_columns.items()},
        cells=F.when(~is_accepted, F.col("cells")),
    )


def _extract_fields(rows_with_layouts: DataFrame, profile: ReportProfile) -> DataFrame:
    """Extract ``bill_date``, ``first_amount`` and the text fields. Only rows that need more parsing keep ``cells``.

    Searching a row requires a lambda, and Spark must copy the whole row out of the Parquet batch to run one. Accessing
    cells by position needs no copy, so well-formed lines drop their ``cells`` before any search runs.
    """

    def get_field_text(name: str) -> Column:
        return (
            cells.text_at("cells", f"{name}_col")
            if name in profile.fields
            else F.lit(None).cast("string")
        )

    extracted = project(
        rows_with_layouts,
        *("file_name", "row_no", "header_row", "amount_cols", "cells"),
        bill_date=cells.parse_date(get_field_text("date")),
        first_amount=_amount_at(F.get("amount_cols", 0), profile),
        **{name: get_field_text(name) for name in (*profile.text_fields, "quantity")},
    )
    is_complete = F.expr(
        f"{BELOW_HEADER} AND bill_date IS NOT NULL AND first_amount IS NOT NULL"
    )
    is_well_formed = is_complete & cells.has_leading_text("cells")
    return extracted.withColumn(
        "cells", F.when(is_well_formed, None).otherwise(F.col("cells"))
    )


def _amount_at(position: Column, profile: ReportProfile) -> Column:
    """Parse the cell at ``position`` as an amount; null if it is not valid under the profile."""
    cell = F.try_element_at("cells", position)
    text = cell["text"]
    if profile.skip_zeros:
        text = F.when(~cells.is_number(cell, cells.ZERO), text)
    if profile.empty_is_zero:
        text = F.when(
            position <= F.size("cells"), F.coalesce(strip_to_null(text), F.lit("0"))
        )
    return cells.parse_decimal(text, profile.amount_type, profile.allow_commas)
