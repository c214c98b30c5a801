import csv
from collections import Counter
from datetime import date

import pytest

from salesloom.jobs.reports import audit_reports, land_reports
from salesloom.operators import reports
from salesloom.schemas import MAPPING
from tests.support import (
    SALES_HEADER,
    collect_multiset,
    collect_by_key,
    make_report,
    table,
)

DAY = date(2026, 4, 5)

# Each case pairs the Gross Value, Net Value and Qty cells with the expected standard, monthly and multi-month amounts.
AMOUNTS = [
    ([110, 100, 5], (110, 110, 100)),
    ([0, 0, 5], (0, 5, 5)),
    (["0", "0", 5], (0, 0, 0)),
    (["1,200", "1,100", 5], (1200, 1200, 5)),
    ([None, 100, 5], (5, 100, 100)),
    ([None, None, -5], (-5, None, -5)),
    (["N/A", None, 0], (None, None, None)),
]


@pytest.mark.parametrize(
    ("index", "profile"), list(enumerate(["standard", "monthly", "multi-month"]))
)
def test_each_profile_selects_expected_amount(index, profile):
    header = [
        "Stockist Code",
        None,
        None,
        None,
        None,
        "Bill Date",
        "Gross Value",
        "Net Value",
        "Qty",
    ]
    rows = make_report(
        [],
        [],
        header,
        *[["S", None, None, None, None, DAY, *cells] for cells, _ in AMOUNTS]
    )
    parsed = (
        reports.parse_reports(rows, reports.PROFILES[profile])
        .filter("row_no > 3")
        .orderBy("row_no")
    )
    assert [row.amount for row in parsed.collect()] == [
        amounts[index] for _, amounts in AMOUNTS
    ]


def test_register_profile_reads_amount_only_from_fiftieth_column():
    prefix = ["S", DAY, *[1] * 47]
    rows = make_report(
        [],
        [],
        [],
        ["Stockist Code", "Bill Date"],
        [*prefix, 7],
        [*prefix, None],
        [*prefix, "1,200"],
        prefix,
    )
    parsed = reports.parse_reports(rows, reports.REGISTER_PROFILE).filter("row_no > 4")
    assert collect_by_key(parsed, "row_no", "amount") == {5: 7, 6: 0, 7: None, 8: None}


def test_header_detection_can_match_title_and_misses_header_beyond_scan_limit():
    rows = make_report(["Stockist wise sales"], SALES_HEADER, name="titled")
    rows = rows.union(make_report(*[[]] * 10, SALES_HEADER, name="deep"))
    layouts = reports.detect_report_layouts(
        rows.union(make_report([], SALES_HEADER, name="plain"))
    )
    assert collect_by_key(layouts, "file_name", "header_row", "amount_col") == {
        "titled": (1, None),
        "deep": (None, None),
        "plain": (2, 5),
    }


def test_every_row_lands_as_sale_or_header_or_is_quarantined_with_raw_cells(tmp_path):
    lines = [
        [DAY, " S ", "P", 1, 10],
        [None, 0, ""],
        ["Total", None, None, 1, 10],
        [DAY, "S", "P", 0, "N/A"],
    ]
    landed = land_reports(
        make_report(SALES_HEADER, *lines).union(make_report(["Notes"], name="other")),
        str(tmp_path),
    )
    assert collect_multiset(
        landed.lines, "stockist_code", "period_year", "period_month", "amount"
    ) == Counter([("S", 2026, 1, 10)])
    assert collect_by_key(landed.quarantine, "reject_reason", "cells.text") == {
        "blank": [None, "0", ""],
        "bad_date": ["Total", None, None, "1", "10"],
        "no_amount": ["2026-04-05 00:00:00", "S", "P", "0", "N/A"],
        "no_header": ["Notes"],
    }
    assert landed.parsed.count() == 6


def test_row_with_blank_leading_cells_is_rejected_despite_valid_date_and_amount():
    header = ["No", "Stockist Code", None, None, None, "Bill Date", "Net Value"]
    leading_cells = [
        [0, "", None, 0.0, None],
        [1, 77, None, None, None],
        ["0", None, None, None, None],
    ]
    parsed = reports.parse_reports(
        make_report(header, *[[*cells, DAY, 10] for cells in leading_cells])
    ).filter("row_no > 1")
    assert collect_by_key(
        parsed.selectExpr("*", "size(cells) AS kept"),
        "row_no",
        "status",
        "stockist_code",
        "kept",
    ) == {
        2: ("blank", None, 7),
        3: ("accepted", "77", None),
        4: ("accepted", None, None),
    }


def test_filter_does_not_duplicate_parsing_expressions():
    def count_rlike_in_plan(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    lines = reports.extract_report_lines(
        make_report(SALES_HEADER, [DAY, "S", "P", 1, 10])
    )
    assert (
        count_rlike_in_plan(lines.filter("amount > 0 AND period_year = 2026"))
        == count_rlike_in_plan(lines)
        > 0
    )


def test_audit_lists_files_and_sorts_unmapped_stockists_by_descending_amount(
    spark, tmp_path
):
    stockist_amounts = [("mapped", 60), ("small", 10), (None, 10), ("large", 20)]
    rows = make_report(
        SALES_HEADER,
        *[[DAY, code, "P", 1, amount] for code, amount in stockist_amounts]
    ).union(make_report([], name="empty"))
    coverage_gap = audit_reports(
        rows, table(MAPPING, {"stockist_code": " mapped"}), str(tmp_path)
    )
    assert collect_by_key(coverage_gap, "period_month", "total_amount", "gap_pct") == {
        1: (100, 30),
        None: (100, 30),
    }
    files = spark.read.parquet(str(tmp_path / "files"))
    assert collect_by_key(files, "file_name", "outcome", "accepted_rows") == {
        "report.xlsx": ("loaded", 4),
        "empty": ("no_header", 0),
    }
    part_files = sorted((tmp_path / "missing_stockists").glob("*.csv"))
    unmapped_codes = [
        row["stockist_code"]
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert unmapped_codes == ["large", "small"]


def test_audit_of_empty_input_returns_grand_total_row(tmp_path):
    assert collect_multiset(
        audit_reports(make_report(), table(MAPPING), str(tmp_path))
    ) == Counter([(None, None, 0, 0, 0, 0)])
