"""Test null, zero and tie handling in the audit and report queries against small, hand-computed examples."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesloom.plans.catalog import QUERIES
from salesloom.schemas import REP_SLOTS, TABLES
from tests.support import (
    SALES_HEADER,
    make_arrow_table,
    collect_multiset,
    make_cell,
    parse_timestamp,
)

# E1 is the hierarchy root. C1 and C2 form a reporting cycle, so they are disconnected from it.
MANAGERS = {"E1": None, "M": "E1", "R1": "M", "R2": "M", "C1": "C2", "C2": "C1"}
PEOPLE = [
    {"emp_id": emp_id, "manager_emp_id": manager_id}
    for emp_id, manager_id in MANAGERS.items()
]


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a query on the given tables. ``employees`` defaults to ``PEOPLE``; all other tables default to empty."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> Counter:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, spec in TABLES.items():
            table_rows = ({"employees": PEOPLE} | tables).get(name, [])
            pq.write_table(
                make_arrow_table(spec, table_rows), data_dir / f"{name}.parquet"
            )
        return collect_multiset(QUERIES[query_name](spark, str(data_dir)), *columns)

    return run_query


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def make_sale(code: str | None, amount, month: int | None = 1, **overrides) -> dict:
    return {
        "stockist_code": code,
        "amount": amount,
        "period_year": 2026,
        "period_month": month,
    } | overrides


def make_mapping_row(code: str | None, *reps: str | None, **overrides) -> dict:
    return {"stockist_code": code} | dict(zip(REP_SLOTS, reps)) | overrides


def target(emp_id: str | None, value, month: int | None = 1, **overrides) -> dict:
    return {
        "emp_id": emp_id,
        "val_target_per_be": value,
        "year": 2026,
        "month_num": month,
    } | overrides


def stock(scope: str, opening, secondary=None, month: int = 1, **overrides) -> dict:
    period = {"period_year": 2026, "period_month": month}
    return (
        period
        | {
            "scope_emp_id": scope,
            "opening_units": opening,
            "secondary_units": secondary,
        }
        | overrides
    )


def sheet(*sheet_rows: list) -> list[dict]:
    return [
        {"file_name": "report", "cells": [make_cell(value) for value in row]}
        for row in sheet_rows
    ]


GAP_TABLES = {
    "stockist_mapping": [make_mapping_row(" A"), make_mapping_row("A")],
    "primary_sales": [
        *(
            make_sale("A\t", 60),
            make_sale("a", 15),
            make_sale("B", 15),
            make_sale(None, 10),
            make_sale("C", None),
        ),
        *(
            make_sale("A", 5, month=2),
            make_sale("B", -5, month=2),
            make_sale("B", -20, month=3),
        ),
        *(make_sale("B", 99, month=0), make_sale("B", 99, month=None)),
    ],
}


def test_coverage_gap_skips_zero_total_months_and_reports_zero_pct_for_negative_totals(
    ask,
):
    assert ask("coverage_gap_by_month", **GAP_TABLES) == rows(
        (2026, 1, 100, 60, 40, 40),
        (2026, 3, -20, 0, -20, 0),
        (2026, None, 80, 60, 20, 25),
    )


def test_missing_stockists_break_ties_by_code_point_and_include_blank_code(ask):
    columns = ("period_month", "position", "stockist_code", "amount")
    assert ask("missing_stockists_by_month", *columns, **GAP_TABLES) == rows(
        (1, 1, "B", 15),
        (1, 2, "a", 15),
        (1, 3, "", 10),
        (1, 4, "C", 0),
        (3, 1, "B", -20),
    )


def test_master_lookup_uses_last_row_per_stockist(ask):
    master = [
        {"stockist_code": "B", "be_id_1": "first"},
        {"stockist_code": " B "},
        {"stockist_code": "c"},
    ]
    columns = ("stockist_code", "found", "master_row_no", "be_emp_id_1")
    assert ask("master_lookup", *columns, mapping_master=master, **GAP_TABLES) == rows(
        ("B", True, 2, None), ("a", False, None, None), ("C", False, None, None)
    )


ASSIGNED_TARGETS = [
    target("R1", 1),
    target("R1", 1),
    target("C1", 4),
    target("r1", 8),
    target(None, 16),
]
ASSIGNED_TARGETS += [target("M", None, month=2)]


def test_target_reconciliation_reports_gap_for_null_unknown_and_disconnected_employees(
    ask,
):
    assert ask("target_reconciliation", targets=ASSIGNED_TARGETS) == rows(
        (2026, 1, 3_000_000, 200_000, 2_800_000), (2026, 2, None, None, None)
    )


def test_null_target_holder_is_flagged_outside_downline_only_when_downline_is_empty(
    ask,
):
    outside = "outside_downline"
    unknown = "not_an_employee"
    assert ask(
        "target_holder_audit", "emp_id", "finding", targets=ASSIGNED_TARGETS
    ) == rows(("C1", outside), ("r1", outside), ("r1", unknown), (None, unknown))
    assert ask(
        "target_holder_audit",
        "emp_id",
        "finding",
        targets=ASSIGNED_TARGETS[-2:],
        employees=PEOPLE[1:],
    ) == rows((None, outside), (None, unknown), ("M", outside))


def test_downline_targets_include_every_team_target_row(ask):
    assert ask("downline_targets", "id", targets=ASSIGNED_TARGETS) == rows(
        (1,), (2,), (6,)
    )


def test_manager_targets_count_cycles_once_and_assign_january_to_prior_fiscal_year(ask):
    targets = [
        *ASSIGNED_TARGETS[:5],
        target("M", None, month=10),
        target("M", 3, month=None),
    ]
    assert ask("manager_targets", targets=targets) == rows(
        *[(emp_id, 2026, 1, 2, 0, 1) for emp_id in ("R1", "M", "E1")],
        *[(emp_id, 2026, 1, 4, 0, 1) for emp_id in ("C1", "C2")],
        *[(emp_id, 2025, 10, 0, 0, 1) for emp_id in ("M", "E1")],
    )


def test_target_totals_compare_three_aggregation_methods(ask):
    hq_totals = [("H", 4), ("H", 6), ("h", 1), (None, 2), (None, 3)]
    targets = [
        target("R1", 1, hq_name=name, val_target_total=value)
        for name, value in hq_totals
    ]
    assert ask(
        "target_totals", targets=[*targets, target("R1", None, month=None)]
    ) == rows((2026, 1, 16, 5, 1_600_000, 500_000, 1_000_000), (2026, *[None] * 6))


UNSTAFFED_MAPPING = [
    make_mapping_row("A", hq_code="old"),
    make_mapping_row(" A", "\t", "\xa0", hq_code="new"),
    make_mapping_row("A", "R1"),
    make_mapping_row(None),
]
UNSTAFFED_MAPPING += [make_mapping_row("B", None, None, "R1"), make_mapping_row("C")]


def register(*lines: tuple) -> list[dict]:
    return sheet(
        [],
        [],
        ["Stockist Code", "Bill Date"],
        *[[code, day, *[None] * 47, net] for code, day, net in lines],
    )


REGISTER = register(
    *[
        ("A ", date(2026, 4, 1), 10),
        ("A", date(2026, 4, 2), "1,000"),
        ("A", date(2026, 3, 31), None),
    ],
    *[
        ("A", "no date", 5),
        ("B", date(2026, 4, 1), 7),
        ("C", date(2026, 4, 1), 3),
        ("C", date(2026, 4, 1), -3),
    ],
)


def test_stockist_is_flagged_when_any_mapping_row_has_no_rep(ask):
    columns = ("stockist_code", "mapping_id", "hq_code", "no_rep_rows", "staffed_rows")
    assert ask(
        "no_rep_stockists", *columns, stockist_mapping=UNSTAFFED_MAPPING
    ) == rows(("A", 2, "new", 2, 1), ("", 4, None, 1, 0), ("C", 6, None, 1, 0))


def test_no_rep_sales_audit_excludes_undated_sales_and_always_returns_total_row(ask):
    assert ask(
        "no_rep_sales_audit", stockist_mapping=UNSTAFFED_MAPPING, report_rows=REGISTER
    ) == rows(
        *[
            ("stockist", 2026, 1, "A", 10),
            ("stockist", 2026, 1, "C", 0),
            ("month", 2026, 1, None, 10),
        ],
        *[
            ("stockist", 2025, 12, "A", 0),
            ("month", 2025, 12, None, 0),
            ("total", None, None, None, 10),
        ],
    )
    assert ask("no_rep_sales_audit") == rows(("total", None, None, None, 0))


def test_stockist_is_active_when_net_sales_including_undated_are_positive(ask):
    actual = ask(
        "active_no_rep_stockists",
        stockist_mapping=UNSTAFFED_MAPPING,
        report_rows=REGISTER,
    )
    assert actual == rows(("A", None, "new", 15))


def test_timeline_lists_positive_months_chronologically_and_rounds_half_up(ask):
    bills = [
        (date(2027, 1, 1), "A", 12_500),
        (date(2026, 4, 1), "A", 1),
        (date(2026, 5, 1), "A", -1),
    ]
    bills += [
        (date(2026, 4, 1), "B", 5),
        (date(2026, 4, 2), "B", -5),
        (date(2026, 4, 1), "C", 1),
    ]
    report = sheet(
        SALES_HEADER, *[[day, code, "P", 1, amount] for day, code, amount in bills]
    )
    columns = ("stockist_code", "total_amount", "timeline")
    assert ask(
        "missing_stockist_timeline",
        *columns,
        report_rows=report,
        stockist_mapping=[make_mapping_row("C ")],
    ) == rows(("A", 12_500, "Apr-26:0.00L, Jan-27:0.13L"), ("B", 0, ""))


def test_hq_name_search_returns_distinct_spellings_per_table(ask):
    spellings = [
        {"hq_name": name} for name in ("MALDA", "MALDA", " Old Malda", "Mal da", None)
    ]
    assert ask(
        "search_hq_names",
        targets=spellings,
        stockist_mapping=[{"hq_code": "H", "hq_name": "MALDA"}],
    ) == rows(
        ("targets", None, "MALDA"),
        ("targets", None, " Old Malda"),
        ("stockist_mapping", "H", "MALDA"),
    )


def test_finds_multi_rep_hqs_and_their_distinct_rep_assignments(ask):
    hq_by_rep = {"E9": "H", "E10": "H", "E3": None, "E4": None, "E5": "alone"}
    reps = [
        {"emp_id": rep, "designation": "BE", "hq_name": name}
        for rep, name in hq_by_rep.items()
    ]
    reps.append({"emp_id": "E6", "designation": "be", "hq_name": "alone"})
    assert ask("multi_rep_hqs", employees=reps) == rows(
        ("H", 2, "E10, E9"), (None, 2, "E3, E4")
    )
    mapping = [
        make_mapping_row("A", "E9", hq_name="H"),
        make_mapping_row("B", "E9", hq_name="H"),
        make_mapping_row("C", "E9", "", hq_name="H"),
    ]
    columns = ("hq_name", "mapped", "be_emp_id_1", "be_emp_id_2")
    mapping.append(make_mapping_row("D", "E3"))
    assert ask(
        "multi_rep_hq_mappings", *columns, employees=reps, stockist_mapping=mapping
    ) == rows(("H", True, "E9", None), ("H", True, "E9", ""), (None, False, None, None))


def test_assignment_patterns_are_limited_to_five_with_empty_pattern_first(ask):
    master = [
        {"hq_code": " H", "be_id_1": rep}
        for rep in ("b", "a", "a ", None, "B", "c", "d")
    ] + [{"be_id_1": "x"}]
    columns = ("position", "be_id_1", "row_count", "pattern_count")
    assert ask("hq_assignment_patterns", *columns, mapping_master=master) == rows(
        (1, "", 1, 6), (2, "B", 1, 6), (3, "a", 2, 6), (4, "b", 1, 6), (5, "c", 1, 6)
    )


def test_visibility_bridge_assigns_each_sales_share_to_one_category(ask):
    mapping = [
        make_mapping_row("A", "R1", "C1", "left"),
        make_mapping_row("A"),
        make_mapping_row("B", "R2"),
    ]
    sales = [make_sale("A", 30), make_sale("B", None), make_sale(" B", 7)]
    assert ask(
        "sales_visibility_bridge", primary_sales=sales, stockist_mapping=mapping
    ) == rows((2026, 1, 37, 30, 7, 30, 10, 10, 10))


def test_reattribution_counts_stockists_gained_and_lost(ask):
    tables = {
        "primary_sales": [make_sale("A", 10), make_sale("B", None), make_sale(None, 1)],
        "stockist_mapping": [make_mapping_row("A", "R1"), make_mapping_row("A", "R1")],
        "mapping_master": [
            {"stockist_code": "A", "be_id_1": "R1", "be_id_2": "R2"},
            {"stockist_code": "B", "be_id_1": "R2"},
        ],
    }
    assert ask("reattribution_after_remap", **tables) == rows(
        ("R1", 2026, 20, 5, 0, 0), ("R2", 2026, 0, 5, 2, 0), (None, 2026, 1, 1, 0, 1)
    )


def test_crosswalk_counts_each_sale_once_per_rep_and_breaks_ties_by_lowest_id(ask):
    sales = [
        make_sale(code, 1, mr_emp_id=mr_code)
        for code, mr_code in [("A", "X"), ("?", "X"), ("?", "Y"), ("A", None)]
    ]
    assert ask(
        "mr_code_crosswalk",
        primary_sales=sales,
        stockist_mapping=[make_mapping_row("A", "R2", "R2", "R1")],
    ) == rows(("X", "R1", 2, 2, 1, 50), ("Y", None, 1, 0, 0, 0))


def test_mapping_drift_ignores_surrounding_whitespace_and_rep_order(ask):
    live_mapping = [
        make_mapping_row("same", "old"),
        make_mapping_row("same ", "R2", " R1", "R1"),
    ]
    live_mapping += [
        make_mapping_row("moved", "R1", hq_code="H"),
        make_mapping_row("live"),
    ]
    master = [
        {"stockist_code": "same", "be_id_1": "R1", "be_id_3": "R2", "hq_code": ""}
    ]
    master += [{"stockist_code": code} for code in ("moved", "master", " ")]
    assert ask(
        "mapping_master_drift", stockist_mapping=live_mapping, mapping_master=master
    ) == rows(
        ("moved", "changed", "hq_code,reps", 3, 2),
        ("live", "only_live", None, 4, None),
        ("master", "only_master", None, None, 3),
    )


def test_mapped_manager_must_be_rep_or_ancestor_in_hierarchy(ask):
    mapping = [
        make_mapping_row(
            "A",
            "R1",
            " R1",
            asm_emp_id="R1",
            rsm_emp_id="R2",
            zm_emp_id="left",
            vp_emp_id="E1",
        )
    ]
    mapping += [make_mapping_row("B", "left", "C1", asm_emp_id="C2", rsm_emp_id=" ")]
    assert ask(
        "mapping_chain_conflicts",
        "rep_emp_id",
        "manager_emp_id",
        "problem",
        stockist_mapping=mapping,
    ) == rows(
        ("R1", "R2", "not_above"),
        ("R1", "left", "unknown_manager"),
        ("left", "C2", "unknown_rep"),
    )


def test_misfiled_periods_assign_january_to_prior_fiscal_year_and_flag_null_periods(
    ask,
):
    sales = [
        make_sale("A", 1, month=10, bill_date=day) for day in (date(2027, 1, 1), None)
    ]
    sales += [
        make_sale(
            "A",
            None,
            month=10,
            bill_date=date(2026, 1, 31),
            uploaded_at=parse_timestamp("2026-03-08 02:30:59"),
        )
    ]
    sales += [make_sale("A", 2, month=None, bill_date=date(2026, 4, 1))] * 2
    assert ask("misfiled_periods", primary_sales=sales) == rows(
        ("2026-03-08 02:30", 2026, 10, 2025, 10, "Jan-26", 1, 0),
        (None, 2026, None, 2026, 1, "Apr-26", 2, 4),
    )


def test_declared_target_shares_without_listed_rep_are_unallocated(ask):
    target_rows = [
        {"emp_id_1": "R1", "emp_id_2": " vacant ", "no_of_bes": "4.9"},
        {"emp_id_1": "\t"},
        {"hq_code": None},
    ]
    target_rows = [{"hq_code": "H ", "april_val_tgt": 8} | row for row in target_rows]
    actual = ask("target_allocation_balance", target_sheet=target_rows)
    assert actual == rows(
        ("H", 1, 16, 2, 2, 12), *[("H", month, 0, 0, 0, 0) for month in range(2, 13)]
    )


def test_stock_statement_uses_team_share_of_same_month_sales(ask):
    tables = {
        "stock_statements": [stock("M", None, 9), stock("left", 1)],
        "primary_sales": [
            make_sale("A", 0, quantity=9),
            make_sale("A", 0, quantity=-2),
            make_sale("A", 0, month=2, quantity=50),
        ],
        "stockist_mapping": [make_mapping_row("A", "R1", "left")],
    }
    actual = ask("scope_stock_statement", **tables)
    assert actual == rows(
        ("M", 2026, 1, 0, 3.5, 9, -5.5), ("left", 2026, 1, 1, 0, 0, 1)
    )


def test_stock_carries_forward_across_year_end_but_not_across_missing_months(ask):
    monthly_stock = [
        stock("R1", 10, 3, month=12, period_year=2025),
        stock("R1", 8),
        stock("R1", 8, month=2),
    ]
    monthly_stock += [stock("R1", None, month=3), stock("R1", 99, month=5)]
    items = [row | {"stockist_code": "A", "product_code": "P"} for row in monthly_stock]
    assert ask("stock_carry_forward_breaks", stock_statement_items=items) == rows(
        ("R1", 2026, 1, "A", "P", 8, 7, 1)
    )


def test_reconciles_stock_statement_headers_with_line_items(ask):
    statements = [stock("R1", 3, 0), stock("R2", 3), stock("M", 4, 1)]
    items = [
        stock("R1", 1),
        stock("R1", 2),
        stock("R2", 3, "0.01"),
        stock("E1", None, 2),
    ]
    columns = (
        "scope_emp_id",
        "status",
        "item_count",
        "opening_difference",
        "secondary_difference",
    )
    actual = ask(
        "stock_header_reconciliation",
        *columns,
        stock_statements=statements,
        stock_statement_items=items,
    )
    assert actual == rows(
        *[("R1", "agrees", 2, 0, 0), ("R2", "differs", 1, 0, Decimal("-0.01"))],
        *[("M", "no_items", 0, 4, 1), ("E1", "no_statement", 1, 0, -2)],
    )


def test_territory_rollup_counts_each_sale_once_using_last_mapping_row(ask):
    tables = {
        "primary_sales": [
            make_sale("A", 5),
            make_sale("A", None),
            make_sale(" A", 2),
            make_sale(None, 1),
        ],
        "stockist_mapping": [
            make_mapping_row("A", zone="old"),
            make_mapping_row("A", zone="new"),
        ],
    }
    assert ask(
        "territory_sales_rollup",
        "level",
        "zone",
        "line_count",
        "stockists",
        "amount",
        **tables,
    ) == rows(
        ("all", None, 4, 2, 8),
        *[(level, "new", 2, 1, 5) for level in ("zone", "region", "area", "hq")],
        *[(level, None, 2, 1, 3) for level in ("zone", "region", "area", "hq")],
    )


def test_plan_vs_actual_matches_on_null_territory_and_fiscal_year(ask):
    tables = {
        "primary_sales": [
            make_sale("A", 30_000, month=10, raw_product_code="alias"),
            make_sale("A", 5, raw_product_code="odd"),
        ],
        "targets": [
            target("R1", 1, month=month, year=2027, product_code="P")
            for month in (10, 13)
        ],
        "product_clubbing": [
            {"raw_product_code": "alias", "canonical_product_code": "P"}
        ],
    }
    columns = (
        "product_code",
        "fiscal_year",
        "amount",
        "target",
        "april_variance",
        "jan_variance",
    )
    assert ask("hq_product_plan_vs_actual", *columns, **tables) == rows(
        ("P", 2026, 30_000, 100_000, 0, -70_000), ("odd", 2026, 5, 0, 5, 0)
    )


def test_next_abc_class_starts_when_preceding_cumulative_share_equals_threshold(ask):
    sales = [
        make_sale(code, amount)
        for code, amount in {
            "b": 40,
            " a": 40,
            "c": 15,
            "d": 5,
            "zero": 0,
            " ": 9,
        }.items()
    ]
    columns = ("position", "stockist_code", "cumulative_pct", "abc_class")
    assert ask("stockist_abc_classes", *columns, primary_sales=sales) == rows(
        (1, "a", 40, "A"), (2, "b", 80, "A"), (3, "c", 95, "B"), (4, "d", 100, "C")
    )


def test_retention_includes_month_after_purchase_and_ignores_returns(ask):
    transactions = [
        ("A", 1, 1),
        (" A", 2, 1),
        ("B", 2, 1),
        ("B", 3, -1),
        ("B", 4, 0),
        ("A", 5, 1),
    ]
    sales = [
        make_sale(code, amount, hq_code="H", bill_date=date(2026, month, 9))
        for code, month, amount in transactions
    ]
    assert ask("stockist_monthly_retention", primary_sales=sales) == rows(
        *[
            ("H", date(2026, 1, 1), 1, 1, 0, 0, 0),
            ("H", date(2026, 2, 1), 2, 1, 1, 0, 0),
        ],
        *[
            ("H", date(2026, 3, 1), 0, 0, 0, 0, 2),
            ("H", date(2026, 5, 1), 1, 0, 0, 1, 0),
        ],
    )
