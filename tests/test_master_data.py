import json
from collections import Counter
from decimal import Decimal

import pytest

from salesloom.jobs import mapping as jobs
from salesloom.jobs.edits import apply_edit_log
from salesloom.jobs.employees import UNAPPLIED_LINES, apply_reporting_lines
from salesloom.operators import quality
from salesloom.operators.attribution import attribute_sales
from salesloom.operators.master import suggest_staffing
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    MASTER,
    MASTER_WORKBOOKS,
    SALES,
    STOCK_ITEMS,
    SchemaError,
)
from tests.support import (
    collect_multiset,
    make_df,
    collect_by_key,
    org,
    sheet_xml,
    parse_timestamp,
    table,
    make_workbook,
)


@pytest.fixture(scope="module")
def master():
    return table(
        MASTER,
        {"hq_code": "H", "be_id_1": "first of the territory"},
        {
            "stockist_code": "known",
            "hq_code": "H",
            "be_id_1": "revised",
            "be_id_2": "revised",
        },
        {"stockist_code": "known\xa0", "hq_code": "H", "be_id_1": "current"},
    )


def test_repair_falls_back_from_stockist_to_territory_and_is_idempotent(
    warehouse, master, stop_before
):
    warehouse.stored(MAPPING).replace(
        table(MAPPING, {"stockist_code": "mapped ", "be_emp_id_1": "kept"})
    )
    hq_by_stockist = {
        "mapped": "H",
        "known": "other",
        " nearby": "H",
        "lost": "other",
        "": "H",
    }
    sales = table(
        SALES,
        *[
            {"stockist_code": code, "hq_code": hq}
            for code, hq in hq_by_stockist.items()
        ],
    )
    stop_before(MAPPING.name)
    with pytest.raises(InterruptedError):
        jobs.repair_missing_mappings(warehouse, sales, master)
    for _ in range(2):
        mapping = jobs.repair_missing_mappings(warehouse, sales, master).read()
        assert collect_by_key(
            mapping, "stockist_code", "be_emp_id_1", "be_emp_id_2"
        ) == {
            "mapped ": ("kept", None),
            "known": ("current", None),
            "nearby": ("first of the territory", None),
            "lost": (None, None),
        }
    assert len(collect_by_key(mapping, "id", "stockist_code")) == 4
    assert collect_by_key(
        warehouse.derived(jobs.MAPPINGS_NEEDING_REP).read(), "stockist_code", "basis"
    ) == {"lost": "unresolved"}


def test_staffing_does_not_duplicate_or_drop_attribution(warehouse, master):
    rows = [{"stockist_code": "known", "be_emp_id_1": "current"}]
    rows += [{"stockist_code": "known"}, {"stockist_code": " known"}]
    rows += [
        {"stockist_code": code, "asm_emp_id": "manager"}
        for code in ("nobody named", "lost")
    ]
    warehouse.stored(MAPPING).replace(table(MAPPING, *rows))
    unstaffed_stockists = make_df(
        stockist_code=["known", "nobody named", "lost"],
        stockist_name=[""] * 3,
        hq_code=["other"] * 3,
    )
    staffing = suggest_staffing(
        unstaffed_stockists,
        master.union(table(MASTER, {"row_no": 9, "stockist_code": "nobody named"})),
    )
    sales = table(
        SALES,
        *[{"stockist_code": row["stockist_code"], "amount": 6} for row in rows[1:]],
    )
    first_result, second_result = (
        jobs.apply_staffing(warehouse, staffing).read() for _ in range(2)
    )
    assert collect_by_key(
        attribute_sales(sales, first_result, table(CLUBBING)),
        "stockist_code",
        "be_emp_id",
        "amount",
    ) == {
        "known": ("current", 6),
        " known": ("current", 6),
        "nobody named": ("manager", 6),
        "lost": ("manager", 6),
    }
    assert collect_multiset(first_result) == collect_multiset(second_result)
    still_unstaffed = collect_by_key(
        warehouse.derived(jobs.STOCKISTS_WITHOUT_REP).read(), "stockist_code", "basis"
    )
    assert still_unstaffed == {"nobody named": "stockist", "lost": "unresolved"}


def test_ingest_masters_keeps_entire_latest_row_per_stockist(warehouse):
    def make_workbook_record(name: str, day: int, *rows: list) -> dict:
        content = make_workbook({"S": sheet_xml(*rows)})
        return {
            "file_name": name,
            "received_at": parse_timestamp(f"2027-01-0{day}"),
            "content": content,
        }

    header = ["BE Id - 1", " Stockist Code\xa0", "BE Id - 1", "hq code"]
    files = table(
        MASTER_WORKBOOKS,
        make_workbook_record(
            "a", 2, header, ["x", "S1", "latest file"], ["x", "S2", "lesser name"]
        ),
        make_workbook_record(
            "b",
            2,
            header,
            ["x", " S2", "upper row"],
            ["x", "S2", 0, "H"],
            ["x", 70.0, 12],
            ["x", "\t", "no code"],
        ),
        make_workbook_record(
            "c", 1, header, ["x", "S1", "earlier file"], ["x", "s1", " 0 "]
        ),
        make_workbook_record(
            "titled", 3, ["Master"], header, ["x", "S1", "under a title"]
        ),
        make_workbook_record("missing", 3) | {"content": None},
    )
    stored = jobs.ingest_masters(warehouse, files).read()
    assert collect_by_key(
        stored, "stockist_code", "file_name", "row_no", "be_emp_id_1", "hq_code"
    ) == {
        "S1": ("a", 2, "latest file", None),
        "S2": ("b", 3, None, None),
        "70": ("b", 4, "12", None),
        "s1": ("c", 3, "0", None),
    }
    assert len(collect_by_key(stored, "id", "row_no")) == 4
    problems = warehouse.derived(jobs.MASTER_PROBLEMS).read()
    skipped = collect_by_key(problems.filter("skipped"), "file_name", "problem")
    assert skipped == {
        "titled": "missing_columns: stockist_code",
        "missing": "unreadable",
    }
    missing_headers = collect_multiset(problems.filter("file_name = 'a'"), "problem")
    assert (
        len(missing_headers) == 15 and ("absent_heading: HQ Code",) in missing_headers
    )


def test_reporting_line_merge_is_idempotent_and_skips_unknown_employees(
    warehouse, stop_before
):
    warehouse.stored(EMPLOYEES).replace(org(top="gone", a="gone", b="a", c="c", d="a"))
    reporting_lines = make_df(
        emp_id=["top", "a", "b", "stranger", "d"],
        manager_emp_id=["a", "top", "stranger", "a", "top"],
        basis=["sheet", "mapping", "sheet", "sheet", "default"],
    )
    stop_before(EMPLOYEES.name)
    with pytest.raises(InterruptedError):
        apply_reporting_lines(warehouse, reporting_lines, "top")
    basis_by_employee = collect_by_key(
        apply_reporting_lines(warehouse, reporting_lines, "top"), "emp_id", "basis"
    )
    assert basis_by_employee == {
        "top": "top",
        "a": "mapping",
        "b": "stored",
        "c": "default",
        "d": "stored",
    }
    assert collect_multiset(warehouse.read(EMPLOYEES)) == collect_multiset(
        org(top=None, a="top", b="a", c="top", d="a")
    )
    unapplied = collect_by_key(
        warehouse.derived(UNAPPLIED_LINES).read(), "emp_id", "problem"
    )
    assert unapplied == {"b": "unknown_manager", "stranger": "unknown_person"}
    merged_version = warehouse.stored(EMPLOYEES).version()
    apply_reporting_lines(warehouse, reporting_lines, "top")
    assert warehouse.stored(EMPLOYEES).version() == merged_version


@pytest.mark.parametrize(("skip_existing", "count"), [(True, 2), (False, 3)])
def test_append_mappings_respects_skip_existing(warehouse, skip_existing, count):
    warehouse.stored(MAPPING).replace(table(MAPPING, {"stockist_code": "old"}))
    new_mappings = table(MAPPING, {"stockist_code": "old"}, {"stockist_code": "new"})
    assert (
        len(
            collect_by_key(
                jobs.append_mappings(warehouse, new_mappings, skip_existing).read(),
                "id",
                "stockist_code",
            )
        )
        == count
    )


def test_refresh_with_missing_master_columns_leaves_mapping_unchanged(
    warehouse, master
):
    warehouse.stored(MAPPING).replace(table(MAPPING, {"stockist_code": "old"}))
    with pytest.raises(SchemaError, match="be_id_2, vp_code"):
        jobs.refresh_mapping(warehouse, master.drop("be_id_2", "vp_code"))
    assert collect_by_key(warehouse.read(MAPPING), "id", "stockist_code") == {1: "old"}
    assert collect_by_key(
        jobs.refresh_mapping(warehouse, master).read(), "id", "stockist_code"
    ) == {3: "known"}


def test_edits_are_idempotent_and_preserve_ids_names_and_upload_timestamps(
    warehouse, stop_before
):
    upload_time = parse_timestamp("2026-05-01 10:00")
    edit_time = parse_timestamp("2027-01-01 10:00")
    key = {
        "scope_emp_id": "E",
        "period_year": 2026,
        "period_month": 1,
        "stockist_code": "S",
    }

    def make_edit(
        action: str, product: str | None, edited_at=edit_time, units: int = 0
    ) -> dict:
        values = key | {"product_code": product, "opening_units": Decimal(units)}
        return {
            "table_name": STOCK_ITEMS.name,
            "action": action,
            "edited_at": edited_at,
            "stock": values,
        }

    base_row = key | {"product_name": "Name", "uploaded_at": upload_time}
    existing_rows = [
        base_row | {"product_code": code} for code in ("edited", "deleted")
    ]
    warehouse.stored(STOCK_ITEMS).replace(table(STOCK_ITEMS, *existing_rows))
    edit_log = table(
        EDIT_LOG,
        *[
            make_edit("upsert", "edited", units=1),
            make_edit("upsert", "edited", units=2),
            make_edit("delete", "edited", edited_at=None),
        ],
        *[
            make_edit("delete", "deleted"),
            make_edit("upsert", "new", units=3),
            make_edit("draft", "edited"),
            make_edit("upsert", None),
        ],
    )
    stop_before(STOCK_ITEMS.name)
    with pytest.raises(InterruptedError):
        apply_edit_log(warehouse, STOCK_ITEMS, edit_log)
    first_result = apply_edit_log(
        warehouse, STOCK_ITEMS, edit_log.union(edit_log)
    ).read()
    assert collect_multiset(
        apply_edit_log(warehouse, STOCK_ITEMS, edit_log).read()
    ) == collect_multiset(first_result)
    assert collect_by_key(
        first_result,
        "product_code",
        "opening_units",
        "product_name",
        "uploaded_at",
        "updated_at",
    ) == {
        "edited": (2, "Name", upload_time, edit_time),
        "new": (3, None, edit_time, edit_time),
    }
    ids = collect_by_key(first_result, "product_code", "id")
    assert ids["edited"] == 1 and ids["new"] > 2
    quarantine = warehouse.derived("stock_statement_items_rejected_edits").read()
    assert collect_by_key(quarantine, "edit_id", "reject_reason") == {
        6: "unknown_action",
        7: "missing_product_code",
    }


def test_quality_rules_report_violations_on_any_table():
    tables = {
        "child": make_df(a=[1, 1, None, None, 2], b=["x", "x", "y", "y", "z"]),
        "parent": make_df(p=[1], q=["x"]),
    }
    rules = [
        quality.PrimaryKey("key", "child", ["a", "b"]),
        quality.ForeignKey("link", "child", ["a", "b"], "parent", ["p", "q"]),
    ]
    violations = quality.check_rules(tables, rules)
    assert collect_multiset(violations, "rule", "value") == {
        ("key", "1, x"): 2,
        ("key", "child.a"): 2,
        ("link", "2, z"): 1,
    }
    assert json.loads(violations.filter("rule = 'link'").first().row) == {
        "a": 2,
        "b": "z",
    }


def test_profile_columns_handles_empty_table():
    assert collect_multiset(
        quality.profile_columns({"empty": table(CLUBBING)})
    ) == Counter(("empty", column, 0, 0, 0, None) for column in CLUBBING.columns)
