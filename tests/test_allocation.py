import csv
import json
from collections import Counter
from decimal import Decimal

import pytest

from salesloom.jobs import targets as jobs
from salesloom.operators import allocation
from salesloom.schemas import EMPLOYEES, SHEET_SLOTS, TARGET_SHEET, TARGETS, SchemaError
from tests.support import collect_multiset, collect_by_key, table

# Territory code -> (declared headcount, employee slots, expected allocations of a monthly target of 12).
CASES = {
    "as declared": (2, ["E1", "E2"], [("E1", "North", 6), ("E2", "North", 6)]),
    "too few declared": (1, ["E1", "E2"], [("E1", "North", 6), ("E2", "North", 6)]),
    "too many declared": (3.9, ["E1"], [("E1", "North", 4)]),
    "one vacancy": (
        2,
        ["E1", " vacant"],
        [("E1", "North", 6), ("M1", "North (Vacant BE)", 6)],
    ),
    "two vacancies": (
        3,
        ["VACANT", "E1", "VACANT"],
        [
            ("E1", "North", 4),
            ("M1", "North (Vacant BE 1)", 4),
            ("M1", "North (Vacant BE 2)", 4),
        ],
    ),
    "none declared": (None, [" ", "E1"], [("E1", "North", 12)]),
    "unstaffed": (None, [], []),
}


@pytest.fixture(scope="module")
def sheet():
    common_fields = {
        "hq": "North",
        "state": "Sheet state",
        "manager_emp_id": "M1",
        "jan_val_tgt": 12,
    }
    rows = [
        {
            "hq_code": code,
            "no_of_bes": headcount,
            **dict(zip(SHEET_SLOTS, slots)),
            **common_fields,
        }
        for code, (headcount, slots, _) in CASES.items()
    ]
    return table(
        TARGET_SHEET, *rows, {"emp_id_1": "on a subtotal row", **common_fields}
    )


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def test_allocates_targets_to_reps_and_vacant_slots_to_manager(sheet):
    targets_df = allocation.allocate_targets(sheet, table(EMPLOYEES), 2026)
    expected = [
        (code, *share) for code, (_, _, shares) in CASES.items() for share in shares
    ]
    january_df = targets_df.filter(
        "month_num = 10 AND month_name = 'JAN' AND year = 2027"
    )
    assert collect_multiset(
        january_df, "hq_code", "emp_id", "hq_name", "val_target_per_be"
    ) == Counter(expected)
    assert targets_df.filter("val_target_per_be = 0").count() == 11 * len(expected)


def test_only_non_empty_rep_attributes_override_sheet_values(sheet):
    employees_df = table(
        EMPLOYEES,
        {"emp_id": "E1", "designation": "BE", "hq_name": "Second record"},
        {"emp_id": " E1", "designation": "be", "hq_name": "Home ", "state": " "},
        {"emp_id": "E2", "designation": "ASM", "hq_name": "Not a rep"},
    )
    targets_df = allocation.allocate_targets(sheet, employees_df, 2026).filter(
        "hq_code = 'as declared' AND month_num = 1"
    )
    assert collect_by_key(targets_df, "emp_id", "hq_name", "state") == {
        "E1": ("Home", "Sheet state"),
        "E2": ("North", "Sheet state"),
    }


def test_rebuild_fails_on_missing_month_column(sheet, tmp_path):
    with pytest.raises(SchemaError, match="aug_unit_tgt"):
        jobs.rebuild_targets(
            sheet.drop("aug_unit_tgt"), table(EMPLOYEES), 2026, str(tmp_path)
        )


def test_export_is_sorted_and_includes_summary(sheet, tmp_path, as_if_large):
    hq_by_emp_id = {"E9": "B", "E10": "B", "X": "A"}
    reps = [
        {"emp_id": emp_id, "designation": "BE", "hq_code": hq}
        for emp_id, hq in hq_by_emp_id.items()
    ]
    jobs.rebuild_targets(sheet, table(EMPLOYEES, *reps), 2026, str(tmp_path))

    part_files = sorted((tmp_path / "targets").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [
        (row["emp_id"], int(row["year"]), int(row["month_num"])) for row in rows
    ]
    assert (
        len(part_files) > 1
        and sort_keys == sorted(sort_keys)
        and tuple(rows[0]) == allocation.TARGET_COLUMNS
    )
    assert read_json_lines(tmp_path / "summary/counters") == [
        {
            "source_rows": 7,
            "generated_source_rows": 7,
            "output_rows": len(rows),
            "unique_output_emp_ids": 3,
            "vacancy_source_rows": 2,
            "manager_allocations": 36,
            "unmapped_hq_count": 2,
        }
    ]
    assert [
        tuple(row.values())
        for row in read_json_lines(tmp_path / "summary/slot_mismatches")
    ] == [
        ("none declared", 0, 1),
        ("too few declared", 1, 2),
    ]
    hqs_without_targets = read_json_lines(tmp_path / "hqs_without_targets")
    assert [(row["hq_code"], row["emp_ids"]) for row in hqs_without_targets] == [
        ("A", "X"),
        ("B", "E10, E9"),
    ]


def test_refresh_overwrites_one_fiscal_year_idempotently(warehouse, stop_before):
    months = {
        "March before": (2026, 12),
        "April": (2026, 1),
        "January": (2027, 10),
        "no month": (2026, None),
    }
    existing_rows = [
        {"emp_id": name, "year": year, "month_num": month}
        for name, (year, month) in months.items()
    ]
    warehouse.stored(TARGETS).replace(table(TARGETS, *existing_rows))
    sheet_df = table(
        TARGET_SHEET,
        {"hq_code": "H", "emp_id_1": "new", "no_of_bes": 3, "may_val_tgt": 2},
    )

    stop_before(TARGETS.name)
    with pytest.raises(InterruptedError):
        jobs.refresh_targets(warehouse, sheet_df, table(EMPLOYEES), 2026)
    assert warehouse.read(TARGETS).count() == len(existing_rows)
    for _ in range(2):
        rows = (
            jobs.refresh_targets(warehouse, sheet_df, table(EMPLOYEES), 2026)
            .read()
            .collect()
        )
        assert Counter(row.emp_id for row in rows) == {
            "March before": 1,
            "no month": 1,
            "new": 12,
        }
        assert len({row.id for row in rows}) == len(rows)
        assert Decimal("0.66666667") in {row.val_target_per_be for row in rows}
