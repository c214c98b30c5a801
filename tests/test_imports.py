"""Tests for re-importing extracts and validating the keys of stored tables."""

import time
from collections import Counter

import pytest
from salesloom.jobs.integrity import KEYS, check_stored_keys
from salesloom.schemas import CLUBBING, SALES, STOCK_ITEMS, STOCK_STATEMENTS
from tests.support import collect_multiset, table


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_detects_nulls_and_duplicates_for_every_key(spark, warehouse, tmp_path):
    statement = {"scope_emp_id": "a", "period_year": 2026, "period_month": 1}
    item = statement | {"stockist_code": "S", "product_code": "P"}
    other_item = item | {"product_code": "p"}
    invalid_tables = [
        (SALES, [{"id": 1}, {"id": 1}, {"id": None}, {"id": 2}]),
        (
            STOCK_STATEMENTS,
            [
                statement,
                statement | {"id": 1},
                statement | {"id": None, "period_month": None},
            ],
        ),
        (
            STOCK_ITEMS,
            [
                item,
                item | {"id": 1},
                item | {"id": None, "product_code": None},
                other_item,
            ],
        ),
    ]
    for spec, rows in invalid_tables:
        table(spec, *rows).write.parquet(warehouse.location(spec))
    warehouse.stored(CLUBBING).replace(
        table(CLUBBING, *({"raw_product_code": c} for c in ("P", "P", "P ", None)))
    )
    locations = {
        spec.name: warehouse.location(spec)
        for spec in (SALES, CLUBBING, STOCK_STATEMENTS, STOCK_ITEMS)
    }
    violations = check_stored_keys(spark, locations, str(tmp_path))
    assert collect_multiset(
        violations, "table_name", "key_kind", "fault", "row_count"
    ) == Counter(
        (name, kind, *violation)
        for name in KEYS
        for kind in KEYS[name]
        for violation in (("null_key", 1), ("repeated", 2))
    )
    assert (
        spark.read.parquet(f"{tmp_path}/offending_rows")
        .filter("row IS NOT NULL")
        .count()
        == 18
    )
