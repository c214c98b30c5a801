from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesloom.jobs.mapping import refresh_mapping
from salesloom.operators import attribution
from salesloom.operators.master import get_latest_master_rows
from salesloom.plans.catalog import QUERIES
from salesloom.schemas import CLUBBING, MANAGER_SLOTS, MAPPING, MASTER, REP_SLOTS, SALES
from salesloom.sources.warehouse import Warehouse, read_tables
from tests.support import assert_same_rows, collect_multiset, collect_by_key, table

# Stockist code -> (mapping rows as (rep slots, manager slots), expected attribution of a single sale of 120).
CASES = {
    "three reps": (
        [(["E1", "E2", "E3"], ["M1"])],
        [("E1", 40), ("E2", 40), ("E3", 40)],
    ),
    "empty slots": ([(["E1", "", None], ["M1"])], [("E1", 120)]),
    "space beside a rep": ([(["E1", " "], [])], [("E1", 60), (" ", 60)]),
    "rep named twice": (
        [(["E1", "E1", "E2"], [])],
        [("E1", 40), ("E1", 40), ("E2", 40)],
    ),
    "tab is a rep": ([(["\t"], ["M1"])], [("\t", 120)]),
    "lowest manager": ([([" ", None, ""], ["", "M2", None, "M9"])], [("M2", 120)]),
    "padded manager": ([([], [None, None, None, " M9"])], [("M9", 120)]),
    "nobody": ([([], [])], [(None, 120)]),
    "unmapped": ([], [(None, 120)]),
    "mapped twice": ([(["E1"], []), (["E1"], [])], [("E1", 120), ("E1", 120)]),
    None: ([(["E1"], [])], [(None, 120)]),
}


@pytest.mark.parametrize(
    "operator", [attribution.attribute_sales, attribution.attribute_sales_strict]
)
def test_attributes_sales_to_expected_employees(operator):
    sales = table(SALES, *[{"stockist_code": code, "amount": 120} for code in CASES])
    mapping_rows = [
        {
            "stockist_code": code,
            **dict(zip(REP_SLOTS, reps)),
            **dict(zip(MANAGER_SLOTS, managers)),
        }
        for code, (slots, _) in CASES.items()
        for reps, managers in slots
    ]
    keeps_unattributed = operator is attribution.attribute_sales
    expected = [
        (code, *share)
        for code, (_, shares) in CASES.items()
        for share in shares
        if share[0] or keeps_unattributed
    ]
    attributed = operator(sales, table(MAPPING, *mapping_rows), table(CLUBBING))
    assert collect_multiset(
        attributed, "stockist_code", "be_emp_id", "amount"
    ) == Counter(expected)


def test_product_lookup_is_not_transitive():
    clubbing = table(
        CLUBBING,
        {
            "raw_product_code": "alias",
            "canonical_brand": "B",
            "canonical_product_code": "main",
        },
        {"raw_product_code": "alias of alias", "canonical_product_code": "alias"},
        {"raw_product_code": "no main", "canonical_brand": "B"},
    )
    sales = table(
        SALES,
        *[
            {"raw_product_code": code}
            for code in ("alias", "alias of alias", "no main", "unknown")
        ],
    )
    assert collect_by_key(
        attribution.canonicalize_products(sales, clubbing),
        "raw_product_code",
        "brand",
        "canonical_product_code",
    ) == {
        "alias": ("B", "main"),
        "alias of alias": (None, "alias"),
        "no main": ("B", "no main"),
        "unknown": (None, "unknown"),
    }


def test_preserves_total_amount_when_mapping_keys_are_unique(spark, awkward_dir):
    sales, master, clubbing = read_tables(spark, awkward_dir, SALES, MASTER, CLUBBING)
    mapping = get_latest_master_rows(master).withColumnRenamed("master_row_no", "id")
    attributed_total = (
        attribution.attribute_sales(sales, mapping, clubbing)
        .agg(F.sum("amount"))
        .first()[0]
    )
    assert attributed_total == pytest.approx(
        float(sales.agg(F.sum("amount")).first()[0]), rel=1e-12
    )


def test_view_matches_operator(spark, awkward_dir):
    specs = (SALES, MAPPING, CLUBBING)
    table_names = [f"parquet.`{awkward_dir}/{spec.name}.parquet`" for spec in specs]
    view = attribution.create_attribution_view(spark, "credited", *table_names)
    assert_same_rows(
        view.toArrow(),
        attribution.attribute_sales(*read_tables(spark, awkward_dir, *specs)).toArrow(),
    )


def test_view_reflects_mapping_refresh_from_another_warehouse_instance(
    spark, warehouse
):
    warehouse.stored(SALES).replace(table(SALES, {"stockist_code": "S", "amount": 5}))
    old_mapping = table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "old"})
    old_mapping.write.parquet(f"{warehouse.path}/{MAPPING.name}.parquet")
    warehouse.stored(CLUBBING).replace(table(CLUBBING))
    QUERIES["attribute_sales"](spark, warehouse.path)
    refresh_mapping(
        warehouse.sandbox(),
        table(MASTER, {"stockist_code": "S", "be_id_1": "only tried"}),
    )
    assert collect_by_key(spark.table("sales_attributed"), "be_emp_id", "amount") == {
        "old": 5
    }
    same_path_warehouse = Warehouse(spark, f"file:{warehouse.path}/")
    refresh_mapping(
        same_path_warehouse, table(MASTER, {"stockist_code": "S", "be_id_1": "new"})
    )
    assert collect_by_key(spark.table("sales_attributed"), "be_emp_id", "amount") == {
        "new": 5
    }
