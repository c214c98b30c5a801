import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesloom.operators.attribution import summarize_attribution_history
from salesloom.schemas import MAPPING, SALES
from salesloom.sources.lookup_store import LookupStore, write_lookup_store
from salesloom.sources.scratch import materialize
from salesloom.tuning import TASK_ROWS
from tests.support import collect_multiset, table


@pytest.fixture(scope="module")
def sales(spark):
    """Skewed sales: a third of the rows share one stockist code, and a third have a null code."""
    code_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('W', id % 500) END"
    df = spark.range(30_000).selectExpr(
        "id", f"{code_expr} AS stockist_code", "decimal(id % 7) AS amount"
    )
    return materialize(
        df.selectExpr("*", "left(stockist_code, 3) AS hq_code").to(SALES.schema),
        "sales",
    )


@pytest.fixture(scope="module")
def mapping():
    codes = ["hot", "hot", "W7", "w7", "W7 ", "0:W7", "", None, None]
    return table(
        MAPPING,
        *(
            {"stockist_code": code, "be_emp_id_1": "a", "be_emp_id_3": code}
            for code in codes
        ),
    )


@pytest.fixture(scope="module")
def path(sales, mapping, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "o'store"
    write_lookup_store(sales, mapping, str(store_dir))
    return store_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_round_trips_in_new_session(spark, path, sales, mapping):
    store = LookupStore(spark.newSession(), str(path))
    assert collect_multiset(store.sales(), *SALES.columns) == collect_multiset(
        sales
    ) and collect_multiset(store.mapping()) == collect_multiset(mapping)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_attribution_join_shuffles_neither_side(
    spark, path, sales, mapping, as_if_large
):
    store = LookupStore(spark, str(path))
    attributed = summarize_attribution_history(
        store.sales(), store.mapping_by_lane(), "stockist_key"
    )
    plan_above_join, join_node, plan_below_join = get_executed_plan(
        attributed
    ).partition("SortMergeJoin")
    assert (
        join_node
        and "Exchange" not in plan_below_join
        and plan_above_join.count("Exchange") == 1
    )
    assert collect_multiset(attributed) == collect_multiset(
        summarize_attribution_history(sales, mapping)
    )


@pytest.mark.parametrize(("code", "most_buckets"), [("W7", 1), ("w7", 1), ("hot", 11)])
def test_lookup_prunes_to_buckets_of_its_salted_keys(
    spark, path, sales, code, most_buckets
):
    store = LookupStore(spark, str(path))
    for column, result in (
        ("stockist_code", store.stockist_sales(code)),
        ("hq_code", store.territory_sales(code)),
    ):
        assert collect_multiset(result, *SALES.columns) == collect_multiset(
            sales.filter(sales[column] == code)
        )
        bucket_count_match = re.search(
            r"SelectedBucketsCount: (\d+) out of 32",
            get_executed_plan(result.groupBy(*result.columns).count()),
        )
        assert int(bucket_count_match[1]) <= most_buckets


def test_hot_and_null_keys_are_spread_across_buckets(path):
    for table_name in ("sales_by_stockist", "sales_by_hq"):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in Path(path).glob(f"*/{table_name}/*.parquet")
        ]
        assert len(row_counts) <= 32 and max(row_counts) < 5_000


def test_bucket_count_scales_with_row_count(sales, mapping, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "count", lambda: 40 * TASK_ROWS)
    store = write_lookup_store(sales, mapping, str(tmp_path))
    for result in (store.stockist_sales("W7"), store.territory_sales("W7")):
        assert "SelectedBucketsCount: 1 out of 40" in get_executed_plan(
            result.groupBy(*result.columns).count()
        )
    attributed = summarize_attribution_history(
        store.sales(), store.mapping_by_lane(), "stockist_key"
    )
    assert collect_multiset(attributed) == collect_multiset(
        summarize_attribution_history(sales, mapping)
    )


def test_store_preserves_duplicate_and_empty_rows(mapping, tmp_path):
    sales = table(
        SALES, *[{"id": 1, "stockist_code": "", "hq_code": ""}, {"id": None}] * 2
    )
    store = write_lookup_store(sales, mapping, str(tmp_path), buckets=4)
    assert collect_multiset(store.sales(), *SALES.columns) == collect_multiset(sales)
    assert (
        collect_multiset(store.stockist_sales(""), "id")
        == collect_multiset(store.territory_sales(""), "id")
        == {(1,): 2}
    )


def test_write_is_atomic_and_does_not_overwrite_existing_store(
    spark, tmp_path, stop_before
):
    path = str(tmp_path / "store")
    stop_before("store")
    with pytest.raises(InterruptedError):
        write_lookup_store(table(SALES), table(MAPPING), path, buckets=2)
    with pytest.raises(FileNotFoundError):
        LookupStore(spark, path)
    assert (
        write_lookup_store(table(SALES), table(MAPPING), path, buckets=2)
        .stockist_sales("W7")
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_lookup_store(table(SALES), table(MAPPING), path)
