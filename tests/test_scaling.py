"""Scalability and data skew tests, run on small inputs that Spark is configured to treat as large."""

import re
from random import Random
from statistics import median

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators import attribution, ranking
from salesloom.operators.components import find_connected_components
from salesloom.operators.hierarchy import get_downline, management_chains
from salesloom.operators.keyed import skew_safe_join, summarize
from salesloom.operators.performance import team_sales
from salesloom.plans.catalog import QUERIES
from salesloom.schemas import (
    CLUBBING,
    EMPLOYEES,
    MAPPING,
    SALES,
    STOCK_STATEMENTS,
    TARGETS,
)
from tests.support import collect_multiset, make_df, collect_by_key, org, table


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def scores():
    """Return skewed data where most rows share one group and a third share one score."""
    rng = Random(5)
    return make_df(
        id=list(range(900)),
        group=[rng.choice(["hot"] * 7 + ["a", "b", None]) for _ in range(900)],
        score=[
            rng.choice([50, rng.randint(1, 99), rng.randint(1, 99)]) for _ in range(900)
        ],
    )


def test_range_partitioned_running_totals_match_window_function(scores, as_if_large):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy("group").orderBy(*order_by)
    expected = scores.select(
        "*", F.row_number().over(window), F.sum("score").over(window)
    )
    totals_df = ranking.with_running_totals(
        scores, ["group"], order_by, position=F.lit(1), so_far=F.col("score")
    )
    assert collect_multiset(totals_df) == collect_multiset(expected)


def test_range_partitioned_ranks_match_window_function(scores, as_if_large):
    window = Window.orderBy(F.desc("score"))
    expected = scores.select(
        "*", F.rank().over(window), F.rank().over(window.partitionBy("group"))
    )
    assert collect_multiset(
        ranking.with_rank(scores, "score", overall=[], in_group=["group"])
    ) == collect_multiset(expected)


def test_medians_are_exact(as_if_large):
    rng = Random(2)
    groups = {
        "one": [3.0],
        "middles far apart": [0.001, 0.002, 500.0, 1e12],
        "mostly one value": [7.0] * 50 + [1.0, 9.0],
        "one bucket, even": [100 + rng.random() / 1000 for _ in range(300)],
        None: [rng.lognormvariate(0, 2) for _ in range(301)],
    }
    names, values = zip(
        *[
            (group, value)
            for group, group_values in groups.items()
            for value in group_values
        ]
    )
    df = make_df(group=names, value=values)
    medians = collect_by_key(
        ranking.compute_exact_median(df, ["group"], "value"), "group", "median"
    )
    assert medians == {group: median(values) for group, values in groups.items()}


@pytest.fixture
def hot_sales(as_if_large, configure):
    """Return sales skewed toward one stockist and lower the AQE skew threshold to 2 KB."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    codes = ["hot" if n % 4 else f"S{n % 200}" for n in range(8_000)]
    rows = [
        {"stockist_code": code, "raw_product_code": f"P{n}", "amount": n}
        for n, code in enumerate(codes)
    ]
    return table(SALES, *rows)


def test_attribution_uses_skew_join_when_mapping_is_too_large_to_broadcast(hot_sales):
    mapping = table(
        MAPPING,
        *[{"stockist_code": code, "be_emp_id_1": "E"} for code in ("hot", "S4", "S8")],
    )
    plan = get_final_plan(
        attribution.attribute_sales(
            hot_sales, mapping, table(CLUBBING, {"raw_product_code": "P1"})
        )
    )
    assert re.search(r"Join\(skew=true\) \[stockist_code", plan)


def test_join_with_aggregate_splits_skewed_partition(hot_sales):
    totals_df = summarize(hot_sales, ["stockist_code"], total=F.sum("amount"))
    assert "skew=true" in get_final_plan(
        skew_safe_join(hot_sales, totals_df, ["stockist_code"], "left")
    )


def test_connected_components_scale_to_20k_node_chain(spark):
    edges = spark.range(20_000).selectExpr(
        "concat(hash(id), '/', id) AS who", "explode(array(id, id + 1)) AS shares"
    )
    assert collect_multiset(
        find_connected_components(edges, "who", "shares"), "members", "links"
    ) == {(20_000, 20_001): 20_000}


def test_downline_scales_to_100k_level_hierarchy(spark):
    employees = spark.range(100_000).selectExpr(
        "string(id) AS emp_id", "string(id - 1) AS manager_emp_id"
    )
    assert get_downline(employees, "0").filter("depth = int(emp_id)").count() == 100_000


def test_team_sales_scale_to_1k_level_hierarchy(spark):
    employees = spark.range(1000).selectExpr(
        "id", "string(id) AS emp_id", "string(id + 1) AS manager_emp_id"
    )
    mapping = employees.selectExpr(
        "id", "emp_id AS stockist_code", "emp_id AS be_emp_id_1"
    ).to(MAPPING.schema)
    sales = employees.selectExpr("emp_id AS stockist_code", "1 AS amount").to(
        SALES.schema
    )
    totals_df = team_sales(sales, mapping, management_chains(employees))
    assert collect_by_key(totals_df, "emp_id", "amount", "own_amount") == {
        str(n): (n + 1, 1) for n in range(1000)
    }


def test_team_sales_preserve_cents_when_amounts_exceed_double_precision():
    amounts = {"a": "9000000000000000.01", "b": "-9000000000000000.00"}
    sales = table(
        SALES,
        *[{"stockist_code": rep, "amount": amount} for rep, amount in amounts.items()],
    )
    mapping = table(
        MAPPING, *[{"stockist_code": rep, "be_emp_id_1": rep} for rep in amounts]
    )
    totals_df = team_sales(
        sales, mapping, management_chains(org(boss=None, a="boss", b="boss"))
    )
    assert collect_by_key(totals_df, "emp_id", "amount")["boss"] == 0.01


def test_top_stockists_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(QUERIES["top_stockists_per_manager"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_team_totals_prune_columns_and_avoid_expensive_operators(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(QUERIES["target_achievement"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<period_year:int,period_month:int,stockist_code:string,amount:decimal(18,2)>"
        in plan
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_ranks_are_stable_after_shuffle_output_loss(spark, scores, as_if_large):
    ranked_df = ranking.with_position(scores, [], [F.desc("score"), "id"])
    rows_before = ranked_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert ranked_df.collect() == rows_before
    assert sorted(row.position for row in rows_before) == list(range(1, 901))


@pytest.mark.parametrize(
    ("query", "condition", "column"),
    [
        ("scope_stock_statement", "true", "primary_units"),
        ("coverage_gap_by_month", "period_year = 2026", "total_amount"),
        ("target_achievement", "period_year = 2026", "sales"),
    ],
)
def test_prunes_sales_partitions_of_other_periods(
    spark, warehouse, tmp_path, query, condition, column
):
    base_row = {"period_month": 1, "stockist_code": "S", "quantity": 2, "amount": 2}
    rows = [base_row | {"period_year": year} for year in (2020, 2026)]
    warehouse.stored(SALES).replace(table(SALES, *rows))
    warehouse.stored(MAPPING).replace(
        table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "E"})
    )
    warehouse.stored(EMPLOYEES).replace(table(EMPLOYEES, {"emp_id": "E"}))
    warehouse.stored(STOCK_STATEMENTS).replace(
        table(STOCK_STATEMENTS, rows[1] | {"scope_emp_id": "E"})
    )
    warehouse.stored(TARGETS).replace(table(TARGETS))
    # Corrupt the 2020 file so the query fails unless that partition is pruned.
    (old_file,) = tmp_path.rglob("period_year=2020/*/*.parquet")
    old_file.write_bytes(b"not parquet")
    assert QUERIES[query](spark, warehouse.path).filter(condition).first()[column] == 2
