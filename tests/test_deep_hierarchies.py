"""Test that ranges and chains give the same dashboard measures, and that deep hierarchies need only ranges."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from salesloom.jobs.dashboard import publish_dashboard
from salesloom.operators import performance
from salesloom.operators.teams import index_teams, scope_to_team
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, SALES, TARGETS
from salesloom.sources.warehouse import read_tables
from tests.support import assert_same_rows, collect_multiset, org, table

MEASURES = {
    "sales by territory": (
        partial(performance.team_sales, by=["hq_code"]),
        SALES,
        MAPPING,
    ),
    "sales by stockist": (
        partial(performance.team_sales, by=["stockist_code"]),
        SALES,
        MAPPING,
    ),
    "achievement": (performance.target_achievement, SALES, MAPPING, TARGETS),
    "achievement by product": (
        performance.product_achievement,
        SALES,
        MAPPING,
        CLUBBING,
        TARGETS,
    ),
    "growth": (performance.yoy_growth, SALES, MAPPING),
}


@pytest.fixture(scope="module")
def both_forms(spark, awkward_dir):
    (employees,) = read_tables(spark, awkward_dir, EMPLOYEES)
    return index_teams(employees, "ranges"), index_teams(employees, "chains")


@pytest.mark.parametrize("name", MEASURES)
def test_measures_match_for_ranges_and_chains(spark, awkward_dir, both_forms, name):
    measure, *specs = MEASURES[name]
    range_result, chain_result = (
        measure(*read_tables(spark, awkward_dir, *specs), teams).toArrow()
        for teams in both_forms
    )
    assert chain_result.num_rows > 0
    assert_same_rows(range_result, chain_result)


def test_publishes_one_row_per_employee_for_20k_level_hierarchy(spark, warehouse):
    linear_hierarchy = spark.range(20_000).selectExpr(
        "string(id) AS emp_id", "string(id - 1) AS manager_emp_id", "true AS active"
    )
    inputs = [
        (EMPLOYEES, org().unionByName(linear_hierarchy, allowMissingColumns=True)),
        (
            SALES,
            table(
                SALES,
                {
                    "stockist_code": "S",
                    "period_year": 2026,
                    "period_month": 1,
                    "amount": 50_000,
                },
            ),
        ),
        (
            MAPPING,
            table(
                MAPPING,
                {"stockist_code": "S", "be_emp_id_1": "4999", "be_emp_id_2": "14999"},
            ),
        ),
        (
            TARGETS,
            table(
                TARGETS,
                {
                    "emp_id": "19999",
                    "year": 2026,
                    "month_num": 1,
                    "val_target_per_be": 1,
                },
            ),
        ),
        (CLUBBING, table(CLUBBING)),
    ]
    for spec, df in inputs:
        warehouse.stored(spec).replace(df)
    output = warehouse.sandbox()
    dashboard = publish_dashboard(warehouse, output, 2026, 1, teams_as="ranges").read()

    assert collect_multiset(dashboard, "month_sales", "achievement_pct") == {
        (50_000, 50): 5_000,
        (25_000, 25): 10_000,
        (0, 0): 5_000,
    }
    assert dashboard.filter(
        F.col("team_size") != 20_000 - F.col("emp_id").cast("int")
    ).isEmpty()
    ranges = output.derived("team_ranges").read()
    attributed_sales = output.derived("sales_attributed").read()
    assert ranges.count() == 20_000
    assert collect_multiset(
        scope_to_team(attributed_sales, ranges, "5000", "be_emp_id"), "be_emp_id"
    ) == {("14999",): 1}

    with pytest.raises(ValueError, match="has its teams as ranges"):
        publish_dashboard(warehouse, output, 2026, 1)
    assert not output.derived("team_members").exists()


def test_rejects_unknown_team_representation_before_writing(warehouse, tmp_path):
    with pytest.raises(ValueError, match="chains or ranges"):
        index_teams(org(), "pairs")
    with pytest.raises(ValueError, match="chains or ranges"):
        publish_dashboard(warehouse, warehouse, 2026, 1, teams_as="pairs")
    assert not (tmp_path / "warehouse").exists()
