from collections import defaultdict

import pytest

from salesloom.jobs.dashboard import publish_dashboard
from salesloom.operators import performance, stock
from salesloom.operators.attribution import attribute_sales
from salesloom.operators.hierarchy import management_chains
from salesloom.schemas import (
    CLUBBING,
    EMPLOYEES,
    MAPPING,
    SALES,
    STOCK_ITEMS,
    TARGETS,
    SchemaError,
)
from salesloom.sources.warehouse import Warehouse, read_tables
from tests.support import collect_multiset, collect_by_key, org, table


@pytest.fixture(scope="module")
def chains():
    return management_chains(org(boss=None, a="boss", b="boss"))


@pytest.fixture(scope="module")
def mapping():
    return table(
        MAPPING,
        {
            "stockist_code": "S",
            "be_emp_id_1": "a",
            "be_emp_id_2": "b",
            "be_emp_id_3": "left",
        },
    )


def make_sale(year: int, month: int, amount, quantity=None) -> dict:
    line = {
        "stockist_code": "S",
        "raw_product_code": "P",
        "amount": amount,
        "quantity": quantity,
    }
    return line | {"period_year": year, "period_month": month}


def test_january_targets_join_to_sales_by_fiscal_year(mapping, chains):
    sales = table(SALES, make_sale(2026, 9, 30_000), make_sale(2026, 10, 150_000))
    targets = table(
        TARGETS, {"emp_id": "a", "year": 2027, "month_num": 10, "val_target_per_be": 2}
    )
    result = performance.target_achievement(sales, mapping, targets, chains).filter(
        "emp_id = 'boss'"
    )
    columns = (
        "period_year",
        "sales",
        "target",
        "achievement_pct",
        "ytd_achievement_pct",
    )
    assert collect_by_key(result, "period_month", *columns) == {
        9: (2026, 20_000, 0, None, None),
        10: (2026, 100_000, 200_000, 50, 60),
    }


def test_alias_code_sales_count_toward_canonical_product_annual_target(mapping, chains):
    sales = table(SALES, make_sale(2026, 1, 150_000, 30))
    clubbing = table(
        CLUBBING, {"raw_product_code": "P", "canonical_product_code": "main"}
    )
    march_target = {
        "emp_id": "a",
        "year": 2027,
        "month_num": 12,
        "val_target_per_be": 2,
        "unit_target_per_be": 80,
    }
    targets = table(
        TARGETS, *[march_target | {"product_code": code} for code in ("main", "unsold")]
    )
    result = performance.product_achievement(
        sales, mapping, clubbing, targets, chains
    ).filter("emp_id = 'boss'")
    assert collect_by_key(
        result,
        "product_code",
        "period_year",
        "units",
        "unit_achievement_pct",
        "achievement_pct",
    ) == {
        "main": (2026, 20, 25, 50),
        "unsold": (2026, 0, 0, 0),
    }


def test_yoy_growth_requires_prior_year_and_split_amounts_cancel_exactly(
    mapping, chains
):
    offsetting_sales = [
        make_sale(2025, 1, amount) for amount in ("0.10", "0.20", "-0.30")
    ]
    sales = table(
        SALES,
        make_sale(2023, 1, 3),
        *offsetting_sales,
        make_sale(2026, 1, 3),
        make_sale(2027, 1, 9),
    )
    result = performance.yoy_growth(sales, mapping, chains).filter("emp_id = 'a'")
    assert collect_by_key(result, "period_year", "prior_amount", "growth_pct") == {
        2023: (None, None),
        2025: (None, None),
        2026: (0, None),
        2027: (1, 200),
    }


def test_team_sales_equal_own_sales_plus_direct_report_team_sales(spark, awkward_dir):
    sales, mapping = read_tables(spark, awkward_dir, SALES, MAPPING)
    managers = {
        "E1": None,
        "E2": "E1",
        "E3": "E2",
        "E9": "E3",
        "E10": "E3",
        "E11": "E10",
        "E4": "E1",
    }
    teams = performance.team_sales(
        sales, mapping, management_chains(org(**managers)), ["stockist_code"]
    ).collect()
    subteam_totals = defaultdict(float)
    for team in teams:
        subteam_totals[managers[team.emp_id], team.stockist_code] += team.amount
    assert teams
    for team in teams:
        assert team.amount == pytest.approx(
            team.own_amount + subteam_totals[team.emp_id, team.stockist_code]
        )


def test_explicit_sale_rate_overrides_purchase_price_even_when_zero(mapping, chains):
    line = {
        "scope_emp_id": "boss",
        "period_year": 2026,
        "stockist_code": "S",
        "product_code": "P",
    }
    line["secondary_units"] = 5
    items = table(
        STOCK_ITEMS,
        *[
            line | {"period_month": m, "sale_rate": r}
            for m, r in ((1, None), (2, 0), (3, None))
        ],
    )
    sales = table(
        SALES,
        make_sale(2026, 1, 30, 3),
        make_sale(2026, 2, 30, 3),
        make_sale(2026, 3, 30, 1),
        make_sale(2026, 3, 0, -1),
    )
    statements = stock.compute_item_statements(
        items, sales, mapping, table(CLUBBING), chains
    )
    assert collect_by_key(
        statements,
        "period_month",
        "primary_units",
        "sale_rate",
        "closing_units",
        "closing_value",
    ) == {
        1: (2, 10, -3, -30),
        2: (2, 0, -3, 0),
        3: (0, None, -5, None),
    }


def test_publish_resumes_after_interruption(spark, awkward_dir, warehouse, stop_before):
    source = Warehouse(spark, awkward_dir)
    stop_before("dashboard")
    with pytest.raises(InterruptedError):
        publish_dashboard(source, warehouse, 2026, 9)
    assert not warehouse.derived("dashboard").exists()
    row_counts = {
        name: warehouse.derived(name).read().count()
        for name in ("sales_attributed", "team_members")
    }

    dashboard = publish_dashboard(source, warehouse, 2026, 9).read()
    assert dashboard.count() == source.read(EMPLOYEES).filter("active").count()
    assert {
        name: warehouse.derived(name).read().count() for name in row_counts
    } == row_counts


def test_republish_rewrites_only_changed_partitions(warehouse, mapping):
    def make_sale_with_id(sale_id: int, month: int | None) -> dict:
        return {
            "id": sale_id,
            "stockist_code": "S",
            "period_year": 2026,
            "period_month": month,
            "amount": 3,
        }

    def publish_and_list_files() -> set[str]:
        publish_dashboard(warehouse, output, 2026, 1)
        attributed = output.derived("sales_attributed").read()
        assert collect_multiset(attributed) == collect_multiset(
            attribute_sales(*map(warehouse.read, (SALES, MAPPING, CLUBBING)))
        )
        return set(attributed.inputFiles())

    output = warehouse.sandbox()
    sales = table(
        SALES,
        make_sale_with_id(1, 1),
        make_sale_with_id(2, 2),
        make_sale_with_id(3, None),
    )
    empty_tables = [(spec, table(spec)) for spec in (CLUBBING, TARGETS, EMPLOYEES)]
    for spec, df in ((SALES, sales), (MAPPING, mapping), *empty_tables):
        warehouse.stored(spec).replace(df)
    first_files = publish_and_list_files()
    warehouse.stored(SALES).replace_partitions(
        table(SALES, make_sale_with_id(4, None)), [(2026, 2)]
    )
    second_files = publish_and_list_files()
    assert (
        first_files & second_files
        == {name for name in first_files if "/period_month=1/" in name}
        != set()
    )
    warehouse.stored(MAPPING).replace(
        table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "a"})
    )
    assert not second_files & publish_and_list_files()


def test_publish_validates_input_schemas_before_writing(spark, tmp_path, warehouse):
    wrong_type_sales = table(SALES, {}).selectExpr(
        "* EXCEPT (amount)", "double(amount) AS amount"
    )
    wrong_type_sales.write.parquet(str(tmp_path / "primary_sales.parquet"))
    with pytest.raises(SchemaError, match="amount is double"):
        publish_dashboard(Warehouse(spark, str(tmp_path)), warehouse, 2026, 9)
    assert not (tmp_path / "warehouse").exists()
