import re
from collections import Counter

import pytest

from salesloom.operators.hierarchy import management_chains
from salesloom.operators.performance import team_sales
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, SALES
from salesloom.sources.warehouse import Warehouse
from salesloom.sql import offer_teams, register_warehouse
from tests.support import collect_multiset, org, parse_timestamp, table
from tests.test_hierarchy import (
    make_cycle_with_long_tail,
    make_random_hierarchy,
    walk_manager_chain,
)


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_hierarchy_functions_support_literals_subqueries_and_lateral_joins(
    session, warehouse
):
    managers = make_random_hierarchy(2) | make_cycle_with_long_tail()
    warehouse.stored(EMPLOYEES).replace(org(**managers))
    offer_teams(Warehouse(session, warehouse.path))
    closure = Counter(
        (root, emp_id)
        for emp_id in managers
        for root in walk_manager_chain(managers, emp_id)
    )
    lateral_df = session.sql(
        "SELECT e.emp_id, t.emp_id FROM employees e, LATERAL downline(e.emp_id) t"
    )
    assert collect_multiset(lateral_df) == closure
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        lateral_df._jdf.queryExecution().executedPlan().toString(),
    )
    subquery_df = session.sql(
        "SELECT emp_id FROM employees WHERE emp_id IN (SELECT emp_id FROM downline('C3'))"
    )
    assert collect_multiset(subquery_df) == Counter(
        (emp_id,) for root, emp_id in closure if root == "C3"
    )
    assert session.sql(
        "SELECT * FROM downline(NULL) UNION ALL SELECT * FROM downline('GONE')"
    ).isEmpty()

    assert (
        collect_multiset(
            session.sql(
                "SELECT u.emp_id, e.emp_id FROM employees e, LATERAL upline(e.emp_id) u"
            )
        )
        == closure
    )
    assert session.sql(
        "SELECT * FROM upline(NULL) UNION ALL SELECT * FROM upline('GONE')"
    ).isEmpty()


def test_team_sales_sql_function_matches_operator(session, awkward_dir):
    register_warehouse(Warehouse(session, awkward_dir))
    sales, mapping, employees = (
        session.table(spec.name) for spec in (SALES, MAPPING, EMPLOYEES)
    )
    decimal_casts = [
        f"cast({name} AS decimal(28, 4))" for name in ("quantity", "amount")
    ]
    totals_df = team_sales(sales, mapping, management_chains(employees))
    expected = collect_multiset(
        totals_df.selectExpr("emp_id", "period_year", "period_month", *decimal_casts)
    )
    lateral_df = session.sql(
        "SELECT e.emp_id, s.* FROM employees e, LATERAL team_sales(e.emp_id) s"
    )
    assert collect_multiset(lateral_df) == expected
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        lateral_df._jdf.queryExecution().executedPlan().toString(),
    )
    root_totals = Counter(row[1:] for row in expected if row[0] == "E1")
    assert (
        root_totals
        and collect_multiset(session.sql("SELECT * FROM team_sales('E1')"))
        == root_totals
    )
    upline_ids = {
        emp_id for (emp_id,) in session.sql("SELECT * FROM upline('E9')").collect()
    }
    chained_df = session.sql(
        "SELECT u.emp_id, s.* FROM upline('E9') u, LATERAL team_sales(u.emp_id) s"
    )
    assert upline_ids and collect_multiset(chained_df) == Counter(
        row for row in expected if row[0] in upline_ids
    )


def test_sql_functions_reflect_table_writes_and_manually_replaced_views(
    session, warehouse
):
    def make_sale_df(upload_time):
        uploaded_at = parse_timestamp(f"2026-03-08 {upload_time}")
        return table(
            SALES,
            {"id": None, "stockist_code": "S", "amount": 5, "uploaded_at": uploaded_at},
        )

    def get_total_and_uploads():
        total_sql = "SELECT sum(amount) FROM sales_attributed WHERE be_emp_id IN (SELECT emp_id FROM downline('boss'))"
        uploads = session.sql(
            "SELECT upload_group_id FROM get_uploaded_files()"
        ).collect()
        return session.sql(total_sql).first()[0], {
            group_id[-5:] for (group_id,) in uploads
        }

    warehouse.stored(EMPLOYEES).replace(org(boss=None, rep=None))
    warehouse.stored(MAPPING).replace(
        table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "rep"})
    )
    warehouse.stored(CLUBBING).replace(table(CLUBBING))
    warehouse.stored(SALES).replace(make_sale_df("02:30"))
    register_warehouse(Warehouse(session, warehouse.path))
    assert get_total_and_uploads() == (None, {"02:30"})

    warehouse.stored(EMPLOYEES).replace(org(boss=None, rep="boss"))
    warehouse.stored(SALES).append(make_sale_df("02:31"))
    assert (
        get_total_and_uploads() == (10, {"02:30", "02:31"})
        and session.table("team_ranges").filter("depth = 1").count() == 1
    )

    override_sql = "SELECT * FROM VALUES ('boss', 'new'), ('new', 'boss') AS people(emp_id, manager_emp_id)"
    session.sql(override_sql).createOrReplaceTempView(EMPLOYEES.name)
    assert collect_multiset(session.sql("SELECT * FROM downline('boss')")) == Counter(
        [("boss",), ("new",)]
    )
