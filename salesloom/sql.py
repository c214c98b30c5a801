"""Register warehouse tables, the attributed sales view and table functions for ad-hoc SQL.

``downline(root)`` returns the ``emp_id`` of the root and its descendants, ``upline(person)`` that of the person and
their ancestors, ``team_sales(root)`` a team's monthly sales, and ``get_uploaded_files()`` the upload list::

    SELECT sum(amount) FROM sales_attributed WHERE be_emp_id IN (SELECT emp_id FROM downline('E9'));
    SELECT e.emp_id, count(*) FROM employees e, LATERAL downline(e.emp_id) GROUP BY e.emp_id;
    SELECT u.emp_id, s.* FROM upline('E9') u, LATERAL team_sales(u.emp_id) s WHERE s.period_year = 2026;

All functions are SQL UDFs, so Spark inlines and optimizes them without starting a Python worker. They resolve tables
by name on every call, so they always reflect the current data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesloom.functions.money import AMOUNT_SUM_TYPE
from salesloom.operators.attribution import (
    PARTS_PER_SALE,
    create_attribution_view,
    build_row_shares_sql,
)
from salesloom.operators.teams import BLOCK_SIZE, explode_blocks_sql, team_ranges
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, SALES, TABLES
from salesloom.sources import views
from salesloom.sources.scratch import checkpoint
from salesloom.sources.warehouse import Warehouse

# Checksum of the hierarchy, used to detect changes to any reporting line.
HIERARCHY_DIGEST_SQL = (
    "SELECT coalesce(bit_xor(xxhash64(emp_id, manager_emp_id)), 0) FROM employees"
)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register every available warehouse table, plus the views and functions whose source tables exist."""
    available_specs = [spec for spec in TABLES.values() if warehouse.has(spec)]
    warehouse.expose(*(spec for spec in available_specs if spec != EMPLOYEES))
    if EMPLOYEES in available_specs:
        offer_teams(warehouse)
    if SALES in available_specs:
        offer_uploads(warehouse)
    if MAPPING in available_specs:
        offer_shares(warehouse)
    if all(spec in available_specs for spec in (SALES, MAPPING, CLUBBING)):
        create_attribution_view(
            warehouse.spark, "sales_attributed", SALES.name, MAPPING.name, CLUBBING.name
        )
    if all(spec in available_specs for spec in (SALES, MAPPING, EMPLOYEES)):
        _register_team_sales(warehouse.spark)


def offer_teams(warehouse: Warehouse) -> None:
    """Register ``employees``, ``team_ranges``, ``downline(root)`` and ``upline(person)``.

    Both functions return no rows for an unknown ID. Each call is an equi-join on the ranges, regardless of hierarchy
    depth. The ranges are recomputed when a job changes the employees table.
    """
    views.add_view_listener(warehouse.spark, EMPLOYEES.name, _register_team_members)
    warehouse.expose(EMPLOYEES)
    warehouse.spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION downline(root STRING) RETURNS TABLE (emp_id STRING)
        COMMENT 'The root and everyone below, each once'
        RETURN SELECT emp_id FROM team_members WHERE root_emp_id = root
    """)
    warehouse.spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION upline(person STRING) RETURNS TABLE (emp_id STRING)
        COMMENT 'The person and everyone above, each once'
        RETURN SELECT root_emp_id FROM team_members WHERE emp_id = person
    """)


def offer_uploads(warehouse: Warehouse) -> None:
    """Define ``primary_sales`` and ``get_uploaded_files()``, which has a row for each upload minute and period."""
    warehouse.expose(SALES)
    warehouse.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION get_uploaded_files() RETURNS TABLE (
            upload_group_id STRING, period_year INT, period_month INT, row_count BIGINT, total_amount {AMOUNT_SUM_TYPE},
            uploaded_at TIMESTAMP_NTZ, uploaded_by STRING
        )
        COMMENT 'The uploads held in the sales'
        RETURN SELECT left(string(uploaded_at), 16), period_year, period_month, sum(lines), sum(amount),
                      min(uploaded_at), min(uploaded_by)
        FROM (
            SELECT uploaded_at, uploaded_by, period_year, period_month, count(*) AS lines, sum(amount) AS amount
            FROM primary_sales GROUP BY ALL
        )
        GROUP BY ALL
    """)


def offer_shares(warehouse: Warehouse) -> None:
    """Register ``stockist_mapping`` and ``stockist_shares`` for exact attribution of aggregated sales in SQL.

    For each sale to a ``stockist_code``, an ``emp_id`` is credited with ``shares`` rows and ``parts`` sixths of it.
    """
    warehouse.expose(MAPPING)
    warehouse.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW stockist_shares AS
        SELECT stockist_code, emp_id, sum(parts) AS parts, sum(shares) AS shares
        FROM (SELECT stockist_code, inline({build_row_shares_sql()}) FROM stockist_mapping WHERE stockist_code IS NOT NULL)
        GROUP BY stockist_code, emp_id
    """)


def _register_team_sales(spark: SparkSession) -> None:
    """Register ``team_sales(root)``.

    Sales are pre-aggregated by stockist and then by employee to avoid join skew. Only the final totals are rounded.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION team_sales(root STRING) RETURNS TABLE (
            period_year INT, period_month INT, quantity DECIMAL(28, 4), amount DECIMAL(28, 4)
        )
        COMMENT 'What is credited to the root and everyone below, by fiscal month'
        RETURN SELECT period_year, period_month, round(sum(quantity) / {PARTS_PER_SALE}, 4), round(sum(amount) / {PARTS_PER_SALE}, 4)
        FROM (
            SELECT emp_id, period_year, period_month, sum(quantity * parts) AS quantity, sum(amount * parts) AS amount
            FROM (
                SELECT stockist_code, period_year, period_month,
                       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(amount), 0) AS amount
                FROM primary_sales GROUP BY ALL
            )
            JOIN stockist_shares USING (stockist_code) GROUP BY ALL
        )
        JOIN team_members USING (emp_id) WHERE root_emp_id = root GROUP BY period_year, period_month
    """)


def _register_team_members(spark: SparkSession) -> None:
    """Register ``team_members`` using team ranges built from the current employees.

    If the ``employees`` view is later replaced manually and its digest no longer matches, ``team_members`` falls back
    to a recursive CTE. The fallback is slow but avoids stale results.
    """
    checkpoint(team_ranges(spark.table(EMPLOYEES.name))).createOrReplaceTempView(
        "team_ranges"
    )
    (digest,) = spark.sql(HIERARCHY_DIGEST_SQL).first()
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW team_members AS
        WITH RECURSIVE walked(root_emp_id, emp_id) MAX RECURSION LEVEL {2**31 - 1} AS (
            SELECT emp_id, emp_id FROM employees WHERE ({HIERARCHY_DIGEST_SQL}) != {digest}
            UNION ALL
            SELECT w.root_emp_id, e.emp_id
            FROM walked w JOIN employees e ON e.manager_emp_id = w.emp_id AND e.emp_id != w.root_emp_id
        )
        SELECT team.emp_id AS root_emp_id, member.emp_id
        FROM (SELECT *, {explode_blocks_sql("team_first", "team_last")} FROM team_ranges) team
        JOIN team_ranges member
            ON member.position DIV {BLOCK_SIZE} = team.block AND member.position BETWEEN team.team_first AND team.team_last
        WHERE ({HIERARCHY_DIGEST_SQL}) = {digest}
        UNION ALL
        SELECT root_emp_id, emp_id FROM walked
    """)
