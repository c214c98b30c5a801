"""Queries for team and rep sales performance against targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.jobs import dashboard
from salesloom.jobs.release import RELEASE_TABLES, Uploads, run_release
from salesloom.operators import performance
from salesloom.operators.attribution import canonicalize_products
from salesloom.operators.hierarchy import management_chains
from salesloom.operators.teams import TeamIndexType, index_teams
from salesloom.plans.defaults import ADMIN, CURRENT_MONTH, FISCAL_YEAR, UPLOAD_TIME
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    MASTER,
    REPORT_ROWS,
    SALES,
    TARGET_SHEET,
    TARGETS,
)
from salesloom.sources.warehouse import Warehouse, read_tables


def manager_sales(spark: SparkSession, data_dir: str, by: str = "brand") -> DataFrame:
    """Aggregate each team's monthly sales by brand, canonical_product_code, hq_code or stockist_code."""
    sales, mapping, clubbing, employees = read_tables(
        spark, data_dir, SALES, MAPPING, CLUBBING, EMPLOYEES
    )
    return performance.team_sales(
        canonicalize_products(sales, clubbing),
        mapping,
        management_chains(employees),
        [*PERIOD_COLUMNS, by],
    )


def manager_targets(
    spark: SparkSession, data_dir: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Aggregate targets by team and month."""
    targets, employees = read_tables(spark, data_dir, TARGETS, EMPLOYEES)
    team_targets = performance.aggregate_team_targets(
        targets, index_teams(employees, teams_as)
    )
    return team_targets.withColumnsRenamed(
        {"period_year": "fiscal_year", "period_month": "month_num"}
    )


def target_achievement(
    spark: SparkSession, data_dir: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Compare each team's monthly and year-to-date sales with its target."""
    sales, mapping, targets, employees = read_tables(
        spark, data_dir, SALES, MAPPING, TARGETS, EMPLOYEES
    )
    return performance.target_achievement(
        sales, mapping, targets, index_teams(employees, teams_as)
    )


def team_months_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly sales and target from prefix sums, for hierarchies of any depth."""
    sales, mapping, targets, employees = read_tables(
        spark, data_dir, SALES, MAPPING, TARGETS, EMPLOYEES
    )
    return performance.compute_monthly_team_totals(
        sales, mapping, targets, index_teams(employees, "ranges")
    )


def manager_sales_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's monthly sales by brand, for hierarchies of any depth."""
    sales, mapping, clubbing, employees = read_tables(
        spark, data_dir, SALES, MAPPING, CLUBBING, EMPLOYEES
    )
    ranges = index_teams(employees, "ranges")
    return performance.team_sales(
        canonicalize_products(sales, clubbing),
        mapping,
        ranges,
        [*PERIOD_COLUMNS, "brand"],
    )


def manager_targets_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate targets by team and month, for hierarchies of any depth."""
    return manager_targets(spark, data_dir, "ranges")


def product_achievement(
    spark: SparkSession, data_dir: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Compute each team's achievement of its annual unit and value targets per product."""
    *tables, employees = read_tables(
        spark, data_dir, SALES, MAPPING, CLUBBING, TARGETS, EMPLOYEES
    )
    return performance.product_achievement(*tables, index_teams(employees, teams_as))


def yoy_growth(
    spark: SparkSession, data_dir: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Compute each team's year-over-year sales growth by month."""
    sales, mapping, employees = read_tables(spark, data_dir, SALES, MAPPING, EMPLOYEES)
    return performance.yoy_growth(sales, mapping, index_teams(employees, teams_as))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int = FISCAL_YEAR,
    month: int = CURRENT_MONTH,
) -> DataFrame:
    """Run the dashboard refresh and return the published metrics."""
    source = Warehouse(spark, data_dir)
    return dashboard.publish_dashboard(source, source.sandbox(), year, month).read()


def publish_dashboard_by_range(
    spark: SparkSession,
    data_dir: str,
    year: int = FISCAL_YEAR,
    month: int = CURRENT_MONTH,
) -> DataFrame:
    """Run the dashboard refresh using team ranges (one row per employee), for hierarchies of any depth."""
    source = Warehouse(spark, data_dir)
    return dashboard.publish_dashboard(
        source, source.sandbox(), year, month, teams_as="ranges"
    ).read()


def month_end_refresh(
    spark: SparkSession, data_dir: str, year: int = FISCAL_YEAR, month: int = 1
) -> DataFrame:
    """Compare each team's sales and target before and after all four uploads, with the change due to each upload."""
    source = Warehouse(spark, data_dir)
    raw_inputs = map(
        source.read_as_found, (EDIT_LOG, MASTER, TARGET_SHEET, REPORT_ROWS)
    )
    uploads = Uploads(*raw_inputs, fiscal_year=year, periods=[(year, month)])
    return run_release(
        source.sandbox(*RELEASE_TABLES), uploads, source.sandbox(), ADMIN, UPLOAD_TIME
    ).read()


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps by monthly target achievement, nationally and by region."""
    return performance.build_rep_leaderboard(
        *read_tables(spark, data_dir, SALES, MAPPING, TARGETS, EMPLOYEES)
    )


def top_stockists_per_manager(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each manager's top stockists by sales per fiscal year."""
    sales, mapping, employees = read_tables(spark, data_dir, SALES, MAPPING, EMPLOYEES)
    return performance.get_top_stockists(
        sales, mapping, employees, management_chains(employees), count
    )


def approx_team_stockist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stockists and stockist-product pairs per team and year."""
    sales, mapping, clubbing, employees = read_tables(
        spark, data_dir, SALES, MAPPING, CLUBBING, EMPLOYEES
    )
    return performance.estimate_team_reach(
        sales, mapping, clubbing, management_chains(employees)
    )
