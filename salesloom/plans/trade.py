"""Queries for sales by product, territory and stockist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import trade
from salesloom.schemas import CLUBBING, MAPPING, SALES, TARGETS
from salesloom.sources.warehouse import read_tables


def merge_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per product, mapping alternate codes to their canonical code."""
    return trade.compute_product_totals(*read_tables(spark, data_dir, SALES, CLUBBING))


def territory_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual sales by zone, region, area and territory, with subtotals."""
    return trade.roll_up_territory_sales(*read_tables(spark, data_dir, SALES, MAPPING))


def hq_product_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sales with plan by territory, product and month."""
    return trade.compare_plan_to_actual(
        *read_tables(spark, data_dir, SALES, CLUBBING, TARGETS)
    )


def stockist_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stockists as A, B or C by their share of each year's sales."""
    return trade.assign_abc_classes(*read_tables(spark, data_dir, SALES))


def stockist_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned stockists per territory and month."""
    return trade.compute_monthly_retention(*read_tables(spark, data_dir, SALES))


def find_unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find sales lines whose unit price is far from the product's median, e.g. due to a data entry error."""
    return trade.find_price_outliers(
        *read_tables(spark, data_dir, SALES, CLUBBING), factor
    )


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of sales line amounts per brand and year."""
    return trade.estimate_amount_quantiles(
        *read_tables(spark, data_dir, SALES, CLUBBING)
    )
