"""Queries for computing, upserting and validating stock and sales statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.edits import apply_edit_log
from salesloom.operators import stock
from salesloom.operators.hierarchy import management_chains
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    SALES,
    STOCK_ITEMS,
    STOCK_STATEMENTS,
)
from salesloom.sources.scratch import output_folder, save_parquet
from salesloom.sources.warehouse import Warehouse, read_tables

ENTERED_ITEM_COLUMNS = (
    *STOCK_ITEMS.key,
    *stock.ENTERED_UNITS,
    "sale_rate",
    "updated_by",
    "updated_at",
)


def scope_stock_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening, primary, secondary and closing units per scope and month."""
    statements, sales, mapping, employees = read_tables(
        spark, data_dir, STOCK_STATEMENTS, SALES, MAPPING, EMPLOYEES
    )
    return stock.compute_scope_statements(
        statements, sales, mapping, management_chains(employees)
    )


def item_stock_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the item statements to Parquet and return the derived units and values per stockist and product."""
    item_statements = save_parquet(
        _load_item_statements(spark, data_dir),
        f"{output_folder(spark, output, 'stock')}/completed_items",
    )
    return item_statements.select(*STOCK_ITEMS.key, *stock.ITEM_FIGURES)


def stock_carry_forward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose opening stock differs from the previous month's closing stock."""
    return stock.find_carry_forward_mismatches(_load_item_statements(spark, data_dir))


def stock_header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each statement header with the sum of its line items."""
    return stock.reconcile_headers(
        *read_tables(spark, data_dir, STOCK_STATEMENTS, STOCK_ITEMS)
    )


def upsert_stock_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log to the stock statements table and return the result."""
    source = Warehouse(spark, data_dir)
    return (
        apply_edit_log(
            source.sandbox(STOCK_STATEMENTS), STOCK_STATEMENTS, source.read(EDIT_LOG)
        )
        .read()
        .drop("id")
    )


def upsert_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log to the stock items table and return the user-entered values."""
    source = Warehouse(spark, data_dir)
    table = apply_edit_log(
        source.sandbox(STOCK_ITEMS), STOCK_ITEMS, source.read(EDIT_LOG)
    )
    return table.read().select(*ENTERED_ITEM_COLUMNS)


def _load_item_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    *tables, employees = read_tables(
        spark, data_dir, STOCK_ITEMS, SALES, MAPPING, CLUBBING, EMPLOYEES
    )
    return stock.compute_item_statements(*tables, management_chains(employees))
