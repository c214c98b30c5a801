"""Backfills for the streaming jobs. Each replays a full table as a stream and returns the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.teams import TeamIndexType, index_teams
from salesloom.plans.stock import ENTERED_ITEM_COLUMNS
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    MASTER,
    SALES,
    STOCK_ITEMS,
    TARGETS,
    WORKBOOKS,
)
from salesloom.sources.warehouse import Warehouse, read_tables
from salesloom.streaming import sales as live
from salesloom.streaming.attribution import (
    INTERNAL_COLUMNS,
    LIVE_INPUT,
    start_live_credit_stream,
    live_credit,
    get_live_team_sales,
)
from salesloom.streaming.edits import apply_arriving_edits
from salesloom.streaming.inbox import replay, replay_in_order
from salesloom.streaming.mapping import (
    get_credited_totals_table,
    follow_mapping_updates,
)
from salesloom.streaming.workbooks import ingest_workbooks, get_workbook_lines_table


def stream_attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales incrementally as files arrive and return the credited lines."""
    sales, mapping, clubbing = read_tables(spark, data_dir, SALES, MAPPING, CLUBBING)
    sandbox = Warehouse(spark, data_dir).sandbox()
    live.credit_arriving_sales(
        replay(sales.select(*live.CREDIT_INPUT)), mapping, clubbing, sandbox
    ).awaitTermination()
    return live.read_credited_sales(sandbox)


def stream_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track upload batches while replaying sales in ``uploaded_at`` order."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    sales = source.read(SALES).select(*live.UPLOADS_INPUT)
    replay_in_order(
        sales,
        "uploaded_at",
        lambda sales_stream: live.track_uploads(sales_stream, sandbox),
    )
    return live.upload_list(sandbox).read()


def stream_team_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each team's target achievement from the sales stream."""
    sales, *static_tables = read_tables(
        spark, data_dir, SALES, MAPPING, TARGETS, EMPLOYEES
    )
    sandbox = Warehouse(spark, data_dir).sandbox()
    live.track_achievement(
        replay(sales.select(*live.ACHIEVEMENT_INPUT)), *static_tables, sandbox
    ).awaitTermination()
    return live.team_progress(sandbox).read().drop("amount")


def stream_unmapped_stockists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the watch list of unmapped stockists from the sales stream."""
    sales, mapping = read_tables(spark, data_dir, SALES, MAPPING)
    sandbox = Warehouse(spark, data_dir).sandbox()
    live.track_unmapped(
        replay(sales.select(*live.UNMAPPED_INPUT)), mapping, sandbox
    ).awaitTermination()
    return live.get_watch_list_table(sandbox).read().drop("first_id", "bucket")


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of sales workbooks, skipping duplicates, and return the loaded lines."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    ingest_workbooks(
        replay(source.read(WORKBOOKS).filter("folder = 'sales'")), sandbox
    ).awaitTermination()
    return get_workbook_lines_table(sandbox).read()


def stream_stock_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log in micro-batches and return the resulting stock items."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(STOCK_ITEMS)
    apply_arriving_edits(
        replay(source.read(EDIT_LOG)), STOCK_ITEMS, sandbox
    ).awaitTermination()
    return sandbox.read(STOCK_ITEMS).select(*ENTERED_ITEM_COLUMNS)


def stream_mapping_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain credited sales per employee and period while streaming master rows as mapping updates."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(MAPPING)
    follow_mapping_updates(
        replay(source.read(MASTER)), source.read(SALES), sandbox
    ).awaitTermination()
    return (
        get_credited_totals_table(sandbox)
        .read()
        .drop("quantity_parts", "amount_parts", "bucket")
    )


def stream_live_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain credited sales per owner, stockist and period while streaming both sales and master rows."""
    return (
        live_credit(_backfill_live_credit(spark, data_dir))
        .read()
        .drop(*INTERNAL_COLUMNS)
    )


def stream_live_team_sales(
    spark: SparkSession, data_dir: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Compute monthly team sales from the live credit table, so remapping a stockist reattributes its past sales."""
    team_index = index_teams(*read_tables(spark, data_dir, EMPLOYEES), teams_as)
    return get_live_team_sales(_backfill_live_credit(spark, data_dir), team_index)


def _backfill_live_credit(spark: SparkSession, data_dir: str) -> Warehouse:
    sales, master_sheet, mapping = read_tables(spark, data_dir, SALES, MASTER, MAPPING)
    sandbox = Warehouse(spark, data_dir).sandbox()
    # Use one extra micro-batch for the mapping updates so that the last ones arrive after all sales.
    sales_stream = replay(sales.select(*LIVE_INPUT), batches=3)
    updates_stream = replay(master_sheet, batches=4)
    start_live_credit_stream(
        sales_stream, updates_stream, mapping, sandbox
    ).awaitTermination()
    return sandbox
