"""CLI subcommands. Each public function's parameters after ``warehouse`` become its command-line options."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import LAKH
from salesloom.jobs import (
    dashboard,
    edits,
    employees,
    imports,
    integrity,
    mapping,
    sales,
    targets,
    upkeep,
)
from salesloom.jobs.deliveries import load_delivery
from salesloom.jobs.release import Uploads, run_release
from salesloom.jobs.reports import audit_reports, audit_workbooks, write_cells
from salesloom.operators import coverage, hierarchy, master, reports, sheets
from salesloom.operators.arborescence import find_candidate_managers
from salesloom.operators.attribution import summarize_attribution_history
from salesloom.operators.edits import PAYLOAD_COLUMNS
from salesloom.operators.teams import TeamIndexType, index_teams
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    MASTER,
    REPORT_ROWS,
    SALES,
    STOCK_ITEMS,
    TABLES,
    TARGET_SHEET,
    TARGETS,
    SchemaError,
)
from salesloom.sources.database import Connection, read_database
from salesloom.sources.files import Folder
from salesloom.sources.lookup_store import LookupStore, write_lookup_store
from salesloom.sources.scratch import save_parquet
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbook_source import read_workbook_cells
from salesloom.sources.workbooks import read_sheets, read_workbook_files
from salesloom.sql import register_warehouse
from salesloom.streaming import sales as live
from salesloom.streaming.attribution import (
    start_live_credit_stream,
    get_live_team_sales,
)
from salesloom.streaming.edits import apply_arriving_edits
from salesloom.streaming.inbox import watch_inbox
from salesloom.streaming.mapping import follow_mapping_updates
from salesloom.streaming.workbooks import ingest_folder

Profile = Literal["standard", "monthly", "multi-month", "register"]
ImportableTable = Literal[
    "primary_sales", "employees", "stockist_mapping", "product_clubbing", "targets"
]
CompactableTable = Literal[
    "primary_sales", "targets", "stock_statements", "stock_statement_items"
]
StreamName = Literal[
    "credit",
    "uploads",
    "achievement",
    "unmapped",
    "workbooks",
    "stock-edits",
    "mapping",
]


def import_csv(warehouse: Warehouse, table: ImportableTable, path: str) -> None:
    """Load CSV files, appending new sales files or overwriting a master table."""
    if table == SALES.name:
        imports.import_sales(warehouse, path)
    else:
        imports.import_master(warehouse, TABLES[table], path)


def import_delivery(warehouse: Warehouse, path: str, by: str, at: datetime) -> None:
    """Incrementally load cumulative sales extracts, appending only lines not already in the sales table."""
    load_delivery(warehouse, path, by, at)


def import_database(
    warehouse: Warehouse,
    table: ImportableTable,
    connection_file: str,
    source: str,
    split_by: str | None = None,
) -> None:
    """Overwrite a table from a JDBC source. The JSON file provides the ``url`` and properties such as ``password``."""
    settings = json.loads(Path(connection_file).read_text())
    source_df = read_database(
        warehouse.spark,
        Connection(settings.pop("url"), settings),
        table=source,
        split_by=split_by,
    )
    warehouse.stored(TABLES[table]).replace(source_df)


def upload(
    warehouse: Warehouse,
    by: str,
    at: datetime,
    workbooks: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> None:
    """Append sales from workbooks (optionally assigned to a fiscal month) or from the report_rows table."""
    if (year, month) != (None, None) and not (
        workbooks and year and month in range(1, 13)
    ):
        raise ValueError(
            "a period needs workbooks, a year, and a month from 1 (April) to 12 (March)"
        )
    if workbooks:
        period = {
            "period_year": F.lit(year).cast("int"),
            "period_month": F.lit(month).cast("int"),
        }
        sales.upload_workbooks(
            warehouse,
            read_workbook_files(warehouse.spark, workbooks).withColumns(period),
            by,
            at,
        )
    else:
        sales.upload_reports(warehouse, warehouse.read(REPORT_ROWS), by, at)


def reload(
    warehouse: Warehouse,
    year: int,
    months: list[int],
    by: str,
    at: datetime,
    workbooks: str | None = None,
) -> None:
    """Overwrite the sales partitions for the given fiscal months with report lines."""
    sales.reload_periods(
        warehouse,
        _read_report_rows(warehouse, workbooks),
        [(year, month) for month in months],
        by,
        at,
    )


def delete_upload(warehouse: Warehouse, minute: str) -> None:
    """Remove the sales uploaded in a minute such as '2026-05-03 14:07'."""
    sales.delete_upload(warehouse, minute)


def remove_reuploads(warehouse: Warehouse) -> None:
    """Move sales lines that duplicate an earlier upload to a separate table."""
    sales.remove_reuploads(warehouse)


def compact(
    warehouse: Warehouse,
    table: CompactableTable = "primary_sales",
    file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> None:
    """Compact the small files in each partition of a table to roughly the target file size."""
    upkeep.compact(warehouse.stored(TABLES[table]), file_bytes)


def apply_hierarchy(
    warehouse: Warehouse, top: str, workbook: str | None = None
) -> None:
    """Update employees' managers from the mapping and either a planning workbook or the target_sheet table."""
    reporting_lines = hierarchy.build_hierarchy(
        _load_target_sheet(warehouse, workbook), warehouse.read(MAPPING), top
    )
    employees.apply_reporting_lines(warehouse, reporting_lines, top)


def repair_hierarchy(
    warehouse: Warehouse, top: str, workbook: str | None = None
) -> DataFrame:
    """Like apply-hierarchy, but break all cycles at minimum cost and show the overridden reporting lines."""
    source_dfs = (
        warehouse.read(EMPLOYEES),
        _load_target_sheet(warehouse, workbook),
        warehouse.read(MAPPING),
    )
    employees.repair_reporting_lines(
        warehouse, find_candidate_managers(*source_dfs, top), top
    )
    return warehouse.derived(employees.OVERRULED_LINES).read()


def apply_edits(warehouse: Warehouse) -> None:
    """Merge the edit log into the employees table and both stock tables."""
    for table in PAYLOAD_COLUMNS:
        edits.apply_edit_log(warehouse, TABLES[table], warehouse.read(EDIT_LOG))


def refresh_mapping(warehouse: Warehouse, workbook: str | None = None) -> None:
    """Overwrite the mapping from master workbooks (the latest takes precedence) or the mapping_master table."""
    mapping.refresh_mapping(warehouse, _read_master(warehouse, workbook))


def ingest_masters(warehouse: Warehouse, workbooks: str) -> DataFrame:
    """Build the mapping_from_masters table from a folder of master workbooks and show any ingestion errors."""
    mapping.ingest_masters(warehouse, read_workbook_files(warehouse.spark, workbooks))
    return warehouse.derived(mapping.MASTER_PROBLEMS).read()


def repair_mapping(warehouse: Warehouse, workbook: str | None = None) -> None:
    """Backfill mapping rows from the master for unmapped stockists that have sales."""
    mapping.repair_missing_mappings(
        warehouse, warehouse.read(SALES), _read_master(warehouse, workbook)
    )


def repair_staffing(
    warehouse: Warehouse, workbook: str | None = None, registers: str | None = None
) -> None:
    """Backfill staff assignments from the master for stockists that are active in sales registers but have no rep."""
    report_lines = reports.extract_report_lines(
        _read_report_rows(warehouse, registers), reports.UNDATED_REGISTER_PROFILE
    )
    unassigned_stockists = coverage.active_no_rep_stockists(
        report_lines, warehouse.read(MAPPING)
    )
    mapping.apply_staffing(
        warehouse,
        master.suggest_staffing(
            unassigned_stockists, _read_master(warehouse, workbook)
        ),
    )


def rebuild_targets(
    warehouse: Warehouse, year: int, output: str, workbook: str | None = None
) -> None:
    """Export monthly targets per employee from a planning workbook or the target_sheet table."""
    targets.rebuild_targets(
        _load_target_sheet(warehouse, workbook), warehouse.read(EMPLOYEES), year, output
    )


def refresh_targets(
    warehouse: Warehouse, year: int, workbook: str | None = None
) -> None:
    """Overwrite one fiscal year of stored targets from a planning workbook or the target_sheet table."""
    targets.refresh_targets(
        warehouse,
        _load_target_sheet(warehouse, workbook),
        warehouse.read(EMPLOYEES),
        year,
    )


def round_targets(warehouse: Warehouse, workbook: str | None = None) -> None:
    """Store targets from a planning workbook or the target_sheet table, rounded to whole units preserving totals."""
    targets.store_rounded_shares(warehouse, _load_target_sheet(warehouse, workbook))


def month_end(
    warehouse: Warehouse,
    year: int,
    months: list[int],
    by: str,
    at: datetime,
    output: str,
    master_workbook: str | None = None,
    plan_workbook: str | None = None,
    sales_workbooks: str | None = None,
) -> None:
    """Apply employee edits, the master, the plan and the given months' sales as one release and publish its metrics."""
    input_sheets = _read_master(warehouse, master_workbook), _load_target_sheet(
        warehouse, plan_workbook
    )
    report_rows = _read_report_rows(warehouse, sales_workbooks)
    periods = [(year, month) for month in months]
    uploads = Uploads(
        warehouse.read(EDIT_LOG), *input_sheets, report_rows, year, periods
    )
    run_release(warehouse, uploads, Warehouse(warehouse.spark, output), by, at)


def check_keys(warehouse: Warehouse, output: str) -> DataFrame:
    """Write the sales, clubbing and stock rows with null or duplicate keys and show the invalid key values."""
    locations = {
        name: warehouse.location(TABLES[name])
        for name in integrity.KEYS
        if warehouse.has(TABLES[name])
    }
    return integrity.check_stored_keys(warehouse.spark, locations, output)


def store_for_lookup(
    warehouse: Warehouse, store: str, buckets: int | None = None
) -> None:
    """Copy the sales and the mapping to a new folder, bucketed for lookups by stockist and by territory."""
    write_lookup_store(warehouse.read(SALES), warehouse.read(MAPPING), store, buckets)


def look_up(
    warehouse: Warehouse, store: str, by: Literal["stockist", "hq"], code: str
) -> DataFrame:
    """Show the attribution history of one stockist or territory from a lookup store."""
    lookup_store = LookupStore(warehouse.spark, store)
    matched_sales = (
        lookup_store.stockist_sales(code)
        if by == "stockist"
        else lookup_store.territory_sales(code)
    )
    return summarize_attribution_history(
        matched_sales, lookup_store.mapping_by_lane(), "stockist_key"
    )


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run SQL over the tables, the view sales_attributed and the functions downline(root) and get_uploaded_files()."""
    register_warehouse(warehouse)
    return warehouse.spark.sql(statement)


def audit(
    warehouse: Warehouse,
    output: str,
    workbooks: str | None = None,
    profile: Profile = "standard",
) -> DataFrame:
    """Audit sales workbooks or the report_rows table for sales that the mapping does not cover."""
    audit_args = (warehouse.read(MAPPING), output, reports.PROFILES[profile])
    if workbooks:
        return audit_workbooks(
            read_workbook_files(warehouse.spark, workbooks), *audit_args
        )
    return audit_reports(warehouse.read(REPORT_ROWS), *audit_args)


def scan_cells(
    warehouse: Warehouse, workbooks: str, output: str, sheet: str | None = None
) -> DataFrame:
    """Export typed cells from a folder of workbooks."""
    return write_cells(read_workbook_files(warehouse.spark, workbooks), output, sheet)


def catalog_sheets(warehouse: Warehouse, workbooks: str, output: str) -> DataFrame:
    """Write a catalog of all sheets in a folder of workbooks."""
    cells = read_workbook_cells(
        warehouse.spark, Folder(warehouse.spark, workbooks).address
    )
    return save_parquet(sheets.catalog_sheets(cells), f"{output}/sheets")


def publish(
    warehouse: Warehouse,
    output: str,
    year: int,
    month: int,
    target_scale: int = LAKH,
    teams_as: TeamIndexType = "chains",
) -> None:
    """Publish the dashboard tables for a fiscal month. The target scale converts value targets to currency units."""
    dashboard.publish_dashboard(
        warehouse,
        Warehouse(warehouse.spark, output),
        year,
        month,
        target_scale,
        teams_as,
    )


def unused_folders(warehouse: Warehouse, table: str) -> None:
    """List the folders no longer referenced by a stored table's current version."""
    for folder in warehouse.derived(table).unused_folders():
        print(folder)


def watch(
    warehouse: Warehouse, job: StreamName, inbox: str, every: str | None = None
) -> None:
    """Run a streaming job on a folder, with a trigger interval such as '1 minute' or once over the available files."""
    spark, read = warehouse.spark, warehouse.read
    if job == "workbooks":
        query = ingest_folder(inbox, warehouse, every)
    elif job == "mapping":
        query = follow_mapping_updates(
            watch_inbox(spark, inbox, MASTER.schema), read(SALES), warehouse, every
        )
    elif job == "stock-edits":
        query = apply_arriving_edits(
            watch_inbox(spark, inbox, EDIT_LOG.schema), STOCK_ITEMS, warehouse, every
        )
    else:
        start_stream, static_tables = {
            "credit": (live.credit_arriving_sales, (MAPPING, CLUBBING)),
            "uploads": (live.track_uploads, ()),
            "achievement": (live.track_achievement, (MAPPING, TARGETS, EMPLOYEES)),
            "unmapped": (live.track_unmapped, (MAPPING,)),
        }[job]
        query = start_stream(
            watch_inbox(spark, inbox, SALES.schema),
            *map(read, static_tables),
            warehouse,
            every=every,
        )
    query.awaitTermination()


def watch_credit(
    warehouse: Warehouse, sales_inbox: str, mapping_inbox: str, every: str | None = None
) -> None:
    """Update the live_credit table by streaming sales and master rows from their input folders."""
    sales_stream = watch_inbox(warehouse.spark, sales_inbox, SALES.schema)
    mapping_stream = watch_inbox(warehouse.spark, mapping_inbox, MASTER.schema)
    start_live_credit_stream(
        sales_stream, mapping_stream, warehouse.read(MAPPING), warehouse, every
    ).awaitTermination()


def live_teams(
    warehouse: Warehouse, output: str, teams_as: TeamIndexType = "chains"
) -> DataFrame:
    """Export monthly sales per team from the latest watch-credit output, using the current hierarchy."""
    return save_parquet(
        get_live_team_sales(
            warehouse, index_teams(warehouse.read(EMPLOYEES), teams_as)
        ),
        f"{output}/team_sales",
    )


def _read_report_rows(warehouse: Warehouse, workbooks: str | None) -> DataFrame:
    if not workbooks:
        return warehouse.read(REPORT_ROWS)
    decoded = read_sheets(read_workbook_files(warehouse.spark, workbooks))
    _raise_on_problems(decoded.failures)
    return decoded.rows


def _read_master(warehouse: Warehouse, workbook: str | None) -> DataFrame:
    if not workbook:
        return warehouse.read_as_found(MASTER)
    master_rows = _read_sheet_table(warehouse, workbook, None, sheets.read_master_sheet)
    return master.merge_sheets_by_receipt(
        master_rows, read_workbook_files(warehouse.spark, workbook)
    )


def _load_target_sheet(warehouse: Warehouse, workbook: str | None) -> DataFrame:
    if not workbook:
        return warehouse.read_as_found(TARGET_SHEET)
    return _read_sheet_table(
        warehouse, workbook, sheets.TARGET_SHEET_NAME, sheets.read_target_sheet
    )


def _read_sheet_table(
    warehouse: Warehouse,
    path: str,
    sheet_name: str | None,
    parse_sheet: Callable[[DataFrame], sheets.SheetTable],
) -> DataFrame:
    decoded = read_sheets(read_workbook_files(warehouse.spark, path), sheet_name)
    table = parse_sheet(decoded.rows)
    _raise_on_problems(decoded.failures.union(table.rejected))
    if table.rows.isEmpty():
        raise SchemaError(f"{path} holds no rows")
    return table.rows


def _raise_on_problems(problems: DataFrame) -> None:
    """Raise ``SchemaError`` on any input error, so that jobs never modify stored data from partial input."""
    if first_problem := problems.first():
        raise SchemaError(f"{first_problem.file_name}: {first_problem.problem}")
