"""Rebuild targets from the planning sheet, either as an export or in the stored table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesloom.functions.fiscal import target_fiscal_year
from salesloom.operators import allocation
from salesloom.operators.rounding import round_shares, find_rounding_violations
from salesloom.operators.sheets import (
    TARGET_SHEET_NAME,
    SheetTable,
    read_target_drafts,
    read_target_sheet,
)
from salesloom.parallel import run_concurrently
from salesloom.schemas import TARGETS
from salesloom.sources.extracts import write_csv, write_json
from salesloom.sources.scratch import materialize, save_parquet
from salesloom.sources.stored import StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbooks import read_sheets

log = logging.getLogger(__name__)

EXPORT_ORDER = (
    "emp_id",
    "product_code",
    "brand",
    "year",
    "month_num",
    "hq_code",
    "hq_name",
    "val_target_total",
)


def rebuild_targets(
    sheet: DataFrame, employees: DataFrame, fiscal_year: int, output_dir: str
) -> DataFrame:
    """Allocate targets from the planning sheet, export them and return them.

    Writes ``targets`` to ``output_dir`` as sorted CSV, along with ``summary/counters``,
    ``summary/slot_mismatches`` and ``hqs_without_targets`` as JSON.
    """
    targets = allocation.with_unrounded_shares(
        allocation.allocate_targets(sheet, employees, fiscal_year)
    )
    run_concurrently(
        sheet.sparkSession,
        lambda: write_csv(
            targets, f"{output_dir}/targets", allocation.TARGET_COLUMNS, EXPORT_ORDER
        ),
        lambda: write_json(
            allocation.find_slot_mismatches(sheet),
            f"{output_dir}/summary/slot_mismatches",
            ["hq_code"],
        ),
        lambda: write_counters(
            sheet, write_unplanned_hqs(sheet, employees, output_dir), output_dir
        ),
    )
    return targets


def write_unplanned_hqs(
    sheet: DataFrame, employees: DataFrame, output_dir: str
) -> DataFrame:
    """Write the rep territories without targets as JSON, then read them back and return them."""
    return write_json(
        allocation.hqs_without_targets(employees, sheet),
        f"{output_dir}/hqs_without_targets",
        ["hq_code"],
    )


def write_counters(
    sheet: DataFrame, unplanned_hqs: DataFrame, output_dir: str
) -> DataFrame:
    """Write the allocation counters as JSON, then read them back and return them."""
    return write_json(
        allocation.summarize_allocation(sheet, unplanned_hqs),
        f"{output_dir}/summary/counters",
    )


def refresh_targets(
    warehouse: Warehouse, sheet: DataFrame, employees: DataFrame, fiscal_year: int
) -> StoredTable:
    """Overwrite one fiscal year of the targets table with the sheet's allocation. Files for other years are untouched."""
    table = warehouse.table(TARGETS)
    stale_partitions = table.partitions_of(
        table.read().filter(target_fiscal_year() == fiscal_year)
    )
    table.replace_partitions(
        allocation.allocate_targets(sheet, employees, fiscal_year), stale_partitions
    )
    return table


def store_rounded_shares(warehouse: Warehouse, sheet: DataFrame) -> StoredTable:
    """Round the shares, validate every share and total against the sheet, then overwrite ``rounded_target_shares``."""
    shares = materialize(round_shares(sheet), "rounded-shares")
    if violation := find_rounding_violations(shares, sheet).first():
        raise ValueError(f"the rounded shares do not add up at {violation.asDict()}")
    table = warehouse.derived("rounded_target_shares")
    table.replace(shares)
    return table


def ingest_target_drafts(files: DataFrame, output_dir: str) -> DataFrame:
    """Ingest planning workbooks into ``monthly_targets``, recording invalid files and reasons in ``rejected_files``."""
    return save_parquet(
        _read_valid_rows(files, read_target_drafts, output_dir),
        f"{output_dir}/monthly_targets",
    )


def allocate_workbooks(
    files: DataFrame, employees: DataFrame, fiscal_year: int, output_dir: str
) -> DataFrame:
    """Allocate targets from planning workbooks, recording invalid files and reasons in ``output_dir/rejected_files``."""
    sheet = _read_valid_rows(files, read_target_sheet, output_dir)
    return allocation.with_unrounded_shares(
        allocation.allocate_targets(sheet, employees, fiscal_year)
    )


def _read_valid_rows(
    files: DataFrame, parse_sheet: Callable[[DataFrame], SheetTable], output_dir: str
) -> DataFrame:
    sheets = read_sheets(files, TARGET_SHEET_NAME)
    table = parse_sheet(sheets.rows)
    if rejected_count := save_parquet(
        sheets.failures.unionByName(table.rejected), f"{output_dir}/rejected_files"
    ).count():
        log.warning(
            "%d planning workbooks are left out; %s/rejected_files says why",
            rejected_count,
            output_dir,
        )
    return table.rows
