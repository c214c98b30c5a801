"""Jobs that update the stockist mapping. Attribution always reads the current mapping, so updates apply retroactively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import strip_to_empty
from salesloom.operators import coverage
from salesloom.operators.keyed import last_per_key, project
from salesloom.operators.master import (
    get_latest_master_rows,
    merge_sheets_by_receipt,
    suggest_mappings,
)
from salesloom.operators.sheets import MASTER_HEADINGS, read_master_sheet
from salesloom.schemas import (
    MANAGER_SLOTS,
    MAPPING,
    MAPPING_COLUMNS,
    MAPPING_FROM_MASTER,
    REP_SLOTS,
)
from salesloom.sources.scratch import checkpoint, materialize
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbooks import read_sheets

MAPPINGS_NEEDING_REP = "mappings_needing_a_rep"
STOCKISTS_WITHOUT_REP = "stockists_left_without_a_rep"
MASTER_MAPPING = "mapping_from_masters"
MASTER_PROBLEMS = "master_workbook_problems"


def refresh_mapping(warehouse: Warehouse, master: DataFrame) -> StoredTable:
    """Overwrite the mapping with the cleaned master, using the master row number as the id."""
    table = warehouse.stored(MAPPING)
    table.replace(
        get_latest_master_rows(master).withColumnRenamed("master_row_no", "id")
    )
    return table


def ingest_masters(warehouse: Warehouse, files: DataFrame) -> StoredTable:
    """Merge master workbooks (``file_name``, ``content``, ``received_at``) into one mapping and store it for review.

    Keeps each stockist's latest row in full, with its ``file_name`` and ``row_no``. ``master_workbook_problems`` records
    ``skipped`` files (unreadable or without a stockist code) and any headings missing from the remaining files.
    """
    sheets = read_sheets(files)
    masters = read_master_sheet(sheets.rows, required=["stockist_code"])
    columns = list(MAPPING_FROM_MASTER.values())
    messages = F.map_from_arrays(
        F.lit(columns),
        F.lit([f"absent_heading: {MASTER_HEADINGS[c]}" for c in columns]),
    )
    missing_headings = project(
        masters.absent, "file_name", problem=messages[F.col("column")]
    )
    skipped = sheets.failures.union(masters.rejected).withColumn("skipped", F.lit(True))
    warehouse.derived(MASTER_PROBLEMS).replace(
        skipped.union(missing_headings.dropna().withColumn("skipped", F.lit(False)))
    )

    latest = get_latest_master_rows(
        merge_sheets_by_receipt(masters.rows, files), "file_name", "sheet_row_no"
    )
    table = warehouse.derived(MASTER_MAPPING)
    table.replace(
        latest.selectExpr(
            "master_row_no AS id",
            "file_name",
            "sheet_row_no AS row_no",
            *MAPPING_COLUMNS,
        )
    )
    return table


def append_mappings(
    warehouse: Warehouse, mappings: DataFrame, skip_existing: bool = True
) -> StoredTable:
    """Append mapping rows with new ids. By default, already mapped stockists are skipped to avoid double counting."""
    table = warehouse.table(MAPPING)
    new_mappings = (
        coverage.filter_unmapped(mappings, table.read()) if skip_existing else mappings
    )
    table.append(new_mappings.drop("id"))
    return table


def repair_missing_mappings(
    warehouse: Warehouse, sales: DataFrame, master: DataFrame
) -> StoredTable:
    """Append a proposed mapping for every unmapped stockist, and record those that still need a rep.

    Idempotent: proposals are computed against the stored mapping, so a rerun adds nothing.
    """
    table = warehouse.table(MAPPING)
    proposals = checkpoint(
        suggest_mappings(coverage.find_unmapped_in_sales(sales, table.read()), master)
    )
    without_rep = proposals.filter(F.isnull(F.coalesce(*REP_SLOTS)))
    warehouse.derived(MAPPINGS_NEEDING_REP).append(
        without_rep, JobStep("repair", table.version().number)
    )
    return append_mappings(warehouse, proposals, skip_existing=False)


def apply_staffing(warehouse: Warehouse, staffing: DataFrame) -> StoredTable:
    """Update the mapping with the ``suggest_staffing`` proposals that have a rep, and record those that do not.

    Every mapping row credits a sale in full, so updated stockists are deduplicated to their last row. Sales join to the
    mapping on the exact stockist code, so each whitespace-padded variant of a code keeps its own row.
    """
    table = warehouse.table(MAPPING)
    slots = (*REP_SLOTS, *MANAGER_SLOTS)
    staffing = materialize(staffing, "staffing")
    has_rep = F.isnotnull(F.coalesce(*REP_SLOTS))
    warehouse.derived(STOCKISTS_WITHOUT_REP).replace(staffing.filter(~has_rep))
    proposals = project(
        staffing.filter(has_rep),
        proposed_for="stockist_code",
        proposed=F.struct(*slots),
    )
    mapping = table.read()
    join_condition = strip_to_empty("stockist_code") == F.col("proposed_for")
    updated = last_per_key(
        mapping.join(proposals, join_condition), ["stockist_code"], "id"
    )
    updated = updated.withColumns(
        {slot: F.col("proposed")[slot] for slot in slots}
    ).select(*mapping.columns)
    table.replace(mapping.join(proposals, join_condition, "left_anti").union(updated))
    return table
