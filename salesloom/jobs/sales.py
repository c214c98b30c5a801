"""Jobs that update the sales table. Each rewrites only the affected periods and is safe to rerun if interrupted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.jobs.reports import land_reports
from salesloom.operators import uploads
from salesloom.operators.keyed import project
from salesloom.operators.reports import EXTENDED_PROFILE
from salesloom.schemas import SALES
from salesloom.sources.scratch import materialize, scratch_folder, short_lived_scratch
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbooks import read_sheets
from salesloom.tuning import disable_file_packing, limit_task_size

log = logging.getLogger(__name__)

REJECTED_REPORT_ROWS = "rejected_report_rows"
LINE_ORIGINS = "uploaded_line_origins"
REMOVED_SALES = "removed_sales"


def upload_reports(
    warehouse: Warehouse, rows: DataFrame, uploaded_by: str, uploaded_at: datetime
) -> StoredTable:
    """Append valid report lines without deduplicating against earlier uploads, and quarantine rejected rows.

    ``uploaded_by`` and ``uploaded_at`` form the idempotency key, so a rerun with the same values is a no-op.
    """
    table = warehouse.table(SALES)
    step = _upload_step(uploaded_by, uploaded_at)
    if table.version().includes(step):
        log.warning("the %s was made before; nothing is added", step.job)
    else:
        table.append(
            _prepare_upload_lines(warehouse, rows, uploaded_by, uploaded_at), step
        )
    return table


def upload_workbooks(
    warehouse: Warehouse, files: DataFrame, uploaded_by: str, uploaded_at: datetime
) -> DataFrame:
    """Upload workbooks as in ``upload_reports`` and return the appended lines as stored, with ``file_name`` and ``row_no``.

    If a file has a ``period_year`` and ``period_month`` in ``files``, all its lines are assigned to that period regardless
    of bill date. Unreadable files are quarantined and the rest are loaded.
    """
    table = warehouse.table(SALES)
    lineage_table = warehouse.derived(LINE_ORIGINS, ["sales_version"])
    base_version = table.version()
    step = _upload_step(uploaded_by, uploaded_at)
    if base_version.includes(step):
        log.warning("the %s was made before; nothing is added", step.job)
    else:
        lines = _prepare_workbook_lines(
            warehouse, step, files, base_version.last_id + 1
        )
        # The ids are only valid on top of this sales version, so lineage is partitioned by its version number.
        lineage = project(
            lines, "file_name", "row_no", "id", sales_version=F.lit(base_version.number)
        )
        lineage_table.replace_partitions(lineage, [(base_version.number,)])
        table.append(
            uploads.stamp_upload(lines, uploaded_at, uploaded_by),
            JobStep(step.job, base_version.number),
        )
    appended = table.read().filter(uploads.in_upload(f"{uploaded_at:%Y-%m-%d %H:%M}"))
    stored_lineage = lineage_table.read([(table.version().steps[step.job],)])
    with limit_task_size(warehouse.spark, stored_lineage.count()):
        return materialize(
            stored_lineage.join(appended, "id").select(
                "file_name", "row_no", *SALES.columns
            ),
            "uploaded",
        )


def reload_periods(
    warehouse: Warehouse,
    rows: DataFrame,
    periods: Sequence[tuple[int, int]],
    uploaded_by: str,
    uploaded_at: datetime,
) -> StoredTable:
    """Overwrite the given (year, month) fiscal periods with the report lines that fall in them."""
    table = warehouse.table(SALES)
    in_periods = F.array(*PERIOD_COLUMNS).isin(
        [F.lit(list(period)) for period in periods]
    )
    lines = _prepare_upload_lines(warehouse, rows, uploaded_by, uploaded_at).filter(
        in_periods
    )
    table.replace_partitions(lines, periods)
    return table


def delete_upload(warehouse: Warehouse, upload_group_id: str) -> StoredTable:
    """Remove every row stamped in a minute such as ``2026-05-03 14:07``, whatever its period or uploader.

    The files that held the rows are removed if this process wrote them. Older ones are left to a retention policy.
    """
    table = warehouse.table(SALES)
    in_upload = uploads.in_upload(upload_group_id)
    table.rewrite_partitions(
        table.partitions_of(table.read().filter(in_upload)),
        lambda df: df.filter(~in_upload),
    )
    if unpurged_folders := table.purge():
        log.warning(
            "%d folders of earlier runs may still hold deleted rows; unused-folders lists them",
            len(unpurged_folders),
        )
    return table


@short_lived_scratch()
def remove_reuploads(warehouse: Warehouse) -> tuple[StoredTable, StoredTable]:
    """Move rows that duplicate an earlier upload to an archive table, and return the sales and archive tables."""
    table = warehouse.table(SALES)
    archive_table = warehouse.derived(REMOVED_SALES)
    # Write the archive first, recording which sales version the rows came from.
    source_version = table.version().number
    duplicates = uploads.reuploaded_rows(table.read()).withColumn(
        "taken_from_version", F.lit(source_version)
    )
    with disable_file_packing(warehouse.spark):
        archive_table.append(duplicates, JobStep("remove re-uploads", source_version))
    to_delete = archive_table.read().filter(
        F.col("taken_from_version") == source_version
    )
    # Imported extracts keep their own ids, which may not be unique across uploads.
    join_keys = ["id", "uploaded_at"]
    table.rewrite_partitions(
        table.partitions_of(to_delete),
        lambda df: df.join(to_delete, join_keys, "left_anti"),
    )
    return table, archive_table


def _upload_step(uploaded_by: str, uploaded_at: datetime) -> JobStep:
    return JobStep(f"upload by {uploaded_by} at {uploaded_at.isoformat()}")


def _prepare_upload_lines(
    warehouse: Warehouse, rows: DataFrame, uploaded_by: str, uploaded_at: datetime
) -> DataFrame:
    lines = _land_report_lines(warehouse, _upload_step(uploaded_by, uploaded_at), rows)
    return uploads.stamp_upload(lines, uploaded_at, uploaded_by)


def _prepare_workbook_lines(
    warehouse: Warehouse, step: JobStep, files: DataFrame, first_id: int
) -> DataFrame:
    """Parse workbook lines, apply per-file period overrides and assign each line a new ``id``."""
    with limit_task_size(warehouse.spark):
        sheets = read_sheets(files)
    landed = _land_report_lines(warehouse, step, *sheets)
    with limit_task_size(warehouse.spark, landed.count()):
        lines = uploads.file_under_picks(landed, files)
        return materialize(
            lines.withColumn("id", F.monotonically_increasing_id() + first_id), "upload"
        )


def _land_report_lines(
    warehouse: Warehouse,
    step: JobStep,
    rows: DataFrame,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Parse sheet rows and return the accepted lines, quarantining rejected rows and files that failed upstream."""
    landed = land_reports(
        rows, scratch_folder(warehouse.spark, "upload"), EXTENDED_PROFILE
    )
    rejected = landed.quarantine
    if failures is not None:
        unreadable = failures.withColumnRenamed("problem", "reject_reason")
        rejected = rejected.unionByName(unreadable, allowMissingColumns=True)
    warehouse.derived(REJECTED_REPORT_ROWS).append(
        rejected.withColumn("upload", F.lit(step.job)), step
    )
    return landed.lines
