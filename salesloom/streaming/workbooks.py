"""Streaming ingestion of sales workbooks, deduplicated by content hash regardless of file name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesloom.jobs.reports import land_reports
from salesloom.operators.keyed import project, summarize
from salesloom.operators.reports import LINE_COLUMNS
from salesloom.parallel import run_concurrently
from salesloom.schemas import SALES
from salesloom.sources.scratch import materialize, scratch_folder, short_lived_scratch
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbooks import read_sheets
from salesloom.streaming.inbox import files_of_batch, start, watch_workbooks


def get_workbook_lines_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of accepted sales lines, each tagged with the SHA-256 hash of its workbook."""
    lineage_fields = StructType.fromDDL("content_hash string, row_no bigint")
    return warehouse.derived(
        "workbook_lines",
        schema=StructType([*lineage_fields, *(SALES.schema[n] for n in LINE_COLUMNS)]),
    )


def get_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of rejected rows (with their cells) and unreadable files (with a null row number)."""
    return warehouse.derived("workbook_quarantine")


def seen_workbooks(warehouse: Warehouse) -> StoredTable:
    """Return the table of processed content hashes and the first file name seen for each."""
    return warehouse.derived(
        "seen_workbooks",
        schema=StructType.fromDDL("content_hash string, file_name string"),
    )


def get_empty_workbooks_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of zero-byte files, listed by name because they have no content to deduplicate on."""
    return warehouse.derived(
        "empty_workbooks",
        schema=StructType.fromDDL("file_name string, reject_reason string"),
    )


def ingest_folder(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest workbooks from a directory, as ``ingest_workbooks`` does from a stream.

    Files that Spark assigns to a micro-batch but returns no row for are recorded as empty.
    """
    load_batch = _make_batch_loader(
        warehouse, partial(files_of_batch, warehouse, "workbook_lines")
    )
    writer = watch_workbooks(warehouse.spark, inbox).writeStream.foreachBatch(
        load_batch
    )
    return start(writer, warehouse, "workbook_lines", every)


def ingest_workbooks(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse previously unseen workbooks from a stream with ``file_name`` and ``content`` columns.

    Deduplication uses only the content hash, so the contents of duplicate files are never shuffled or parsed again.
    """
    writer = files.select("file_name", "content").writeStream.foreachBatch(
        _make_batch_loader(warehouse)
    )
    return start(writer, warehouse, "workbook_lines", every)


def _make_batch_loader(
    warehouse: Warehouse, list_batch_files: Callable[[int], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    lines_table = get_workbook_lines_table(warehouse)
    quarantine_table = get_quarantine_table(warehouse)
    seen_table = seen_workbooks(warehouse)

    @short_lived_scratch()
    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = JobStep("ingest workbooks", batch_id)
        file_hashes = project(
            batch_df,
            "file_name",
            content_hash=F.sha2(F.coalesce("content", F.lit(b"")), 256),
        )
        if list_batch_files:
            file_hashes = materialize(file_hashes, "workbook-hashes")
            empty_files = list_batch_files(batch_id).join(
                file_hashes, "file_name", "left_anti"
            )
            get_empty_workbooks_table(warehouse).append(
                empty_files.withColumn("reject_reason", F.lit("unreadable")), step
            )
        unique_files = summarize(
            file_hashes, ["content_hash"], file_name=F.min("file_name")
        )
        new_files = materialize(
            unique_files.join(seen_table.read(), "content_hash", "left_anti"),
            "new-workbooks",
        )
        sheets = read_sheets(
            project(
                batch_df.join(new_files, "file_name"),
                "content",
                file_name="content_hash",
            )
        )
        landed = land_reports(
            sheets.rows, scratch_folder(warehouse.spark, "workbook-rows")
        )
        unreadable = sheets.failures.withColumnRenamed("problem", "reject_reason")
        rejected = landed.quarantine.unionByName(unreadable, allowMissingColumns=True)

        # Mark workbooks as seen last, so that a retry of an interrupted batch picks up the same files.
        run_concurrently(
            warehouse.spark,
            lambda: lines_table.append(
                landed.lines.withColumnRenamed("file_name", "content_hash"), step
            ),
            lambda: quarantine_table.append(
                rejected.withColumnRenamed("file_name", "content_hash"), step
            ),
        )
        seen_table.append(new_files, step)

    return load_batch
