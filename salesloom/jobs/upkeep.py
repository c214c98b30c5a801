"""Compact the small files that appends leave in the partitions of a stored table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS, upload_minute
from salesloom.functions.money import AMOUNT_SUM_TYPE, total
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.sources.scratch import materialize
from salesloom.sources.stored import Partition, StoredTable
from salesloom.tuning import session_settings

TARGET_FILE_BYTES = 128 << 20
# Rows are shuffled in contiguous runs of this size, so lines uploaded together stay adjacent and compress well.
RUN_ROWS = 10_000
# With this setting, Spark sorts a task's rows by partition only after it encounters a second partition.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def get_partition_file_stats(table: StoredTable) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each partition."""
    return summarize(
        table.files(), table.partition_by, files=F.count("*"), bytes=F.sum("bytes")
    )


def compact(table: StoredTable, file_bytes: int = TARGET_FILE_BYTES) -> StoredTable:
    """Rewrite fragmented partitions into files of roughly ``file_bytes`` each, without changing the data.

    A partition is fragmented if ``bytes / (files - 1)`` is under a quarter of that size; other partitions are untouched.
    The commit is atomic, so an interrupted run loses no data and can be retried.
    """
    # Small files shrink when merged, so a partition may still be fragmented after one pass.
    while (
        fragmented := get_partition_file_stats(table)
        .filter((F.col("files") - 1) * file_bytes > 4 * F.col("bytes"))
        .collect()
    ):
        file_counts = {
            tuple(partition): math.ceil(size / file_bytes)
            for *partition, _, size in fragmented
        }
        with session_settings(table.spark, CONCURRENT_WRITER_CONF):
            table.rewrite_partitions(
                list(file_counts),
                lambda df: _repartition_by_file_count(
                    df, table.partition_by, file_counts
                ),
            )
    return table


def compact_sales(sales: StoredTable, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the sales table and return each period's row count, upload count, amount and before/after file counts."""
    before = materialize(
        project(get_partition_file_stats(sales), *PERIOD_COLUMNS, files_before="files"),
        "files",
    )
    compacted = compact(sales, file_bytes).read().withColumn("minute", upload_minute())
    uploads = summarize(
        compacted,
        [*PERIOD_COLUMNS, "minute"],
        rows=F.count("*"),
        amount=total("amount"),
    )
    period_totals = summarize(
        uploads,
        PERIOD_COLUMNS,
        row_count=F.sum("rows"),
        uploads=F.count("minute"),
        amount=F.sum("amount").cast(AMOUNT_SUM_TYPE),
    )
    after = project(
        get_partition_file_stats(sales),
        *PERIOD_COLUMNS,
        files_after="files",
        bytes_after="bytes",
    )
    return skew_safe_join(
        skew_safe_join(period_totals, before, PERIOD_COLUMNS), after, PERIOD_COLUMNS
    )


def _repartition_by_file_count(
    df: DataFrame, partition_by: Sequence[str], file_counts: dict[Partition, int]
) -> DataFrame:
    """Distribute each table partition's rows across dedicated tasks, one per output file in ``file_counts``."""
    task_ranges = zip(
        accumulate(file_counts.values()), file_counts.values(), strict=True
    )
    range_map = F.create_map(
        *(
            F.lit(list(part))
            for entry in zip(file_counts, task_ranges, strict=True)
            for part in entry
        )
    )
    range_end, num_files = (range_map[F.array(*partition_by)][i] for i in range(2))
    run_hash = F.xxhash64(
        "_metadata.file_path", F.floor(F.col("_metadata.row_index") / RUN_ROWS)
    )
    with_file_no = df.withColumn(
        "file_no", (range_end - num_files + F.pmod(run_hash, num_files)).cast("int")
    )
    return with_file_no.repartitionById(sum(file_counts.values()), "file_no").drop(
        "file_no"
    )
