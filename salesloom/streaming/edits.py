"""Apply a stream of edits, handling late, out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesloom.jobs.edits import merge_edits
from salesloom.operators.edits import compact_edit_log
from salesloom.schemas import TableSpec
from salesloom.sources.scratch import short_lived_scratch
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.inbox import start, state_partitions


def apply_arriving_edits(
    edit_log: DataFrame, spec: TableSpec, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of edits into a stored table.

    The state store holds the latest edit per key, including deletes, and each micro-batch merges the latest edits for
    its affected keys. A late-arriving older edit therefore cannot overwrite newer values or restore a deleted key.
    Edits may arrive arbitrarily late, so there is no watermark; state has one row per edited key and per invalid edit.
    """
    spark = edit_log.sparkSession

    @short_lived_scratch()
    def merge_batch(compacted_edits: DataFrame, batch_id: int) -> None:
        merge_edits(warehouse, spec, compacted_edits, more_to_come=True)

    writer = (
        compact_edit_log(edit_log, spec)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        return start(writer, warehouse, f"{spec.name}_edits", every)
