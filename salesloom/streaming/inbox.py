"""File-based streaming sources and helpers for starting streaming queries."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from salesloom.functions.fiscal import since_year_one
from salesloom.sources.files import Folder, uri_to_path_sql
from salesloom.sources.scratch import scratch_folder
from salesloom.sources.warehouse import Warehouse
from salesloom.sources.workbooks import WORKBOOK_FILES

# By default, Spark skips files that arrive with a modification time more than a week old.
UNLIMITED_FILE_AGE = "36500d"
UNLIMITED_FILES = 2**31 - 1


def watch_inbox(
    spark: SparkSession, inbox: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": UNLIMITED_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


def watch_workbooks(
    spark: SparkSession, inbox: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream workbooks from a directory as ``file_name`` and ``content`` columns."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": UNLIMITED_FILE_AGE,
        **WORKBOOK_FILES,
    }
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(inbox, "binaryFile", schema, **options).selectExpr(
        "path AS file_name", "content"
    )


def files_of_batch(warehouse: Warehouse, name: str, batch_id: int) -> DataFrame:
    """Return the ``file_name`` of every file in the named query's current micro-batch, including empty files.

    Reads the checkpoint's source log to avoid listing the inbox again. The query must read from a single directory.
    """
    checkpoint_dir = Folder(warehouse.spark, _checkpoint_folder(warehouse, name))

    def read_log_offset(batch: int) -> int:
        return (
            json.loads(checkpoint_dir.read_text(f"offsets/{batch}").splitlines()[-1])[
                "logOffset"
            ]
            if batch >= 0
            else -1
        )

    # A batch spans several log offsets if the query stopped between writing the source log and the offset log.
    # A compacted log file also contains all earlier entries.
    first_offset = read_log_offset(batch_id - 1) + 1
    last_offset = read_log_offset(batch_id)
    log_paths = [
        f"{checkpoint_dir.path}/sources/0/{{{offset},{offset}.compact}}"
        for offset in range(first_offset, last_offset + 1)
    ]
    source_log = warehouse.spark.read.json(log_paths, "path string, batchId long")
    return (
        source_log.filter(F.col("batchId").between(first_offset, last_offset))
        .selectExpr(f"{uri_to_path_sql('path')} AS file_name")
        .distinct()
    )


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    inbox = f"{scratch_folder(spark, 'replay')}/inbox"
    rows_per_file = math.ceil(
        df.count() / (spark.sparkContext.defaultParallelism * batches)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox)
    file_count = spark.read.load(inbox, format="binaryFile").count()
    return watch_inbox(spark, inbox, df.schema, max(math.ceil(file_count / batches), 1))


def replay_in_order(
    df: DataFrame,
    timestamp_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Backfill a streaming job in timestamp order, processing each time range before writing the next."""
    spark = df.sparkSession
    seconds = F.coalesce(since_year_one(timestamp_col).cast("long"), F.lit(0))
    inbox = scratch_folder(spark, "replay")
    (boundaries,) = df.agg(
        F.percentile_approx(seconds, [n / batches for n in range(1, batches)], 100)
    ).first()
    batch_index = sum(
        ((seconds > boundary).cast("int") for boundary in boundaries or []),
        start=F.lit(0),
    )
    for index in range(batches):
        df.filter(batch_index == index).write.parquet(f"{inbox}/{index}")
        start_query(
            watch_inbox(spark, inbox, df.schema, files_per_batch=UNLIMITED_FILES)
        ).awaitTermination()


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse so that a restart resumes where it stopped.

    ``every`` is a trigger interval such as ``1 minute``. Without it, the query processes the available data and stops.
    Tables record batch IDs, so reprocessing from scratch needs a new warehouse, not just a new checkpoint directory.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", _checkpoint_folder(warehouse, name)
    ).start()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override shuffle partitions so that queries started in this context use ``count`` state stores."""
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original)


def _checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.path}/progress/{name}"
