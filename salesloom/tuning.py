"""Temporary Spark session settings. They apply to actions run in the context, not to DataFrames evaluated later."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Sorting a sales row takes about 25 times its Parquet size in memory.
TASK_BYTES = 8 << 20
TASK_ROWS = 250_000
# Enough for ten years of monthly periods.
MAX_OPEN_FILES = 128

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply settings. Contexts may nest or overlap across threads; the last to exit restores a setting."""
    with _lock:
        for name in settings:
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            _ref_counts[spark, name] += 1
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        with _lock:
            for name in settings:
                _release_setting(spark, name)


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Cap task size so that larger inputs produce more tasks, for jobs that sort or group a task's entire input.

    Files and shuffles are read in partitions of ``TASK_BYTES``, unless the session sets a smaller size. Parquet row
    groups are not splittable, so those written in this context are capped too. The initial shuffle partition count is
    raised as needed to fit ``row_count``.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
    }
    settings = {
        name: min(limit, _parse_byte_size(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings |= {
        initial_partitions_key: max(num_partitions, math.ceil(row_count / TASK_ROWS)),
        "parquet.block.size": TASK_BYTES,
    }
    return session_settings(spark, settings)


def disable_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent Spark from packing small files into one task, so that read tasks are no larger than the write tasks."""
    task_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_settings(spark, {"spark.sql.files.openCostInBytes": task_bytes})


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each write task keep one file open per output partition instead of sorting its rows first.

    A task then buffers one small, encoded row group per file, regardless of input size. Once it reaches
    ``MAX_OPEN_FILES`` partitions, it falls back to sorting its remaining rows.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
        "parquet.block.size": TASK_BYTES,
    }
    return session_settings(spark, settings)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def _release_setting(spark: SparkSession, name: str) -> None:
    _ref_counts[spark, name] -= 1
    if _ref_counts[spark, name]:
        return
    del _ref_counts[spark, name]
    if (original := _original_settings.pop((spark, name))) is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, original)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``16m`` or ``256MB`` to bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
