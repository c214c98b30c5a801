"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

All scratch data is on shared storage, so it survives executor loss.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from salesloom.sources.files import TemporaryFolder

log = logging.getLogger(__name__)

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "short_lived", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application or the enclosing ``short_lived_scratch`` exits."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


def output_folder(spark: SparkSession, output_path: str | None, prefix: str) -> str:
    """Return the requested export path, or a new scratch folder if none is given."""
    if not output_path:
        output_path = scratch_folder(spark, prefix)
        log.info(
            "no output folder was given; %s is removed when the application exits",
            output_path,
        )
    return output_path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate across micro-batches."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table.

    Unlike a checkpoint, the table has accurate size statistics, so Spark broadcasts it in later joins if it is small.
    """
    return save_parquet(
        rows, f"{scratch_folder(rows.sparkSession, prefix)}/rows", partition_by
    )


def materialize_and_measure(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = (), /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """``materialize`` the DataFrame and collect aggregate metrics during the write to avoid a second scan."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, prefix, partition_by), Row(**observation.get)


def iterate_until(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``transform`` until ``done`` returns true, truncating the lineage after each iteration.

    A checkpoint retains its plan's size estimate, and self-joins multiply that estimate until planning stalls on
    numbers with millions of digits. Every third iteration is therefore written as a table to reset the size statistics.
    """
    for iteration in count(1):
        rows = (
            checkpoint(transform(rows))
            if iteration % 3
            else materialize(transform(rows), "pass")
        )
        if done(rows):
            return rows


def save_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "salesloom").path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder
