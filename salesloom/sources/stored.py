"""Versioned Parquet tables with atomic commits, so jobs can be safely interrupted at any point.

Overwriting Parquet in place loses data if a job fails between deleting and writing, and dynamic partition overwrite
cannot empty a partition. Instead, each commit writes the affected partitions to a new folder and then publishes a
manifest that lists the table's current folders::

    data/write=<id>/period_year=2026/period_month=1/part-....parquet
    versions/00000002.json

Readers see the previous version until the manifest is published. Unaffected partitions are neither read nor rewritten,
and only ``purge`` deletes files. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.sources import views
from salesloom.sources.files import Folder, OwnedFolder
from salesloom.sources.scratch import save_parquet
from salesloom.tuning import limit_task_size, use_concurrent_writers

log = logging.getLogger(__name__)

Partition = tuple[int | None, ...]

# The folder name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The hidden partition column of a bucketed table.
BUCKET = "stored_bucket"

# In an unpartitioned table, an append compacts earlier writes under SMALL_ROWS rows once SMALL_APPENDS accumulate.
SMALL_APPENDS, SMALL_ROWS = 16, 250_000

# Folders written by this process, keyed by table URI.
_owned_write_folders: dict[str, list[OwnedFolder]] = defaultdict(list)


class JobStep(NamedTuple):
    """Idempotency key that lets a restarted job skip committed writes. Step numbers must increase within a job."""

    job: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Manifest describing a table's state after a commit."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    last_id: int = 0
    small_folders: list[str] = field(default_factory=list)
    bucket: str | None = None

    def includes(self, step: JobStep | None) -> bool:
        return step is not None and self.steps.get(step.job, -1) >= step.number


class StoredTable:
    """A versioned Parquet table, optionally partitioned by integer columns such as the fiscal period.

    If ``schema`` is given, writes are conformed to it by column name. Rows with a null ``id`` get an ID never used in
    the table. Jobs that repartition their own data by the partition columns can disable ``gather`` to avoid a shuffle.

    Rows are rebalanced by partition before writing, except in ``bulk`` mode. Bulk mode is for full history loads,
    which are too large to shuffle and are roughly ordered by period. Each task reads a small input split and streams
    its rows directly to one file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        gather: bool = True,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)
        self._declared = schema
        self._gather = gather

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def address(self) -> str:
        return self._folder.address

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if the table has never been written.

        Version numbers are contiguous, so a binary search finds the latest without a folder listing.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the current snapshot of the table or the given partitions. Later commits do not affect the result."""
        version = self.version()
        folders = (
            version.folders
            if partitions is None
            else self._divide(version, partitions)[0]
        )
        return self._read_folders(version, folders)

    def read_version(self, number: int) -> DataFrame:
        """Read the table as of an earlier version, provided its folders have not been purged."""
        version = self._version(number)
        return self._read_folders(version, version.folders)

    def files(self) -> DataFrame:
        """Return each file's partition values and size (``bytes``) from Spark's listing, without opening the files."""
        columns = [f"int({name}) AS {name}" for name in self.partition_by]
        if not (folders := [f"{self.path}/{name}" for name in self.version().folders]):
            return self.read().selectExpr(*columns, "0L AS bytes")
        files_df = self.spark.read.load(
            folders, "binaryFile", basePath=f"{self.path}/data"
        )
        return files_df.selectExpr(*columns, "length AS bytes")

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions the DataFrame would be written to. Only distinct partition values are collected."""
        bucket = None if self.partition_by else self.version().bucket
        if not (columns := [F.expr(bucket)] if bucket else self.partition_by):
            return [()]
        return [tuple(values) for values in df.select(*columns).distinct().collect()]

    def keep_in_buckets(self, bucket: str) -> None:
        """Bucket an unpartitioned table by an integer SQL expression, unless it already uses that expression.

        The bucket column is hidden from readers, and later writes preserve the layout.
        """
        if self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {', '.join(self.partition_by)}"
            )
        if self.version().bucket != bucket:
            self._change(self.read(), None, retired=None, bucket=bucket)

    def append(
        self, df: DataFrame, step: JobStep | None = None, *, bulk: bool = False
    ) -> None:
        """Append the DataFrame to the table."""
        with self._in_small_pieces(bulk):
            self._change(df if bulk else self._gathered(df), step, retired=[])

    def replace(
        self, df: DataFrame, step: JobStep | None = None, *, bulk: bool = False
    ) -> None:
        """Overwrite the entire table with the DataFrame."""
        with self._in_small_pieces(bulk):
            self._change(df if bulk else self._gathered(df), step, retired=None)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[Partition],
        step: JobStep | None = None,
    ) -> None:
        """Drop the given partitions and append the DataFrame in one commit. Those with no new rows are left empty."""
        self._change(self._gathered(df), step, retired=partitions)

    def rewrite_partitions(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions with ``transform``. The data is already partitioned, so it is not shuffled."""
        if partitions:
            with self._in_small_pieces():
                self._change(transform(self.read(partitions)), None, retired=partitions)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted jobs, for a retention policy to expire while no job runs."""
        referenced = set(self.version().folders)
        ancestors = {"data"} | {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents[:-1]
        }
        existing = {
            name for parent in ancestors for name in self._folder.glob(f"{parent}/*=*")
        }
        return sorted(
            f"{self.path}/{name}" for name in existing - referenced - ancestors
        )

    def purge(self) -> list[str]:
        """Delete the unused folders written by this process and return the remaining unused folders.

        This invalidates DataFrames read from earlier versions.
        """
        skipped_folders = []
        for folder in self.unused_folders():
            if owned := next(
                (
                    owned
                    for owned in _owned_write_folders[self.address]
                    if f"{folder}/".startswith(f"{owned.path}/")
                ),
                None,
            ):
                owned.remove(folder.removeprefix(owned.path))
            else:
                skipped_folders.append(folder)
        return skipped_folders

    def _version(self, number: int) -> TableVersion:
        return (
            TableVersion(**json.loads(self._folder.read_text(_version_file(number))))
            if number
            else TableVersion()
        )

    def _read_folders(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema) if version.schema else self._declared
        )
        if schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if not folders:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *schema.fieldNames()
        )

    def _change(
        self,
        df: DataFrame,
        step: JobStep | None,
        retired: Sequence[Partition] | None,
        bucket: str | None = None,
    ) -> None:
        """Write and commit the DataFrame, replacing the ``retired`` partitions (the whole table if None)."""
        base_version = self.version()
        bucket = bucket or base_version.bucket
        if base_version.includes(step):
            log.info("%s already has %s", self.path, step)
            return
        if self._declared is not None:
            df = df.to(self._declared)
        retained_folders = (
            [] if retired is None else self._divide(base_version, retired)[1]
        )
        small_folders = [
            folder
            for folder in base_version.small_folders
            if folder in retained_folders
        ]
        if len(small_folders) >= SMALL_APPENDS:
            df = df.unionByName(
                self._read_folders(base_version, small_folders).coalesce(1),
                allowMissingColumns=True,
            )
            retained_folders, small_folders = [
                folder for folder in retained_folders if folder not in small_folders
            ], []

        write_folder = OwnedFolder(self.spark, self.path, "data/write=w")
        _owned_write_folders[self.address].append(write_folder)
        schema, row_count, max_id = self._write(
            df, write_folder.path, base_version.last_id + 1, bucket
        )
        new_folders = [write_folder.name] if row_count else []
        new_version = TableVersion(
            number=base_version.number + 1,
            schema=schema.jsonValue(),
            folders=retained_folders + new_folders,
            steps=base_version.steps | ({step.job: step.number} if step else {}),
            last_id=max(base_version.last_id, max_id or 0),
            small_folders=(
                small_folders + new_folders
                if row_count < SMALL_ROWS and not (self.partition_by or bucket)
                else small_folders
            ),
            bucket=bucket,
        )
        self._folder.publish_text(
            _version_file(new_version.number), json.dumps(asdict(new_version))
        )
        log.info("%s is now at version %d", self.path, new_version.number)
        views.refresh_views(
            self.spark,
            self.address,
            lambda session: StoredTable(session, self.path).read(),
        )

    def _write(
        self, df: DataFrame, path: str, next_id: int, bucket: str | None
    ) -> tuple[StructType, int, int | None]:
        """Write the DataFrame and return its schema, plus the row count and maximum ID observed during the write."""
        columns = df.columns
        if bucket:
            df = df.withColumn(BUCKET, F.expr(bucket)).hint("rebalance", BUCKET)
        if has_ids := "id" in columns:
            # Generate IDs in the write task itself, so a retried task's IDs cannot collide with a completed task's.
            df = df.withColumn(
                "id", F.coalesce("id", F.monotonically_increasing_id() + next_id)
            )
        observation = Observation()
        metrics = F.count("*").alias("count"), F.max(
            "id" if has_ids else F.lit(0)
        ).alias("greatest_id")
        written_df = save_parquet(
            df.observe(observation, *metrics), path, self._layout(bucket)
        )
        return (
            written_df.select(*columns).schema,
            observation.get["count"],
            observation.get["greatest_id"],
        )

    def _layout(self, bucket: str | None) -> tuple[str, ...]:
        return (BUCKET,) if bucket else self.partition_by

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
        return (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by and self._gather
            else df
        )

    @contextmanager
    def _in_small_pieces(self, bulk: bool = True) -> Iterator[None]:
        """Limit per-task memory for writes that skip rebalancing, even if the input is not splittable."""
        if bulk and self.partition_by:
            with limit_task_size(self.spark), use_concurrent_writers(self.spark):
                yield
        else:
            yield

    def _divide(
        self, version: TableVersion, partitions: Sequence[Partition]
    ) -> tuple[list[str], list[str]]:
        """Split the table's folders into those that match the given partitions and those that do not.

        A write folder is expanded into its leaf partitions only if it contains both kinds.
        """
        if not partitions:
            return [], version.folders
        if () in partitions:
            return version.folders, []
        partition_columns = self._layout(version.bucket)
        suffixes = tuple(
            _partition_path_suffix(partition_columns, partition)
            for partition in partitions
        )
        matched, unmatched = [], []
        for folder in version.folders:
            partition_glob = "".join(
                f"/{column}=*"
                for column in partition_columns
                if f"/{column}=" not in folder
            )
            leaves = (
                self._folder.glob(folder + partition_glob)
                if partition_glob
                else [folder]
            )
            matched_leaves = [leaf for leaf in leaves if leaf.endswith(suffixes)]
            unmatched_leaves = [leaf for leaf in leaves if not leaf.endswith(suffixes)]
            matched += matched_leaves if unmatched_leaves else [folder]
            unmatched += (
                [folder]
                if unmatched_leaves and not matched_leaves
                else unmatched_leaves
            )
        return matched, unmatched


def _partition_path_suffix(
    partition_columns: Sequence[str], partition: Partition
) -> str:
    values = [NULL_PARTITION if value is None else value for value in partition]
    return "".join(
        f"/{column}={value}"
        for column, value in zip(partition_columns, values, strict=True)
    )


def _version_file(number: int) -> str:
    return f"versions/{number:08d}.json"
