"""A warehouse directory of raw ``<name>.parquet`` inputs and the stored tables maintained by jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesloom.parallel import run_concurrently
from salesloom.schemas import TableSpec
from salesloom.sources import views
from salesloom.sources.files import Folder
from salesloom.sources.scratch import scratch_folder
from salesloom.sources.stored import StoredTable


class Warehouse:
    """Reads declared tables from a directory. A stored table takes precedence over its raw input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._folder.path

    def has(self, spec: TableSpec) -> bool:
        return self._is_stored(spec) or self._folder.exists(f"{spec.name}.parquet")

    def location(self, spec: TableSpec) -> str:
        """Return the path of the stored table if it exists, otherwise the path of the raw input."""
        return (
            self.stored(spec).path
            if self._is_stored(spec)
            else f"{self.path}/{spec.name}.parquet"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        if self._is_stored(spec):
            return self.stored(spec).read()
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.path}/{spec.name}.parquet"
        )

    def read_as_found(self, spec: TableSpec) -> DataFrame:
        """Read a table, inferring a raw input's schema so that missing columns are not silently read as null."""
        if self._is_stored(spec):
            return self.stored(spec).read()
        return self.spark.read.parquet(f"{self.path}/{spec.name}.parquet")

    def stored(self, spec: TableSpec) -> StoredTable:
        """Return a handle to the stored table, whether or not it has been written yet."""
        return StoredTable(
            self.spark, f"{self.path}/{spec.name}", spec.partition_by, spec.schema
        )

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for writing. The first call initializes it from the raw input, if there is one."""
        table = self.stored(spec)
        if self._folder.exists(f"{spec.name}.parquet") and not table.exists():
            table.replace(spec.check(self.read_as_found(spec)), bulk=True)
        return table

    def derived(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        gather: bool = True,
    ) -> StoredTable:
        """Return a handle to a job's output table, such as a quarantine table or a published report."""
        return StoredTable(
            self.spark, f"{self.path}/{name}", partition_by, schema, gather=gather
        )

    def expose(self, *specs: TableSpec) -> list[str]:
        """Register tables as temporary views. A view is refreshed when a job in this process changes its table."""
        for spec in specs:
            views.register_tracked_view(
                self.read(spec), spec.name, self.stored(spec).address
            )
        return [spec.name for spec in specs]

    def sandbox(self, *specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse with copies of the given tables, for running a job without modifying this one."""
        sandbox = Warehouse(self.spark, scratch_folder(self.spark, "sandbox"))
        if writes := [
            partial(sandbox.stored(spec).replace, self.read(spec), bulk=True)
            for spec in specs
        ]:
            run_concurrently(self.spark, *writes)
        return sandbox

    def _is_stored(self, spec: TableSpec) -> bool:
        return self._folder.exists(spec.name) and self.stored(spec).exists()


def read_tables(spark: SparkSession, path: str, *specs: TableSpec) -> list[DataFrame]:
    """Read tables from a warehouse directory and return them in the order given."""
    warehouse = Warehouse(spark, path)
    return [warehouse.read(spec) for spec in specs]
