"""Merge the edit log into the stored employee and stock tables. The merge is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from salesloom.operators import edits
from salesloom.parallel import run_concurrently
from salesloom.schemas import TableSpec
from salesloom.sources.scratch import materialize
from salesloom.sources.stored import Partition, StoredTable
from salesloom.sources.warehouse import Warehouse


def apply_edit_log(
    warehouse: Warehouse, spec: TableSpec, edit_log: DataFrame
) -> StoredTable:
    """Apply the latest valid edit per key to a table, and quarantine the invalid edits."""
    return merge_edits(warehouse, spec, edits.compact_edit_log(edit_log, spec))


def merge_edits(
    warehouse: Warehouse,
    spec: TableSpec,
    compacted_edits: DataFrame,
    more_to_come: bool = False,
) -> StoredTable:
    """Merge the output of ``compact_edit_log``, rewriting only the affected partitions. Existing rows keep their ids.

    Each invalid edit is stored once, with its reason, in ``<table>_rejected_edits``. With ``more_to_come``, each row is
    backed up to ``<table>_originals`` before its first edit, so the result does not depend on how the log is batched.
    """
    table = warehouse.table(spec)
    compacted_edits = materialize(compacted_edits, "edits")
    valid_edits = edits.get_valid_edits(compacted_edits, spec)
    invalid_edits = edits.get_invalid_edits(compacted_edits, spec)
    quarantine = warehouse.derived(
        f"{spec.name}_rejected_edits", schema=invalid_edits.schema
    )

    def merge() -> None:
        affected_partitions = table.partitions_of(valid_edits)
        originals = (
            _back_up_originals(warehouse, spec, valid_edits, affected_partitions)
            if more_to_come
            else None
        )
        table.rewrite_partitions(
            affected_partitions,
            lambda df: edits.apply_edits(df, valid_edits, spec, originals),
        )

    run_concurrently(
        warehouse.spark,
        merge,
        lambda: quarantine.append(
            invalid_edits.join(quarantine.read(), "edit_id", "left_anti")
        ),
    )
    return table


def _back_up_originals(
    warehouse: Warehouse,
    spec: TableSpec,
    valid_edits: DataFrame,
    affected_partitions: list[Partition],
) -> DataFrame:
    schema = StructType(
        [*(spec.schema[name] for name in spec.key), StructField("stored", spec.schema)]
    )
    originals = warehouse.derived(f"{spec.name}_originals", spec.partition_by, schema)

    def add_missing_originals(existing_originals: DataFrame) -> DataFrame:
        new_keys = valid_edits.select(*spec.key).join(
            existing_originals, list(spec.key), "left_anti"
        )
        return existing_originals.unionByName(
            edits.with_stored_rows(
                new_keys, warehouse.stored(spec).read(affected_partitions), spec
            )
        )

    originals.rewrite_partitions(affected_partitions, add_missing_originals)
    return originals.read(affected_partitions)
