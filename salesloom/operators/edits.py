"""Apply the edit log from the data entry screens to the employee and stock tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.keyed import project
from salesloom.schemas import (
    EDIT_LOG,
    EMPLOYEES,
    STOCK_ITEMS,
    STOCK_STATEMENTS,
    TableSpec,
)

# The edit log struct column that holds each table's payload.
PAYLOAD_COLUMNS = {
    EMPLOYEES.name: "employee",
    STOCK_STATEMENTS.name: "stock",
    STOCK_ITEMS.name: "stock",
}

# Last-write-wins ordering: null timestamps sort first, and ties go to the edit received last.
EDIT_ORDER = ("edited_at", "edit_id")


def compact_edit_log(edit_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Compact a table's edit log to the latest valid edit per key, plus invalid edits deduplicated by ``edit_id``.

    The log may be a stream. Partial aggregation before the shuffle keeps hot keys from causing skew.
    """
    key_cols = [f"{PAYLOAD_COLUMNS[spec.name]}.{name}" for name in spec.key]
    invalid_id = F.when(F.isnotnull("reject_reason"), F.col("edit_id")).alias(
        "invalid_id"
    )
    latest_edit = F.max_by(F.struct(*edit_log.columns), F.struct(*EDIT_ORDER))
    return (
        _validate_table_edits(edit_log, spec)
        .groupBy(*key_cols, invalid_id)
        .agg(latest_edit.alias("edit"))
        .select("edit.*")
    )


def get_invalid_edits(edit_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's edits that fail validation, each with its ``reject_reason``."""
    return _validate_table_edits(edit_log, spec).filter(F.isnotnull("reject_reason"))


def get_valid_edits(edit_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's valid edits: ``edit_id``, ``edited_at``, ``action`` and the column values they set."""
    payload_col = PAYLOAD_COLUMNS[spec.name]
    editable_cols = [
        name
        for name in EDIT_LOG.schema[payload_col].dataType.fieldNames()
        if name in spec.columns
    ]
    values: dict[str, Column | str] = {
        name: f"{payload_col}.{name}" for name in editable_cols
    }
    values |= {
        name: F.coalesce(values[name], F.lit(default))
        for name, default in spec.defaults.items()
    }
    if "updated_at" in spec.columns:
        values |= {"updated_by": "edited_by", "updated_at": "edited_at"}
    valid_edits = _validate_table_edits(edit_log, spec).filter(
        F.isnull("reject_reason")
    )
    return project(valid_edits, "edit_id", "edited_at", "action", **values)


def with_stored_rows(edits: DataFrame, table: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the existing table row for each edited key as the struct ``stored``, which is null for a new key."""
    key_cols = list(spec.key)
    # Unlike an outer join, a semi join avoids shuffling the table whenever the edits are small enough to broadcast.
    existing_rows = table.join(edits, key_cols, "left_semi").select(
        *key_cols, F.struct(*table.columns).alias("stored")
    )
    return edits.join(existing_rows, key_cols, "left")


def apply_edits(
    table: DataFrame,
    edits: DataFrame,
    spec: TableSpec,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the table with upserts and deletes applied. Expects at most one edit per key.

    Columns that edits do not set keep their stored values. On a new row they are null, ``id`` included, except that
    ``uploaded_at`` is the time of the edit. ``originals`` holds each key's ``stored`` row before any earlier edits. If
    given, the result is as if only these edits had been applied: a key deleted in between has its id and names restored.
    """

    def build_upsert_expr(name: str) -> str:
        if name in edits.columns:
            return name
        if name == "uploaded_at":
            return "if(original IS NULL, edited_at, original.uploaded_at)"
        return f"if(stored IS NULL, original.{name}, stored.{name})"

    key_cols = list(spec.key)
    upserts = with_stored_rows(edits.filter("action = 'upsert'"), table, spec)
    if originals is None:
        upserts = upserts.withColumn("original", F.col("stored"))
    else:
        upserts = upserts.join(
            originals.withColumnRenamed("stored", "original"), key_cols
        )
    unchanged_rows = table.join(edits, key_cols, "left_anti").select(*table.columns)
    return unchanged_rows.union(
        upserts.selectExpr(*map(build_upsert_expr, table.columns))
    )


def _validate_table_edits(edit_log: DataFrame, spec: TableSpec) -> DataFrame:
    reason = F.coalesce(
        F.when(
            F.isnull("action") | ~F.col("action").isin("upsert", "delete"),
            "unknown_action",
        ),
        *[
            F.when(F.isnull(f"{PAYLOAD_COLUMNS[spec.name]}.{name}"), f"missing_{name}")
            for name in spec.key
        ],
    )
    return edit_log.filter(F.col("table_name") == spec.name).withColumn(
        "reject_reason", reason
    )
