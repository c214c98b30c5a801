"""Incrementally maintain credited sales totals from a stream of stockist mapping updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.functions.money import total
from salesloom.functions.text import strip
from salesloom.operators.attribution import compute_owner_totals, from_parts_rounded
from salesloom.operators.keyed import project, summarize
from salesloom.operators.master import get_latest_master_rows
from salesloom.schemas import MAPPING
from salesloom.sources.scratch import materialize, short_lived_scratch
from salesloom.sources.stored import StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.inbox import start, state_partitions

EXACT_TOTALS = ("row_count", "quantity_parts", "amount_parts")
OWNER_BUCKETS = 16
STOCKIST_BUCKETS = 16


def get_credited_totals_table(warehouse: Warehouse) -> StoredTable:
    """Return the output table of ``follow_mapping_updates``. The ``*_parts`` columns hold the exact, unrounded sums."""
    schema_ddl = (
        "be_emp_id string, period_year int, period_month int, row_count bigint, quantity decimal(28,4), "
        "amount decimal(28,4), quantity_parts decimal(38,2), amount_parts decimal(38,2), bucket int"
    )
    return warehouse.derived(
        "credited_totals", ["bucket"], StructType.fromDDL(schema_ddl)
    )


def follow_mapping_updates(
    updates: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int = STOCKIST_BUCKETS,
) -> StreamingQuery:
    """Upsert streamed master rows into the mapping and reattribute each stockist's sales history to its new owners.

    Streaming state keeps the update with the highest ``row_no`` per stockist, so late and duplicate updates have no
    effect. Sales are aggregated once by stockist and period, and each micro-batch reattributes only the stockists it
    updates. The mapping is hashed into ``buckets`` partitions, and a batch rewrites only the affected mapping and
    totals buckets. Totals are rebuilt from the stored mapping on every start, so an interruption cannot cause sales to
    be reattributed twice.
    """
    mapping_table = warehouse.table(MAPPING)
    totals_table = get_credited_totals_table(warehouse)
    # Hash only alphanumeric characters so that padded variants of a code share a bucket.
    mapping_table.keep_in_buckets(
        f"pmod(hash(regexp_replace(stockist_code, '[^0-9A-Za-z]', '')), {buckets})"
    )
    aggs = {
        "lines": F.count("*"),
        "quantity": total("quantity"),
        "amount": total("amount"),
    }
    stockist_sales = materialize(
        summarize(sales, ["stockist_code", *PERIOD_COLUMNS], **aggs), "stockist-sales"
    )
    totals_table.replace(
        _with_rounded_totals(compute_owner_totals(stockist_sales, mapping_table.read()))
    )

    @short_lived_scratch()
    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        new_mapping = materialize(batch_df.to(MAPPING.schema), "mapping-updates")
        if not (mapping_partitions := mapping_table.partitions_of(new_mapping)):
            return
        old_mapping = mapping_table.read(mapping_partitions)
        updated_codes = project(new_mapping, updated="stockist_code")
        is_updated = strip("stockist_code") == F.col("updated")
        mapping_table.replace_partitions(
            old_mapping.join(updated_codes, is_updated, "left_anti").union(new_mapping),
            mapping_partitions,
        )

        affected_sales = stockist_sales.join(updated_codes, is_updated, "left_semi")
        old_credits = compute_owner_totals(
            affected_sales, old_mapping.join(updated_codes, is_updated, "left_semi")
        )
        deltas = compute_owner_totals(affected_sales, new_mapping).union(
            old_credits.withColumns({name: -F.col(name) for name in EXACT_TOTALS})
        )
        deltas = materialize(deltas, "moved-sales")
        totals_partitions = totals_table.partitions_of(_with_rounded_totals(deltas))
        combined = (
            totals_table.read(totals_partitions).select(*deltas.columns).union(deltas)
        )
        new_totals = summarize(
            combined,
            ["be_emp_id", *PERIOD_COLUMNS],
            **{name: F.sum(name) for name in EXACT_TOTALS},
        )
        totals_table.replace_partitions(
            _with_rounded_totals(new_totals.filter("row_count > 0")), totals_partitions
        )

    writer = (
        get_latest_master_rows(updates)
        .writeStream.outputMode("update")
        .foreachBatch(apply_updates)
    )
    with state_partitions(
        warehouse.spark, warehouse.spark.sparkContext.defaultParallelism
    ):
        return start(writer, warehouse, "credited_totals", every)


def _with_rounded_totals(exact_totals: DataFrame) -> DataFrame:
    rounded_columns = {
        name: from_parts_rounded(f"{name}_parts") for name in ("quantity", "amount")
    }
    return exact_totals.withColumns(
        rounded_columns | {"bucket": F.pmod(F.hash("be_emp_id"), F.lit(OWNER_BUCKETS))}
    )
