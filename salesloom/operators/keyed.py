"""Per-key deduplication, ranking and join helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.text import ColumnOrName


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the full row with the minimum ``order_by`` per key. Uses partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the full row with the maximum ``order_by`` per key. Uses partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``position``. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a per-key lookup, using null-safe equality.

    Adaptive execution cannot split a hot key in a join that shares its partitioning with an aggregation before or
    after it. Null-safe equality has its own partitioning, which allows the split; a small side is still broadcast.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive work. Otherwise Spark packs small inputs into few tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def project(rows: DataFrame, /, *kept: str, **computed: ColumnOrName) -> DataFrame:
    """Select the ``kept`` columns, followed by the ``computed`` ones aliased to their keyword names."""
    return rows.select(*kept, *computed.values()).toDF(*kept, *computed)


def summarize(rows: DataFrame, keys: Sequence[str], /, **measures: Column) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, aliased to their keyword names."""
    return rows.groupBy(*keys).agg(*measures.values()).toDF(*keys, *measures)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName, agg_func
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = summarize(
        rows, keys, chosen=agg_func(F.struct(*value_cols), order_by)
    )
    return deduplicated.select(*keys, "chosen.*").select(*rows.columns)
