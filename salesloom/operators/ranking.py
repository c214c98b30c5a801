"""Row numbers, running totals, ranks and medians over groups too large for one task.

A window over a whole year or a whole table sorts it in a single task. Here the rows are range-partitioned, each
partition is summed independently, and only the partition totals are accumulated in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from salesloom.functions.money import null_to_zero
from salesloom.functions.text import ColumnOrName
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.sources.scratch import checkpoint, materialize

BUCKETS_PER_DOUBLING = 64


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add the running total of each non-null measure, through the current row, within each group of keys."""
    if not keys:
        # A constant key avoids Spark's unpartitioned-window warning for the small window over the partition totals.
        grouped = rows.withColumn("everything", F.lit(0))
        return with_running_totals(grouped, ["everything"], order_by, **measures).drop(
            "everything"
        )
    # Range bounds come from a sample; the checkpoint keeps them stable for both uses below and for task retries.
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "range_no"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = project(
        summarize(
            partitioned,
            partition_keys,
            **{name: F.sum(measure) for name, measure in measures.items()},
        ),
        *partition_keys,
        **{f"carried_{name}": F.sum(name).over(offset_window) for name in measures},
    ).dropna(subset=[f"carried_{name}" for name in measures])
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {}
    for name, measure in measures.items():
        sum_type = _reserve_carry_digit(offsets.schema[f"carried_{name}"].dataType)
        running_totals[name] = F.sum(measure).over(running_window).cast(
            sum_type
        ) + null_to_zero(f"carried_{name}").cast(sum_type)
    # Only a partition's first group can start in an earlier one, so at most one offset row per partition is broadcast.
    return project(
        skew_safe_join(partitioned, F.broadcast(offsets), partition_keys, "left"),
        *rows.columns,
        **running_totals,
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_totals(rows, keys, order_by, position=F.lit(1))


def with_rank(rows: DataFrame, score_col: str, **groupings: Sequence[str]) -> DataFrame:
    """Add one rank by descending score per named grouping. Ties share a rank, and are counted before the sort."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    score_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            summarize(rows, [*by, score_col], ranking=F.lit(name), ties=F.count("*"))
            for name, by in groupings.items()
        ],
    )
    cumulative_counts = with_running_totals(
        score_counts, ["ranking", *keys], [F.desc(score_col)], at_or_above=F.col("ties")
    )
    for name, by in groupings.items():
        ranks = cumulative_counts.filter(F.col("ranking") == name).selectExpr(
            *by, score_col, f"at_or_above - ties + 1 AS {name}"
        )
        rows = skew_safe_join(rows, ranks, [*by, score_col])
    return rows


def compute_exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` of a column of positive values.

    A logarithmic histogram finds the buckets that contain the middle ranks, so only those few rows are sorted. A double
    spans about two thousand powers of two, which bounds the histogram size regardless of the group size.
    """
    bucketed = project(
        rows, *keys, value_col, bucket=F.floor(F.log2(value_col) * BUCKETS_PER_DOUBLING)
    )
    group_window = Window.partitionBy(*keys)
    count = F.col("count")
    group_size = F.col("size")
    cumulative_count = F.col("reached")
    contains_median_rank = (cumulative_count * 2 >= group_size) & (
        (cumulative_count - count) * 2 <= group_size
    )

    histogram = summarize(bucketed, [*keys, "bucket"], count=F.count("*")).withColumns(
        {
            "size": F.sum("count").over(group_window),
            "reached": F.sum("count").over(group_window.orderBy("bucket")),
        }
    )
    median_buckets = project(
        histogram.filter(contains_median_rank),
        *keys,
        "bucket",
        "size",
        below=cumulative_count - count,
    )
    candidates = skew_safe_join(
        bucketed, materialize(median_buckets, "median-buckets"), [*keys, "bucket"]
    )
    value_counts = summarize(
        candidates, [*keys, "bucket", "size", "below", value_col], count=F.count("*")
    )
    ranked = with_running_totals(
        value_counts, [*keys, "bucket"], [value_col], within=count
    )
    middle_values = ranked.withColumn(
        "reached", F.col("below") + F.col("within")
    ).filter(contains_median_rank)
    return summarize(middle_values, keys, median=F.avg(value_col))


def _reserve_carry_digit(data_type: DataType) -> DataType:
    """Cap decimal precision at 37, since Spark rounds the sum of two maximum-precision decimals to fit a carry digit."""
    return (
        DecimalType(min(data_type.precision, 37), data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
