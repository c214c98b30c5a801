"""Size-balanced sharding by histogram sort, using only DataFrame operations.

Documents are sorted by a key whose high bits hash the text and whose low bits hash the id. This gives a deterministic
pseudo-random order in which duplicate texts are adjacent. Each pass computes the exact byte count below a set of
*probes* (candidate split points) on a narrow table of keys and sizes, then adds probes wherever a shard boundary is
still outside the tolerance. The texts themselves are shuffled only once.

The key ranges between probes are also the partitioning unit of that shuffle. Their exact row counts determine each
range's first slot, so no task has to number an entire shard. Only range statistics are collected to the driver: a few
thousand rows, plus a few more per ``KEY_RANGE_BYTES`` of input.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.columns import constant_array, text_or_empty, unique_column_name
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize, save_parquet

ID_BYTES = 8
KEY_BITS, ID_BITS = 63, 22
INITIAL_PROBES = 4096
REFINEMENT_PROBES = 32
KEY_RANGE_BYTES = 256 << 20


class KeyRange(NamedTuple):
    """Statistics for the documents between two probes. ``low`` and ``high`` are the min and max observed keys."""

    low: int
    high: int
    rows: int
    size: int
    largest: int

    @property
    def is_one_text(self) -> bool:
        return self.low >> ID_BITS == self.high >> ID_BITS

    def probes(self, num_splits: int) -> set[int]:
        """Return evenly spaced split points, separating duplicate texts only if the range has no other text."""
        shift = 0 if self.is_one_text else ID_BITS
        low = self.low >> shift
        high = (self.high >> shift) + 1
        return {
            low + (high - low) * i // num_splits << shift for i in range(1, num_splits)
        }


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and ``slot`` (contiguous zero-based index within the shard).

    ``size`` is the UTF-8 byte length of the text plus 8 for the id. A shard's size deviates from the mean by at most
    ``tolerance`` times the mean or the size of the largest document, whichever is greater. Duplicate texts get adjacent
    slots and are split across shards only if their combined size exceeds that of the largest document. The result is
    independent of input partitioning.

    Null text is treated as empty, and a null id is treated like any other id. Duplicate rows each get a slot. Documents
    are never split, so some shards may be empty if documents are few or very large. Other columns are preserved unless
    they share a name with one of the three added columns. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text_or_empty()).cast("long") + ID_BYTES
    buckets = _refine_histogram(
        materialize(project(docs, key=_sort_key(), size=size), "shard-keys"),
        num_shards,
        tolerance,
    )
    first_buckets = [
        0,
        *(edge for edge, _, _ in _find_shard_boundaries(buckets, num_shards)),
    ]
    row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
    bucket_shards = [bisect_right(first_buckets, i) - 1 for i in range(len(buckets))]
    slot_offsets = [
        row_offsets[i] - row_offsets[first_buckets[shard]]
        for i, shard in enumerate(bucket_shards)
    ]

    key_col = unique_column_name(docs, "key")
    bucket_col = unique_column_name(docs, "cell")
    keyed_df = docs.withColumn(key_col, _sort_key())
    keyed_df = keyed_df.withColumn(
        bucket_col,
        _bisect_right([bucket.low for bucket in buckets[1:]], F.col(key_col)),
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(bucket_col).orderBy(key_col, "doc_id", "text")
        )
        - 1
    )
    new_columns = {
        "size": size,
        "shard": F.get(constant_array(bucket_shards, "int"), bucket_col),
        "slot": F.get(constant_array(slot_offsets, "long"), bucket_col)
        + index_in_bucket,
    }
    return keyed_df.withColumns(new_columns).drop(key_col, bucket_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new Parquet directory partitioned by shard, and read it back."""
    return save_parquet(
        assign_shards(docs, num_shards, tolerance), path, partition_by=["shard"]
    )


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(text_or_empty()), 64 - KEY_BITS + ID_BITS
    )
    return F.shiftleft(text_hash, ID_BITS) + F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - ID_BITS
    )


def _bisect_right(probes: list[int], key: Column) -> Column:
    """Count the sorted probes that are less than or equal to ``key``, using binary search."""
    probe_array = constant_array(probes, "long")
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(probe_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _build_histogram(keys_df: DataFrame, probes: set[int]) -> list[KeyRange]:
    stats_df = summarize(
        keys_df.withColumn("cell", _bisect_right(sorted(probes), F.col("key"))),
        ["cell"],
        low=F.min("key"),
        high=F.max("key"),
        rows=F.count("*"),
        size=F.sum("size"),
        largest=F.max("size"),
    )
    return sorted(map(KeyRange._make, stats_df.select(*KeyRange._fields).collect()))


def _find_shard_boundaries(
    buckets: list[KeyRange], num_shards: int
) -> list[tuple[int, float, KeyRange]]:
    """Return the nearest bucket edge, its error in bytes and the containing bucket for each ideal shard boundary."""
    byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
    boundaries = []
    for shard in range(1, num_shards if buckets else 0):
        target = byte_offsets[-1] * shard / num_shards
        bucket_index = bisect_right(byte_offsets, target) - 1
        error, edge = min(
            (abs(byte_offsets[edge] - target), edge)
            for edge in (bucket_index, bucket_index + 1)
        )
        boundaries.append((edge, error, buckets[bucket_index]))
    return boundaries


def _refine_histogram(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> list[KeyRange]:
    """Split buckets until every shard boundary is within tolerance and each bucket is small enough for one task."""
    buckets = _build_histogram(
        keys_df, KeyRange(0, 2**KEY_BITS - 1, 0, 0, 0).probes(INITIAL_PROBES)
    )
    total_bytes = sum(b.size for b in buckets)
    max_doc_bytes = max((b.largest for b in buckets), default=0)
    max_error = tolerance * total_bytes / num_shards / 2
    max_bucket_bytes = max(
        min(4 * total_bytes / INITIAL_PROBES, KEY_RANGE_BYTES), max_doc_bytes
    )
    while True:
        split_counts = {
            b: math.ceil(2 * b.size / max_bucket_bytes)
            for b in buckets
            if b.size > max_bucket_bytes
        }
        for _, error, bucket in _find_shard_boundaries(buckets, num_shards):
            if error > max(max_error, max_doc_bytes / 2 if bucket.is_one_text else 0):
                split_counts[bucket] = max(
                    split_counts.get(bucket, 0), REFINEMENT_PROBES
                )
        new_probes = [
            b.probes(max(count, 8))
            for b, count in split_counts.items()
            if b.low < b.high
        ]
        if not new_probes:
            return buckets
        buckets = _build_histogram(keys_df, {b.low for b in buckets}.union(*new_probes))
