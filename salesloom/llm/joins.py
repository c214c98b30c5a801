"""Join helpers that avoid unnecessary shuffles of text data and skew from hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.columns import unique_column_name

BROADCAST_KEYS = 2_000_000
HOT_KEYS = 2_000
# With more keys per 64-bit word, the Bloom filter's false positive rate would reach about 50%.
KEYS_PER_WORD = 32


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint for at most ``BROADCAST_KEYS``. Assumes narrow, fixed-width rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose integer key is in the single-column ``keys``, or drop them with ``left_anti``.

    Null keys never match. ``keys`` is counted, so it should be cheap to read. Up to ``BROADCAST_KEYS`` keys are
    broadcast, which avoids shuffling ``rows``. Above that, a Bloom filter of that many words is broadcast, and only
    rows that pass it are shuffled for the exact join. The filter is skipped if the keys would saturate it. All
    strategies return the same result.
    """
    (key,) = keys.columns
    lookup_col = unique_column_name(rows, "wanted")
    n_keys = keys.count()
    keys = keys.toDF(lookup_col)
    join_condition = F.col(key) == F.col(lookup_col)
    if n_keys <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), join_condition, how)
    if n_keys > BROADCAST_KEYS * KEYS_PER_WORD:
        return rows.join(keys, join_condition, how)

    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bloom_df = F.broadcast(
        keys.groupBy(_bloom_word(lookup_col).alias(word_col)).agg(
            F.bit_or(_bloom_bits(lookup_col)).alias(bits_col)
        )
    )
    might_contain = (_bloom_word(key) == F.col(word_col)) & (
        _bloom_bits(key).bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    joined_df = rows.join(bloom_df, might_contain, "left_semi").join(
        keys, join_condition, how
    )
    return (
        joined_df.union(rows.join(bloom_df, might_contain, how))
        if how == "left_anti"
        else joined_df
    )


def _bloom_word(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BROADCAST_KEYS))


def _bloom_bits(key: str) -> Column:
    """Return the key's bitmask from three hashes. ``shiftleft`` uses only the low six bits of the shift amount."""
    one = F.lit(1).cast("long")
    value = F.col(key).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, F.hash(value, F.lit(salt)))
        for salt in range(3)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``groups`` on a key that may be heavily skewed.

    ``groups`` has one row per key, with the group's row count in the ``size`` column. The ``HOT_KEYS`` largest groups
    are broadcast, so no shuffled key accounts for more than ``1 / HOT_KEYS`` of the rows. Both sides are read twice.
    """
    hot_groups = groups.orderBy(F.desc(size), key).limit(HOT_KEYS)
    non_skewed_df = rows.join(F.broadcast(hot_groups.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot_groups), key).unionByName(
        non_skewed_df.join(groups, key, how)
    )
