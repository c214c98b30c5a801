"""Detect duplicate stockists by fuzzy matching names within two edits of each other in the same territory.

To avoid an all-pairs comparison, two lossless filters generate candidate pairs, which are verified by edit distance:

* If a name is split into three segments, two edits leave at least one intact (Li et al., "Pass-Join", 2011). Names are
  joined on their segments.
* A segment such as ``PHARMA`` can be very frequent. Those names are joined instead on their deletion variants (up to
  two characters removed), which similar names always share and others almost never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import ascii_upper, strip_to_null
from salesloom.operators.keyed import (
    last_per_key,
    skew_safe_join,
    project,
    repartition_across_cores,
    summarize,
)
from salesloom.sources.scratch import checkpoint, materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
NAMESAKES_PER_TASK = 1_000


def find_similar_stockists(master: DataFrame) -> DataFrame:
    """Return stockist code pairs in one territory with similar latest names, ignoring spacing, case and punctuation."""
    cleaned = project(
        master,
        "row_no",
        "stockist_name",
        code=strip_to_null("stockist_code"),
        hq_code=strip_to_null("hq_code"),
    )
    latest = last_per_key(cleaned.filter(F.isnotnull("code")), ["code"], "row_no")
    normalized_name = ascii_upper(F.regexp_replace("stockist_name", "[^A-Za-z0-9]", ""))
    normalized = project(latest, "code", "hq_code", name=normalized_name).filter(
        "hq_code IS NOT NULL AND name != ''"
    )
    stockists = checkpoint(repartition_across_cores(normalized, "code"))

    # Stockists with the same name all pair with each other, so salt common names to spread that output across tasks.
    names = summarize(
        stockists, ["hq_code", "name"], salts=F.ceil(F.count("*") / NAMESAKES_PER_TASK)
    )
    salted = skew_safe_join(stockists, names, ["hq_code", "name"]).selectExpr(
        "hq_code",
        "name AS other_name",
        "code AS other_code",
        "pmod(xxhash64(code), salts) AS salt",
    )
    exact_matches = names.selectExpr(
        "hq_code", "name", "name AS other_name", "0 AS distance"
    )
    matches = (
        exact_matches.union(find_similar_name_pairs(names.select("hq_code", "name")))
        .join(names.withColumnRenamed("name", "other_name"), ["hq_code", "other_name"])
        .selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
    )
    pairs = stockists.join(matches, ["hq_code", "name"]).join(
        salted, ["hq_code", "other_name", "salt"]
    )
    return pairs.filter("distance > 0 OR code < other_code").selectExpr(
        "hq_code",
        "least(code, other_code) AS code_a",
        "greatest(code, other_code) AS code_b",
        "distance",
    )


def find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return each pair of distinct names in one ``hq_code`` that are at most two edits apart, with its ``distance``."""
    names = checkpoint(repartition_across_cores(names, "hq_code", "name"))
    index_segments = _pieces(
        names.selectExpr("*", "length(name) AS span", "0 AS shift")
    )
    probe_segments = _pieces(
        names.selectExpr(
            "*",
            f"explode(sequence(greatest(length(name) - {MAX_EDIT_DISTANCE}, 1), length(name))) AS span",
        )
        .selectExpr(
            "*",
            f"explode(sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE})) AS shift",
        )
        .filter(f"abs(shift) + abs(length(name) - span - shift) <= {MAX_EDIT_DISTANCE}")
    )
    # A segment is hot when joining to all its names would cost more than generating one name's deletion variants.
    segment_counts = summarize(
        index_segments, ["piece"], holders=F.count("*"), span=F.max("span").cast("long")
    )
    hot_segments = materialize(
        segment_counts.filter("holders > span * span / 2").select("piece"),
        "crowded-pieces",
    )

    rare_segments = index_segments.join(hot_segments, "piece", "left_anti").selectExpr(
        "hq_code", "piece", "name AS other_name"
    )
    hot_segment_names = probe_segments.join(hot_segments, "piece", "left_semi").select(
        "hq_code", "name"
    )
    variants = _hash_deletion_variants(
        repartition_across_cores(hot_segment_names, "hq_code", "name").distinct()
    )

    # Force sort-merge joins: Spark estimates exploded rows to be as small as their source and would broadcast them.
    pair_cols = ("hq_code", "name", "other_name")
    segment_pairs = probe_segments.join(
        rare_segments.hint("merge"), ["piece", "hq_code"]
    ).select(*pair_cols)
    other_variants = variants.withColumnRenamed("name", "other_name").hint("merge")
    variant_pairs = variants.join(other_variants, ["remnant", "hq_code"]).select(
        *pair_cols
    )

    candidate_pairs = segment_pairs.union(variant_pairs).filter(
        "(length(other_name), other_name) < (length(name), name)"
    )
    scored_pairs = candidate_pairs.withColumn(
        "distance", F.levenshtein("name", "other_name", MAX_EDIT_DISTANCE)
    )
    return scored_pairs.filter(F.col("distance") > 0).distinct()


def _pieces(names: DataFrame) -> DataFrame:
    """Hash each segment, using the boundaries for a name of length ``span`` offset by ``shift`` characters."""
    start = f"span * piece_no DIV {NUM_SEGMENTS}"
    end = f"span * (piece_no + 1) DIV {NUM_SEGMENTS}"
    segment_expr = f"substr(name, int({start} + shift + 1), int({end} - {start}))"
    return (
        names.selectExpr("*", f"explode(sequence(0, {NUM_SEGMENTS - 1})) AS piece_no")
        .filter(f"{start} + shift >= 0 AND {end} + shift <= length(name)")
        .selectExpr(
            "hq_code",
            "name",
            "span",
            f"xxhash64(hq_code, span, piece_no, {segment_expr}) AS piece",
        )
    )


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash every variant of each name with zero, one or two characters deleted. Position 0 deletes nothing."""

    def delete_char(text: str, position: str) -> str:
        return f"concat(left({text}, {position} - 1), substr({text}, {position} + 1))"

    variants = (
        names.selectExpr("*", "explode(sequence(0, length(name))) AS later_cut")
        .selectExpr("*", f"{delete_char('name', 'later_cut')} AS once")
        .selectExpr(
            "*", "explode(sequence(0, greatest(later_cut - 1, 0))) AS earlier_cut"
        )
        .selectExpr(
            "hq_code",
            "name",
            f"xxhash64({delete_char('once', 'earlier_cut')}) AS remnant",
        )
    )
    return variants.repartition("remnant", "hq_code").distinct()
