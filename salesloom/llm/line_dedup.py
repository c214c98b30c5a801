"""Exact and near-duplicate line removal by edit distance, using only DataFrame operations.

Two lines within edit distance ``k`` can be made equal by deleting at most ``k`` characters from each. Every such
*deletion variant* is hashed into a join key, and the resulting candidate pairs are verified by edit distance.

Generating a variant for every character would multiply the size of the corpus. Three steps avoid this without losing
any matches:

- Exact duplicates are collapsed by digest.
- If a line is split into ``k + 1`` segments, ``k`` edits leave at least one intact. A line that shares no segment
  therefore has no near-duplicates.
- A shared segment is replaced with its digest, which preserves the edit distance between the lines that share it.
  Repeating this compacts lines of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.columns import let, unique_column_name
from salesloom.llm.joins import filter_by_keys
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

WHITESPACE_CHARS = " \t\v\f\r"
# Hashing all variants of a line is quadratic in its length, so lines above this threshold are compacted again.
SHORT_CHARS = 256


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 1
) -> DataFrame:
    """Deduplicate lines across the corpus, adding each document's original ``n_lines`` and its ``n_removed``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. A line of any length is removed if an earlier
    line is within Levenshtein distance ``max_edits``, even if that line is also removed. Blank lines are kept. Lines
    shorter than ``min_near_chars`` only match exactly. Each additional edit multiplies the number of variants by
    roughly the line length, so ``max_edits`` above 1 is only practical for corpora with short lines.

    Null text stays null and has zero lines. Text with all its lines removed becomes empty. Duplicate rows count as one
    document and get the same result; other rows with the same ID are ordered by text hash, and null IDs sort first.
    Other columns are preserved unless they share a name with one of the counts. Empty input returns no rows.
    """
    retained_col = unique_column_name(docs, "rebuilt")
    lines = F.col(retained_col)["lines"]
    n_lines = F.col(retained_col)["n_lines"].cast("long")
    output_cols = {
        "text": F.array_join(lines, "\n"),
        "n_lines": F.coalesce(n_lines, F.lit(0)),
        "n_removed": F.coalesce(n_lines - F.size(lines), F.lit(0)),
    }
    retained_lines = _find_retained_lines(docs, max_edits, min_near_chars)
    return (
        _with_retained_lines(docs, retained_lines, retained_col, "left")
        .withColumns(output_cols)
        .drop(retained_col)
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 1
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents with no non-blank lines remaining."""
    retained_col = unique_column_name(docs, "rebuilt")
    joined = _with_retained_lines(
        docs,
        _find_retained_lines(docs, max_edits, min_near_chars),
        retained_col,
        "inner",
    )
    return joined.withColumn(
        "text", F.array_join(F.col(retained_col)["lines"], "\n")
    ).drop(retained_col)


def _find_retained_lines(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return each ``doc`` that has non-blank, non-duplicate lines, with their line numbers in ``staying``."""
    hashed_lines = project(
        _explode_lines(docs),
        "place",
        digest=F.xxhash64("line"),
        keys=_segment_keys(max_edits, min_near_chars),
    )
    # The segment keys also cover the line, so collisions are far less likely than with the 64-bit digest alone.
    unique_lines = materialize(
        summarize(hashed_lines, ["digest", "keys"], place=F.min("place")).drop(
            "digest"
        ),
        "first-lines",
    )
    flags = project(unique_lines, "place", is_near=F.lit(False))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            _build_compact_lines(docs, unique_lines, max_edits, min_near_chars),
            max_edits,
        )
        flags = flags.union(project(near_duplicates, "place", is_near=F.lit(True)))

    def collect_line_numbers(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.col("place.line_no")))

    retained_line_numbers = F.array_except(
        collect_line_numbers(~F.col("is_near")), collect_line_numbers(F.col("is_near"))
    )
    per_doc = summarize(
        flags.withColumn("doc", F.col("place.doc")),
        ["doc"],
        staying=retained_line_numbers,
    )
    return per_doc.filter(F.size("staying") > 0)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE_CHARS)) == ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``length`` and a ``place`` key that sorts in corpus order."""
    split_docs = project(docs, doc=_document_key(), lines=F.split("text", "\n"))
    lines = split_docs.select(
        "doc", F.posexplode_outer("lines").alias("line_no", "line")
    ).filter(~_is_blank(F.col("line")))
    return project(
        lines, "line", place=F.struct("doc", "line_no"), length=F.length("line")
    )


def _segment_layouts(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield each (length difference, segment index, shift) at which a line may contain a near-duplicate's segment.

    At least one intact segment has no more edits than segments on either side of it (Li et al., "Pass-Join", 2011).
    """
    for length_diff in range(max_edits + 1):
        for segment_index in range(max_edits + 1):
            segments_after = max_edits - segment_index
            for shift in range(
                max(-segment_index, length_diff - segments_after),
                min(segment_index, length_diff + segments_after) + 1,
            ):
                yield length_diff, segment_index, shift


def _segments(max_edits: int) -> list[Column]:
    """Return one struct per layout with the segment's ``start``, ``size`` and ``key``."""
    segments = []
    for length_diff, segment_index, shift in _segment_layouts(max_edits):
        length = F.col("length") - length_diff
        begin, end = (
            (length * (i / (max_edits + 1))).cast("int")
            for i in (segment_index, segment_index + 1)
        )
        start, size = begin + shift + 1, end - begin
        key = F.xxhash64(length, F.lit(segment_index), F.substring("line", start, size))
        segments.append(
            F.struct(start.alias("start"), size.alias("size"), key.alias("key"))
        )
    return segments


def _segment_keys(max_edits: int, min_chars: int) -> Column:
    """Return one key per layout. A line shorter than ``min_chars`` gets a single key that only matches exactly."""
    keys = F.array(*(segment["key"] for segment in _segments(max_edits)))
    return F.when(F.col("length") >= min_chars, keys).otherwise(
        F.array(F.xxhash64("length", "line"))
    )


def _find_shared_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``keys`` shared by distinct lines, where the key is an unshifted segment of at least one of them."""
    base_layouts = [
        i
        for i, (length_diff, _, shift) in enumerate(_segment_layouts(max_edits))
        if length_diff == shift == 0
    ]
    keys = lines.select(F.posexplode_outer("keys").alias("layout", "key"))
    flagged_keys = summarize(
        keys,
        ["key"],
        is_shared=(F.count("*") > 1) & F.bool_or(F.col("layout").isin(base_layouts)),
    )
    return materialize(
        flagged_keys.filter("is_shared").select("key"), "shared-segments"
    )


def _find_shared_segments(
    docs: DataFrame, unique_lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return ``place``, ``line``, ``start`` and ``size`` for each shared segment of a line's first occurrence.

    Line numbers are grouped and joined to the documents, so each text is shuffled at most once and its other lines
    are skipped.
    """
    doc_key = F.xxhash64("place.doc").alias("doc_key")
    keys = F.posexplode("keys").alias("layout", "key")
    candidates = filter_by_keys(
        unique_lines.select(doc_key, "place.line_no", keys),
        _find_shared_keys(unique_lines, max_edits),
    )
    segment_refs = materialize(
        summarize(
            candidates, ["doc_key"], cuts=F.collect_list(F.struct("line_no", "layout"))
        ),
        "cuts",
    )
    texts = project(
        docs, "text", doc=_document_key(), doc_key=F.xxhash64(_document_key())
    )
    texts = filter_by_keys(texts, segment_refs.select("doc_key")).join(
        segment_refs, "doc_key"
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "cuts", lambda ref: ref.withField("line", F.get(lines, ref["line_no"]))
        )

    candidate_lines = texts.select(
        "doc", F.inline_outer(let(F.split("text", "\n"), attach_line_text))
    )
    candidate_lines = candidate_lines.withColumn("length", F.length("line")).filter(
        F.col("length") >= min_chars
    )
    segment = F.get(F.array(*_segments(max_edits)), "layout")
    return project(
        candidate_lines,
        "line",
        place=F.struct("doc", "line_no"),
        start=segment["start"],
        size=segment["size"],
    )


def _replace_segments_with_digests(segments: DataFrame) -> DataFrame:
    """Replace each line's segment with its digest and deduplicate the results, keeping the earliest occurrence."""
    digest = F.base64(
        F.unhex(F.md5(F.substring("line", F.col("start"), F.col("size"))))
    )
    compacted = project(
        segments, "place", line=F.overlay("line", digest, "start", "size")
    )
    earliest = summarize(
        compacted, ["line"], place=F.min("place"), length=F.length("line")
    )
    return materialize(earliest, "abbreviations")


def _build_compact_lines(
    docs: DataFrame, unique_lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Build compact forms of lines. Two lines are within ``max_edits`` if and only if a pair of their forms is."""
    levels = [
        _replace_segments_with_digests(
            _find_shared_segments(docs, unique_lines, max_edits, min_chars)
        )
    ]
    # With more than two segments, a line's compact forms can multiply faster than they shrink.
    if max_edits > 1:
        return levels[0]
    while not (
        long_lines := levels[-1].filter(F.col("length") > SHORT_CHARS)
    ).isEmpty():
        shared_keys = _find_shared_keys(
            project(long_lines, keys=_segment_keys(max_edits, 0)), max_edits
        )
        segments = long_lines.select(
            "place", "line", F.inline(F.array(*_segments(max_edits)))
        )
        levels.append(
            _replace_segments_with_digests(filter_by_keys(segments, shared_keys))
        )
    return reduce(DataFrame.union, levels).filter(
        F.col("length") <= SHORT_CHARS + max_edits
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per hashed deletion ``variant`` of each line, with a hash of the deleted positions (``gaps``)."""
    variants = project(lines, "place", "line", rest="line", gap=F.lit(0), gaps=F.lit(0))
    for _ in range(max_edits):
        # Deletion positions are non-decreasing, so each combination is generated once. Position 0 deletes nothing.
        positions = F.when(
            F.col("gap") <= F.length("rest"), F.sequence("gap", F.length("rest"))
        )
        remaining_text = F.when(
            F.col("gap") > 0, F.overlay("rest", F.lit(""), "gap", 1)
        ).otherwise(F.col("rest"))
        variants = variants.withColumn("gap", F.explode(positions))
        variants = variants.withColumns(
            {"rest": remaining_text, "gaps": F.xxhash64("gaps", "gap")}
        )
    return project(variants, "place", "line", "gaps", variant=F.xxhash64("rest"))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of an earlier line.

    Lines with the same variant and deletion positions differ only in characters that the edits replace or delete
    anyway, so the earliest can represent the group. This limits join fan-out to one candidate per set of deletion
    positions, regardless of how many lines share the variant.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _generate_deletion_variants(
        lines.repartition(num_partitions, "line"), max_edits
    )
    line_hash = F.xxhash64("line")
    shared_variants = summarize(
        variants, ["variant"], is_shared=F.min(line_hash) < F.max(line_hash)
    ).filter("is_shared")
    candidates = materialize(
        filter_by_keys(
            variants, materialize(shared_variants.select("variant"), "shared-variants")
        ),
        "variants",
    )
    earliest = summarize(
        candidates, ["variant", "gaps"], other=F.min(F.struct("place", "line"))
    ).drop("gaps")
    is_near_duplicate = F.levenshtein("line", "other.line", max_edits) >= 0
    is_earlier = F.col("other.place") < F.col("place")
    return (
        candidates.join(earliest, "variant")
        .filter(is_earlier & is_near_duplicate)
        .select("place")
        .distinct()
    )


def _with_retained_lines(
    docs: DataFrame, retained_lines: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Add a struct column with the original line count (``n_lines``) and the blank or retained ``lines``."""
    doc_col = unique_column_name(docs, "doc")
    line_numbers_col = unique_column_name(docs, "staying")

    def filter_lines(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        retained_indices = F.sort_array(
            F.concat(blank_indices, F.coalesce(line_numbers_col, F.array()))
        )
        return F.struct(
            F.size(lines).alias("n_lines"),
            F.transform(retained_indices, lambda i: F.get(lines, i)).alias("lines"),
        )

    joined = docs.join(
        retained_lines.toDF(doc_col, line_numbers_col),
        _document_key() == F.col(doc_col),
        how,
    )
    retained_struct = F.when(
        F.col("text").isNotNull(), let(F.split("text", "\n"), filter_lines)
    )
    return joined.withColumn(output_col, retained_struct).drop(
        doc_col, line_numbers_col
    )
