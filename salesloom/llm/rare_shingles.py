"""Exact prefix filtering for large groups of similar but mostly non-duplicate documents, such as one site's pages.

Shingles are ordered by ascending document frequency. The overlap of two documents is bounded by the number of shingles
each has from their first shared shingle onward. That first shared shingle must therefore fall within a prefix of each
document, and its position limits the size of a possible match (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Template shingles sort last, so pages that share nothing else are never compared.

Documents in a neighbourhood share most of their shingles, so they are batched into bounded-size *blocks*. Counts are
pre-aggregated per block, and only a block's distinct shingles are joined with the global totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import chunks, map_batches
from salesloom.llm.joins import join_skewed_groups
from salesloom.llm.sketches import MinHashConfig
from salesloom.operators.keyed import summarize
from salesloom.sources.scratch import materialize

DOC_COLUMNS = ("doc_id", "n_bytes", "component")
SHINGLE_COUNT_COLUMNS = ("bucket", "holders", "least", "greatest")


def rare_shingle_buckets(docs: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Bucket documents by rare shingles so that any near-duplicate pair from different components shares a bucket.

    ``docs`` must have ``doc_id``, ``n_bytes``, ``component``, ``text`` and the neighbourhood's ``hub``. Returns the
    first three, a ``bucket`` and the document's ``slack`` in that bucket: the maximum shingle count of a match minus
    the document's own.
    """
    blocks = materialize(
        _build_shingle_blocks(
            docs.repartitionByRange("hub", "doc_id").sortWithinPartitions("hub"),
            sketching,
        ),
        "sets",
    )
    counts = blocks.select("block", F.inline(F.arrays_zip(*SHINGLE_COUNT_COLUMNS)))
    # Shingles that occur in only one component are treated as the rarest and need no bucket.
    totals = _find_cross_component_buckets(
        counts, "least", "greatest", total=F.sum("holders")
    )
    shared_shingles = join_skewed_groups(
        counts.select("block", "bucket"), totals, "bucket", "size"
    )
    shingle_orders = summarize(
        shared_shingles,
        ["block"],
        order=F.sort_array(F.collect_list(F.struct("total", "bucket")))["bucket"],
    )
    prefixes = materialize(
        _select_prefix_shingles(
            blocks.drop(*SHINGLE_COUNT_COLUMNS).join(shingle_orders, "block"), sketching
        ),
        "prefixes",
    )

    size_bounds = _find_cross_component_buckets(
        prefixes, smallest=F.min("n"), widest_reach=F.max("reach")
    )
    candidates = join_skewed_groups(prefixes, size_bounds, "bucket", "size").filter(
        "smallest <= reach AND n <= widest_reach"
    )
    candidates = materialize(
        candidates.selectExpr(*DOC_COLUMNS, "bucket", "reach - n AS slack"), "hopeful"
    )
    return materialize(
        join_skewed_groups(
            candidates, _find_cross_component_buckets(candidates), "bucket", "size"
        ).drop("size"),
        "rare-buckets",
    )


def _build_shingle_blocks(docs: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Build one row per ``block`` with its documents, their ``shingles`` and set sizes (``n``), and shingle counts.

    Each distinct shingle has its hash (``bucket``), its document frequency in the block (``holders``), and the
    ``least`` and ``greatest`` component id among the documents that contain it.
    """
    array_cols = [*DOC_COLUMNS, "n", "shingles", *SHINGLE_COUNT_COLUMNS]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            shingle_sets = sketching.shingle_sets(chunk["text"])
            occurrences = pa.table(
                {
                    "bucket": shingle_sets.values.view(np.int64),
                    "component": chunk["component"].take(shingle_sets.owners),
                }
            )
            counts = occurrences.group_by("bucket").aggregate(
                [("component", agg_func) for agg_func in ("count", "min", "max")]
            )
            count_arrays = counts.select(
                ["bucket", "component_count", "component_min", "component_max"]
            ).columns
            columns = [
                *(chunk[name] for name in DOC_COLUMNS),
                shingle_sets.sizes,
                occurrences["bucket"],
                *count_arrays,
            ]
            yield pa.record_batch(
                [chunk["doc_id"][:1], *([np.asarray(column)] for column in columns)],
                ["block", *array_cols],
            )

    return map_batches(
        docs,
        build_blocks,
        ", ".join(["block long", *(f"{name} array<long>" for name in array_cols)]),
    )


def _select_prefix_shingles(blocks: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Return one row per document and prefix shingle (``bucket``), with the maximum set size of a match (``reach``)."""
    output_cols = [*DOC_COLUMNS, "n", "bucket", "reach"]
    threshold_num, threshold_den = sketching.exact_threshold.as_integer_ratio()

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row].values for name in batch.column_names}
                sizes = block["n"].to_numpy()
                order = block["order"]
                ranks = pc.index_in(block["shingles"], order).fill_null(-1).to_numpy()
                sort_keys = np.repeat(np.arange(len(sizes)), sizes) * len(order) + ranks
                doc_indices, ranks = np.divmod(
                    np.sort(sort_keys[ranks >= 0]), len(order)
                )
                n_remaining = np.searchsorted(
                    doc_indices, doc_indices, "right"
                ) - np.arange(len(doc_indices))
                max_match_size = (
                    n_remaining * (threshold_num + threshold_den) // threshold_num
                    - sizes[doc_indices]
                )
                in_prefix = (
                    max_match_size * threshold_den >= sizes[doc_indices] * threshold_num
                )
                doc_arrays = [
                    block[name].take(doc_indices[in_prefix])
                    for name in (*DOC_COLUMNS, "n")
                ]
                yield pa.record_batch(
                    [
                        *doc_arrays,
                        order.take(ranks[in_prefix]),
                        max_match_size[in_prefix],
                    ],
                    output_cols,
                )

    return map_batches(
        blocks.drop("block"),
        extract_prefixes,
        ", ".join(f"{name} long" for name in output_cols),
    )


def _find_cross_component_buckets(
    df: DataFrame,
    min_col: str = "component",
    max_col: str = "component",
    **aggregations: Column,
) -> DataFrame:
    """Return the ``size`` and the given aggregations for each bucket that spans more than one component."""
    buckets = summarize(
        df,
        ["bucket"],
        size=F.count("*"),
        is_mixed=F.min(min_col) < F.max(max_col),
        **aggregations,
    )
    return materialize(buckets.filter("is_mixed").drop("is_mixed"), "mixed-buckets")
