"""Detect benchmark contamination: exact or approximate copies of benchmark items in a corpus.

For each passage size in ``leak_index``, a task hashes sliding windows over its documents with the same LSH functions
used for the passages. Each collision is verified by aligning the full target using exact edit distance. Windows are
pruned only if they provably cannot match, because they have too few indexed bigrams or too few distinct words.

The corpus is scanned once, without a shuffle. Each task buffers a bounded number of words and probes the index one
block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.llm.arrays import RaggedArray, chunks, map_batches, concat_ranges
from salesloom.llm.cgk import find_best_alignment
from salesloom.llm.columns import sanitize_text
from salesloom.llm.leak_index import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    IndexBlock,
    BenchmarkIndex,
    MatchConfig,
    Passages,
    Targets,
    index_benchmark,
    pair_slots,
    read_block,
    count_distinct_words,
)
from salesloom.llm.words import normal_words
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

# Number of word hashes (8 bytes each) a task buffers before scanning a multi-block index.
HELD_WORDS = 16_000_000
WINDOW_BATCH_SIZE = 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Find each document's best match for each item in ``benchmark`` (an integer ``item_id`` and a ``text``).

    Returns ``doc_id``, ``item_id``, the item's ``n_words``, ``edits``, and the match's zero-based ``first_word`` and
    ``last_word``. Ties go to the earliest match. If there is no full match, each matching prefix or suffix of the item
    produces a row with ``partial`` set and its own ``n_words``. Very short items can match by chance; use
    ``leak_frequencies`` to identify them. Words are runs of letters and digits, or single Chinese and Japanese
    characters, and are lowercased before comparison.

    Null and empty texts in either input never match, and long texts are not truncated. Duplicate rows in either input
    do not affect the result, and null ids are preserved. Other columns are not read. An empty input produces no rows.
    """
    return search_index(docs, index_benchmark(benchmark, config, block_words))


def search_index(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Like ``find_leaks``, but take a prebuilt index from ``index_benchmark`` that can be reused across corpora."""
    output_ddl = "doc_id long, item_id long, n_words long, edits long, first_word long, last_word long, partial boolean"
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    # A single-block index stays cached, so buffering has no benefit.
    buffer_limit = HELD_WORDS if len(index.blocks) > 1 else 0

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_block = lru_cache(maxsize=1)(read_block)
        for buffer in _iter_hashed_batches(batches, buffer_limit):
            for block in map(load_block, index.blocks):
                for doc_ids, words in buffer:
                    leaks = [
                        dict(
                            zip(
                                arrow_schema.names,
                                (doc_ids[doc_idx], *leak),
                                strict=True,
                            )
                        )
                        for doc_idx, start_ranges in _candidates(
                            words, block, index
                        ).items()
                        for leak in _verify_candidates(
                            words.row(doc_idx),
                            start_ranges,
                            block.targets,
                            index.matching,
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    corpus_df = project(docs, doc_id=F.col("doc_id").cast("long"), text=sanitize_text())
    return materialize(
        map_batches(corpus_df, search_partition, schema), "leaks"
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, fully matched item count (``n_items``) and largest leak.

    ``n_partial_items`` counts partially matched items, which do not mark a document as contaminated. Rows with the same
    id get the same result, and rows with a null id are never flagged. See ``find_leaks`` for the matching rules.
    """
    leak_columns = ["item_id", "n_words", "edits", "first_word", "last_word"]
    is_partial = F.col("partial")
    summary_df = summarize(
        find_leaks(docs, benchmark, config),
        ["doc_id"],
        n_items=F.count_distinct(F.when(~is_partial, F.col("item_id"))),
        n_partial_items=F.count_distinct(F.when(is_partial, F.col("item_id"))),
        leak=F.min(
            F.when(
                ~is_partial, F.struct(F.expr("edits - n_words AS order"), *leak_columns)
            )
        ),
    )
    return project(
        docs.select("doc_id").join(summary_df, "doc_id", "left"),
        "doc_id",
        contaminated=F.col("leak").isNotNull(),
        **{name: F.coalesce(name, F.lit(0)) for name in ("n_items", "n_partial_items")},
        **{name: F.col("leak")[name] for name in leak_columns},
    )


def leak_frequencies(leaks: DataFrame) -> DataFrame:
    """Count the documents with a full match (``n_docs``) per ``item_id`` and ``n_words``.

    A short item that matches many documents indicates a common phrase rather than contamination.
    """
    return summarize(
        leaks.where("NOT partial"), ["item_id", "n_words"], n_docs=F.count("*")
    )


def _iter_hashed_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[list[tuple[list, RaggedArray]]]:
    """Buffer each chunk's document ids and word hashes, flushing when their combined count reaches ``limit``."""
    buffer, size = [], 0
    for chunk in chunks(batches, "text"):
        words = normal_words(chunk["text"])
        buffer.append((chunk["doc_id"].to_pylist(), words))
        size += len(words.values) + len(chunk)
        if size >= limit:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _find_candidate_starts(
    bigram_positions: np.ndarray, size: int, max_edits: int
) -> np.ndarray:
    """Return the starts of windows with enough indexed bigrams to match. Each edit breaks at most two bigrams."""
    min_bigrams = size - 1 - 2 * max_edits
    min_starts = np.maximum(bigram_positions[min_bigrams - 1 :] - (size - 2), 0)
    max_starts = bigram_positions[: len(min_starts)]
    is_valid = min_starts <= max_starts
    min_starts = min_starts[is_valid]
    max_starts = max_starts[is_valid]
    min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
    return concat_ranges(min_starts, max_starts + 1 - min_starts)


def _find_collisions(
    words: np.ndarray, starts: np.ndarray, passages: Passages, index: BenchmarkIndex
) -> Iterator[tuple[int, int]]:
    """Yield (window start, passage index) pairs that collide in at least one LSH table."""
    hashes = index.hashes[passages.size]
    # Each edit reduces a passage's distinct word count by at most one.
    min_distinct_words = passages.least_variety - index.matching.edits(passages.size)
    for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
        batch_starts = starts[offset : offset + WINDOW_BATCH_SIZE]
        windows = words.take(
            batch_starts[:, None] + np.arange(passages.size), mode="clip"
        )
        if not (
            is_candidate := count_distinct_words(windows) >= min_distinct_words
        ).any():
            continue
        keys = hashes.keys(windows[is_candidate]).ravel()
        bucket_starts = passages.keys.searchsorted(keys)
        hits = np.flatnonzero(passages.keys.take(bucket_starts, mode="clip") == keys)
        counts = passages.keys.searchsorted(keys[hits], "right") - bucket_starts[hits]
        hit_starts = np.repeat(
            batch_starts[is_candidate][hits // hashes.tables], counts
        )
        yield from set(
            zip(
                hit_starts.tolist(),
                passages.passage_of_key[
                    concat_ranges(bucket_starts[hits], counts)
                ].tolist(),
                strict=True,
            )
        )


def _candidates(
    words: RaggedArray, block: IndexBlock, index: BenchmarkIndex
) -> dict[int, dict[int, tuple]]:
    """Return the minimum and maximum start position implied by LSH collisions for each document and target."""
    sizes_with_pair = block.targets.sizes_with_pair
    size_masks = sizes_with_pair[pair_slots(words.values, len(sizes_with_pair))]
    bigram_positions = np.flatnonzero(size_masks)
    candidates = {}
    size_masks = size_masks[bigram_positions]
    for passages in block.passages:
        if passages.size == 1:
            starts = np.flatnonzero(np.isin(words.values, passages.words))
        else:
            positions_for_size = bigram_positions[
                size_masks & 1 << passages.size - 1 != 0
            ]
            starts = _find_candidate_starts(
                positions_for_size, passages.size, index.matching.edits(passages.size)
            )
        for start, passage_idx in _find_collisions(
            words.values, starts, passages, index
        ):
            doc_idx = int(words.bounds.searchsorted(start, "right")) - 1
            for target_idx, offset in passages.places_of(passage_idx):
                target_start = start - int(words.bounds[doc_idx]) - offset
                min_start, max_start = candidates.setdefault(doc_idx, {}).get(
                    target_idx, (target_start, target_start)
                )
                candidates[doc_idx][target_idx] = min(min_start, target_start), max(
                    max_start, target_start
                )
    return candidates


def _verify_candidates(
    words: np.ndarray,
    start_ranges: dict[int, tuple],
    targets: Targets,
    config: MatchConfig,
) -> list[tuple]:
    """Align one document's candidate targets, longest first, and return the matches within the edit distance limit."""
    leaks, fully_matched = [], set()
    for target_idx in sorted(start_ranges, key=lambda idx: -len(targets.words_of(idx))):
        target_words, items, (min_start, max_start) = (
            targets.words_of(target_idx),
            targets.items_of(target_idx),
            start_ranges[target_idx],
        )
        pending_items = [
            (item_id, partial)
            for item_id, partial in items
            if not (partial and item_id in fully_matched)
        ]
        # Widen the search region: a colliding window may be offset from its passage, and edits may shift the passage.
        max_edits = config.edits(len(target_words))
        margin = min(len(target_words), PASSAGE_WORDS) + max_edits
        offset = max(min_start - margin, 0)
        region = words[offset : max_start + len(target_words) + margin]
        if (
            pending_items
            and np.isin(target_words, region, invert=True).sum() <= max_edits
        ):
            edits, first, last = find_best_alignment(target_words, region)
            if edits <= max_edits:
                leaks += [
                    (
                        item_id,
                        len(target_words),
                        edits,
                        offset + first,
                        offset + last,
                        partial,
                    )
                    for item_id, partial in pending_items
                ]
                fully_matched.update(
                    item_id for item_id, partial in pending_items if not partial
                )
    return leaks
