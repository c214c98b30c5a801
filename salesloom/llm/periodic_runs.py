"""Detect periodic runs (tandem repeats) of words, which are typical of spam and degenerate model output.

A *run* is a maximal periodic span of words: extending it in either direction would break its smallest period. A run of
at least three periods contains a full aligned block about one period long, which recurs one period later. So for each
block of ``2 ** k`` words, a suffix index is queried for occurrences in the window that follows it. The occurrences form
an arithmetic progression, which leaves at most four candidate periods regardless of their number. Each candidate is
then extended in both directions. A text of ``n`` words needs fewer than ``n`` queries, whatever its periods.

Texts are indexed chunk by chunk in the task that reads them. There is no shuffle, and words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import RaggedArray, sizes_to_bounds, map_texts
from salesloom.llm.suffix_index import SuffixIndex

RUN_FIELDS = ("start", "length", "period")


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and at least ``min_periods`` full periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 3 or self.min_periods < 3:
            raise ValueError(
                f"a run needs at least three words and three periods, not {self}"
            )

    @property
    def first_level(self) -> int:
        """The highest level at which every run contains a full aligned block before its last period."""
        min_repeated_words = self.min_words - self.min_words // self.min_periods
        return ((min_repeated_words + 1) // 2).bit_length() - 1


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the ``collapsed`` text with repeats removed for each row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length`` and a ``period``.
    Runs may overlap or nest, and are sorted by start and then period. ``collapsed`` drops every word that falls after
    the first period of a run containing it, and joins the remaining words with single spaces.

    Null and empty texts have no words or runs and collapse to an empty string. Long texts are indexed in full, using
    about 200 bytes per word. Duplicate rows and rows with a null id each get a result. Other columns are not read, and
    empty input returns no rows.
    """

    def find_and_collapse_runs(texts: pa.Array) -> list:
        words, bounds = _split_words(texts)
        word_ids = RaggedArray(words.dictionary_encode().indices.to_numpy(), bounds)
        # Offset the word ids per text so that matches cannot cross text boundaries.
        start, length, period = find_sequence_runs(
            word_ids.owners * len(words) + word_ids.values, thresholds
        )
        starts_by_text = RaggedArray(start, np.searchsorted(start, bounds))
        runs = pa.StructArray.from_arrays(
            [start - bounds[starts_by_text.owners], length, period], RUN_FIELDS
        )
        start_counts, end_counts = (
            np.bincount(start + offset, minlength=len(words) + 1)
            for offset in (period, length)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        collapsed = pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_bounds(keep_mask)[bounds], words.filter(keep_mask)
            ),
            " ",
        )
        return [
            word_ids.sizes,
            pa.ListArray.from_arrays(starts_by_text.bounds, runs),
            collapsed,
        ]

    run_schema = ", ".join(f"{name}: long" for name in RUN_FIELDS)
    return map_texts(
        docs,
        find_and_collapse_runs,
        f"n_words long, runs array<struct<{run_schema}>>, collapsed string",
    )


def most_repetitive_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on a tie), or null if there are none."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repetitive)


def find_sequence_runs(
    symbols: np.ndarray, thresholds: RunThresholds = RunThresholds()
) -> np.ndarray:
    """Return starts, lengths and periods of all runs in a non-negative integer array, sorted by start and period."""
    index = SuffixIndex(symbols)
    block_starts, period = np.hstack(
        [np.empty((2, 0), int), *_candidates(index, thresholds.first_level)]
    )
    start = block_starts - index.common_before(block_starts, block_starts + period)
    length = (
        block_starts
        + period
        + index.common_after(block_starts, block_starts + period)
        - start
    )
    runs = np.stack([start, length, period])[
        :, length >= np.maximum(thresholds.min_words, thresholds.min_periods * period)
    ]
    # Deduplicate spans: the same run is also found from its other blocks and at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _candidates(index: SuffixIndex, first_level: int) -> Iterator[np.ndarray]:
    """Yield two-row arrays of block starts and candidate periods.

    The search window is one to two block lengths ahead. At the first level, shorter distances are searched as well.
    """
    for level in range(first_level, index.levels):
        block_starts, suffixes = index.repeated_blocks(level)
        if level == first_level:
            yield from _periods_in_window(index, block_starts, suffixes, 1, 1 << level)
        yield from _periods_in_window(
            index, block_starts, suffixes, 1 << level, 2 << level
        )


def _periods_in_window(
    index: SuffixIndex,
    block_starts: np.ndarray,
    suffixes: np.ndarray,
    window_start: int,
    window_end: int,
) -> Iterator[np.ndarray]:
    """Yield block starts with candidate periods in ``[window_start, window_end)``, a range at most one block wide.

    If a block occurs more than twice in the window, the block and its occurrences lie in two spans whose period is the
    step of the progression. A run with a longer period must break that step somewhere, so it aligns either the starts
    or the ends of the two spans.
    """

    def in_window(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (starts + window_start <= positions) & (
            positions < np.minimum(starts + window_end, index.size)
        )

    first = index.next_occurrence(suffixes, block_starts + window_start)
    has_match = in_window(block_starts, first)
    block_starts = block_starts[has_match]
    first = first[has_match]
    yield np.stack([block_starts, first - block_starts])

    second = index.next_occurrence(suffixes[:, has_match], first + 1)
    has_match = in_window(block_starts, second)
    block_starts = block_starts[has_match]
    first = first[has_match]
    second = second[has_match]
    shifted = block_starts + second - first
    starts_aligned = (
        first
        - index.common_before(first, second)
        + index.common_before(block_starts, shifted)
    )
    ends_aligned = (
        first
        + index.common_after(first, second)
        - index.common_after(block_starts, shifted)
    )
    for positions in (second, starts_aligned, ends_aligned):
        yield np.stack([block_starts, positions - block_starts])[
            :, in_window(block_starts, positions)
        ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets that delimit each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word),
        sizes_to_bounds(is_word)[sizes_to_bounds(parts.value_lengths().to_numpy())],
    )
