"""Internal pattern matching: find other occurrences of a substring within the same sequence.

The suffixes that start with a given block of ``2 ** level`` symbols form a range of the suffix array. Finding the
block's next occurrence from a position is therefore a *range successor* query: the smallest entry in that range that is
at or after the position (Keller, Kopelowitz, Landau Feibish and Lewenstein, "Generalized substring compression", 2014).
All methods are vectorized over arrays of queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from salesloom.llm.arrays import sizes_to_bounds

LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class _WaveletLevel(NamedTuple):
    """One bit plane of the values, packed into ``words``. Values with a 0 bit come first on the next level."""

    shift: int
    words: np.ndarray
    ones_before_word: np.ndarray
    zeros: int

    def children(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map range bounds to the 0-bit and 1-bit partitions of the next level."""
        word_idx = bounds >> 6
        ones = self.ones_before_word[word_idx] + np.bitwise_count(
            self.words[word_idx] & LOW_BIT_MASKS[bounds & 63]
        )
        return bounds - ones, self.zeros + ones


class WaveletTree:
    """A wavelet tree over a permutation, stored level by level (Claude and Navarro, "The Wavelet Matrix", 2012)."""

    def __init__(self, values: np.ndarray):
        self.size, self._levels = len(values), []
        for shift in reversed(range(self.size.bit_length())):
            bits = values & (1 << shift) != 0
            words = np.packbits(
                np.pad(bits, (0, 64 - self.size % 64)), bitorder="little"
            ).view("<u8")
            ones = sizes_to_bounds(np.bitwise_count(words))
            self._levels.append(_WaveletLevel(shift, words, ones, self.size - ones[-1]))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def successor(self, bounds: np.ndarray, min_value: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``min_value`` in each range ``bounds[0]:bounds[1]``, or ``size`` if none."""
        rank = self._count_below(bounds, np.minimum(min_value, self.size))
        return np.where(
            rank < bounds[1] - bounds[0], self._nth_smallest(bounds, rank), self.size
        )

    def _count_below(self, bounds: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        count = np.zeros_like(threshold)
        for level in self._levels:
            left, right = level.children(bounds)
            bit = threshold >> level.shift & 1
            count += bit * (left[1] - left[0])
            bounds = np.where(bit, right, left)
        return count

    def _nth_smallest(self, bounds: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros_like(rank)
        for level in self._levels:
            left, right = level.children(bounds)
            bit = rank >= left[1] - left[0]
            rank = rank - bit * (left[1] - left[0])
            value = value * 2 + bit
            bounds = np.where(bit, right, left)
        return value


class SuffixIndex:
    """A suffix array over a sequence of non-negative integers, with block ranks for every level.

    A block's rank is the index of the first suffix that starts with it. All blocks of size ``2 ** levels`` are unique.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._suffixes, self._ranks = _sort_by_prefix_doubling(
            np.append(symbols + 1, 0)
        )
        self._tree = WaveletTree(self._suffixes.astype(np.int32))

    @property
    def levels(self) -> int:
        return len(self._ranks)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and suffix array ranges of aligned blocks of ``2 ** level`` symbols that repeat."""
        starts = np.arange(0, self.size, 1 << level)
        ranks = self._ranks[level]
        bounds = np.stack(
            [ranks[starts], ranks.searchsorted(ranks[starts], "right", self._suffixes)]
        )
        is_repeated = bounds[1] - bounds[0] > 1
        return starts[is_repeated], bounds[:, is_repeated]

    def next_occurrence(
        self, suffix_ranges: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_position``, or a position past the end if none."""
        return self._tree.successor(suffix_ranges, min_position)

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes starting at two distinct positions."""
        length = np.zeros_like(left)
        for level in reversed(range(self.levels)):
            length += (
                self._ranks[level][left + length] == self._ranks[level][right + length]
            ) * (1 << level)
        return length

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes before two positions, where ``left < right``."""
        length = np.zeros_like(left)
        for level in reversed(range(self.levels)):
            ranks = self._ranks[level]
            next_length = length + (1 << level)
            is_equal = ranks.take(left - next_length, mode="clip") == ranks.take(
                right - next_length, mode="clip"
            )
            length = np.where(is_equal & (next_length <= left), next_length, length)
        return length


def _sort_by_prefix_doubling(
    symbols: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied after each pass.

    The last symbol must be unique. Returns the suffix array and the ranks after each pass that left a tie.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = np.zeros(size, np.int32)
    ranks_by_level = []
    while True:
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        is_first = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied * is_first[:-1])
        tied = tied.compress(~(is_first[:-1] & is_first[1:]))
        if not len(tied):
            return suffixes, ranks_by_level
        starts = suffixes[tied]
        keys = (
            ranks[starts].astype(np.int64) * size
            + ranks[starts + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(ranks.copy())
