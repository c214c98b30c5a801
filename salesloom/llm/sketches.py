"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    classify_bytes,
    from_binary,
    combine_hashes,
    hash_words,
    mix64,
    concat_ranges,
)

WORD_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
NUM_MINHASHES = 256
# A document's bands must fit in one signed 64-bit mask, one bit per band.
MAX_BANDS = 63
UNSET_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for near-duplicate detection.

    The band filter and the signature filter each have a false negative rate of at most ``miss_rate`` for pairs at the
    ``threshold``, and a much lower one for more similar pairs. A signature keeps the low ``bits`` of each MinHash.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 1 <= self.bits <= 16
            or not self.banding
        ):
            raise ValueError(f"no sketch meets {self}")

    @cached_property
    def banding(self) -> tuple[int, int] | None:
        """The number of LSH bands and of MinHash values per band. Larger bands give fewer false positives."""
        for band_size in range(16, 0, -1):
            num_bands = math.ceil(
                math.log(self.miss_rate) / math.log1p(-(self.threshold**band_size))
            )
            if num_bands <= MAX_BANDS and num_bands * band_size <= NUM_MINHASHES:
                return num_bands, band_size
        return None

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff: a pair at the threshold falls below it with probability at most ``miss_rate``."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        cdf = accumulate(
            math.comb(NUM_MINHASHES, n)
            * p_match**n
            * (1 - p_match) ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES + 1)
        )
        return self._corrected(
            next(n for n, tail_prob in enumerate(cdf) if tail_prob > self.miss_rate)
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle forms a single shingle."""
        data = from_binary(pc.ascii_lower(texts))
        words = hash_words(data, classify_bytes(data.values, WORD_BYTE_CLASSES))
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short one still fills a complete shingle.
        padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
        window_hashes = combine_hashes(
            padded[n : len(padded) - padding + n] for n in range(self.shingle_words)
        )
        counts = np.maximum(words.sizes - padding, words.sizes > 0)
        starts = words.bounds[:-1] + padding * np.arange(len(counts))
        shingles = RaggedArray(
            window_hashes[concat_ranges(starts, counts)], sizes_to_bounds(counts)
        )
        for i in range(len(counts)):
            shingles.row(i).sort()
        is_first = shingles.values != np.roll(shingles.values, 1)
        is_first[shingles.bounds[:-1][counts > 0]] = True
        return RaggedArray(
            shingles.values[is_first], sizes_to_bounds(shingles.sums(is_first))
        )

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        num_bands, band_size = self.banding
        return combine_hashes(
            [
                np.arange(num_bands, dtype=np.uint64),
                *np.split(minhashes[:, : num_bands * band_size], band_size, 1),
            ]
        )

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes, least significant plane first."""
        return np.hstack(
            [np.packbits(minhashes >> bit & 1 == 1, axis=1) for bit in range(self.bits)]
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between a packed signature and each candidate signature."""
        diff_bits = (
            (candidates ^ signature)
            .view(np.uint64)
            .reshape(len(candidates), self.bits, NUM_MINHASHES // 64)
        )
        return self._corrected(
            NUM_MINHASHES
            - np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(axis=1)
        )

    def _corrected(self, num_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        p_collision = 2.0**-self.bits
        return (num_matches / NUM_MINHASHES - p_collision) / (1 - p_collision)


def compute_fingerprints(sets: RaggedArray) -> np.ndarray:
    """Return a 128-bit fingerprint of each set, used to identify identical sets."""
    return np.column_stack([sets.sums(sets.values), sets.sums(mix64(sets.values))])


def compute_minhashes(sets: RaggedArray) -> np.ndarray:
    """Compute ``NUM_MINHASHES`` values per set, using about 2,000 hashes per set, not ``NUM_MINHASHES`` per element.

    In each round, every element hashes to one position and to a value greater than any from earlier rounds. A set is
    complete once every position has a value (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    """
    minhashes = np.full((len(sets.sizes), NUM_MINHASHES), UNSET_HASH)
    elements = sets.values
    set_ids = sets.owners
    rounds_done = 0
    while len(elements):
        rounds = np.arange(rounds_done, rounds_done * 3 // 2 + 1, dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        positions = set_ids * NUM_MINHASHES + (hashes & NUM_MINHASHES - 1).view(
            np.int64
        )
        np.minimum.at(
            minhashes.reshape(-1),
            positions.ravel(),
            (rounds << 48 | hashes >> 16).ravel(),
        )
        is_pending = (minhashes == UNSET_HASH).any(axis=1)[set_ids]
        elements = elements[is_pending]
        set_ids = set_ids[is_pending]
        rounds_done = rounds_done + len(rounds)
    return minhashes
