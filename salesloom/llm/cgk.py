"""Locality-sensitive hashing (LSH) for word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit distance
in the low distance regime", 2016) is a random walk over a sequence. Each step emits the current word, and a random bit
derived from the step and that word decides whether to advance. After an edit, the walks over two sequences diverge
until they reach the same word again, then stay synchronized. A small edit distance therefore maps to a small Hamming
distance, and sampling a few coordinates gives a hash key on which similar sequences often collide.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

SAMPLED_COORDINATES = 3
# A walk averages two steps per word. Stop earlier because later coordinates would often be padding.
STEPS_PER_WORD = 1.75
TRIALS = 1000
TABLE_BATCH_SIZE = 32
WALK_BATCH_SIZE = 1 << 13


class WalkHashes(NamedTuple):
    """Parameters of independent LSH tables for a fixed window size, with one column per table.

    At each step, 16 bits of the current word are multiplied by that step's row of ``coins``, and the sign determines
    whether the walk advances. A key is the sum of the words at the ``sampled`` steps, weighted by ``weights``.
    """

    coins: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray

    @property
    def tables(self) -> int:
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute each window's hash key for every table."""
        n_batches = math.ceil(len(windows) * self.tables / WALK_BATCH_SIZE)
        return np.vstack(
            [self._walk(batch) for batch in np.array_split(windows, n_batches)]
        )

    def _walk(self, windows: np.ndarray) -> np.ndarray:
        # Pad each window with a 0 sentinel, which the walk never advances past.
        padded = np.hstack([windows, np.zeros((len(windows), 1), np.uint64)])
        low_bits = padded.astype(np.int16)
        low_bits[:, :-1] |= 1
        walks = np.empty((len(self.coins), len(windows), self.tables), np.intp)
        walks[0] = np.arange(0, padded.size, padded.shape[1])[:, None]
        for pos, next_pos, multipliers in zip(
            walks, walks[1:], self.coins, strict=False
        ):
            np.subtract(pos, low_bits.take(pos) * multipliers >> 15, out=next_pos)
        sampled_pos = walks[self.sampled, :, np.arange(self.tables)]
        return (padded.take(sampled_pos) * self.weights[..., None]).sum(axis=0).T


def hashes_for_recall(
    size: int, edits: int, recall: float, seed: int = 0
) -> WalkHashes:
    """Add LSH tables until the target ``recall`` is reached on simulated copies with ``edits`` random edits.

    Recall is measured empirically because the known distortion bounds are too loose for sizing an index.
    """
    rng = np.random.default_rng([seed, size])
    originals = _random_words(rng, (TRIALS, size))
    copies = _apply_random_edits(rng, originals, edits)
    batches = []
    while not batches or len(originals) > (1 - recall) * TRIALS:
        batches.append(_random_hashes(rng, size))
        missed = (batches[-1].keys(originals) != batches[-1].keys(copies)).all(axis=1)
        originals = originals[missed]
        copies = copies[missed]
    return WalkHashes(*map(np.hstack, zip(*batches, strict=True)))


def _random_words(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | 1


def _random_hashes(rng: np.random.Generator, size: int) -> WalkHashes:
    """Generate a batch of LSH tables. Each samples one coordinate per walk segment so its key spans the window."""
    steps = np.arange(max(int(size * STEPS_PER_WORD), SAMPLED_COORDINATES))
    sampled = np.array(
        [
            rng.choice(segment, TABLE_BATCH_SIZE)
            for segment in np.array_split(steps, SAMPLED_COORDINATES)
        ]
    )
    multipliers = _random_words(rng, (len(steps), TABLE_BATCH_SIZE)).astype(np.int16)
    return WalkHashes(multipliers, sampled, _random_words(rng, sampled.shape))


def _apply_random_edits(
    rng: np.random.Generator, windows: np.ndarray, edits: int
) -> np.ndarray:
    """Return copies of ``windows`` with random substitutions, insertions and deletions, keeping the window size."""
    n_windows, size = windows.shape
    copies = np.hstack([windows, _random_words(rng, (n_windows, edits))])
    positions = np.arange(size + edits)
    for _ in range(edits):
        edit_pos = rng.integers(size, size=(n_windows, 1))
        shift = rng.integers(-1, 2, (n_windows, 1))
        copies = np.take_along_axis(
            copies,
            (positions + shift * (positions >= edit_pos)).clip(0, positions[-1]),
            axis=1,
        )
        copies = np.where(
            (positions == edit_pos) & (shift <= 0),
            _random_words(rng, (n_windows, 1)),
            copies,
        )
    return copies[:, :size]


def find_best_alignment(passage: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, first index and last index of the span of ``words`` closest to ``passage``."""
    # Each dynamic programming cell packs two values: distance * base + span start.
    base = len(words) + 1
    row = np.arange(base)
    insertion_costs = row * base
    for word in passage:
        diagonal = row[:-1] + (words != word) * base
        row = row + base
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    edits, start = divmod(int(row[end]), base)
    return edits, start, end - 1
