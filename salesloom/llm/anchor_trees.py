"""Exact inner-product search for many anchors, reusing score bounds between nearby anchors.

By the Cauchy-Schwarz inequality, a candidate's scores against two anchors differ by at most its norm times their
distance. Anchors are traversed along a minimum spanning tree. Each inherits its parent's score bounds, widened by that
amount, and scores only the candidates whose bounds overlap one of its query windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# With larger norms, widened score bounds could overflow int64.
MAX_NORM = 2**30
# Upper bound on the relative floating-point error of a product of two norms.
ROUNDING_TOLERANCE = 1e-9


class Anchor(NamedTuple):
    """A query vector. ``parent`` is the index of an earlier anchor, or -1. Windows are inclusive (min, max) score ranges."""

    vec_id: int
    label: int
    vector: np.ndarray
    parent: int
    windows: Sequence[tuple[int, int]]


class Candidates:
    """Integer candidate vectors, sorted by id."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        max_anchor_norm: float,
    ):
        self.ids, self.labels = ids, labels
        self._norms = np.linalg.norm(vectors, axis=1) * (1 + ROUNDING_TOLERANCE)
        # Floating point is much faster, and is exact as long as every partial sum fits in the mantissa.
        score_bound = max(self._norms.max(), 1) * max(max_anchor_norm, 1)
        exact_dtype = (
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**53 else np.int64
        )
        self._vectors = vectors.astype(exact_dtype)

    def reach(self, vector: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's absolute score against ``vector``."""
        return (self._norms * np.linalg.norm(vector)).astype(np.int64)

    def score(self, indices: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return (
            self._vectors.take(indices, axis=0) @ vector.astype(self._vectors.dtype)
        ).astype(np.int64)


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a minimum spanning tree and return the preorder index of each vector and of its parent (-1 for the root).

    The traversal visits the largest subtree last, so only O(log n) ancestors have unvisited children at any time.
    """
    points = vectors.astype(np.float64)
    squared_norms = np.einsum("ij,ij->i", points, points)
    parents = np.full(len(points), -1)
    distances = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    tree_nodes = []
    for _ in points:
        tree_nodes.append(nearest := int(distances.argmin()))
        is_unvisited[nearest], distances[nearest] = False, np.inf
        new_distances = (
            squared_norms + squared_norms[nearest] - 2 * (points @ points[nearest])
        )
        is_closer = is_unvisited & (new_distances < distances)
        parents[is_closer], distances[is_closer] = nearest, new_distances[is_closer]

    subtree_sizes = np.ones(len(points), int)
    children = [[] for _ in points]
    for node in reversed(tree_nodes[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    preorder_indices = np.empty(len(points), int)
    stack = tree_nodes[:1]
    for index in range(len(points)):
        preorder_indices[node := stack.pop()] = index
        stack += sorted(children[node], key=lambda child: -subtree_sizes[child])
    return preorder_indices, np.where(parents < 0, -1, preorder_indices[parents])


def search_windows(
    anchors: Sequence[Anchor], candidates: Candidates, k: int, same_label: bool
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the anchor id, window index, and the ids and scores of the top ``k`` candidates for each anchor window.

    Candidates are ranked by descending score, with ties broken by smaller id. An anchor never matches itself.
    """
    last_child = {
        anchor.parent: anchor_index for anchor_index, anchor in enumerate(anchors)
    }
    bounds_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor_index, anchor in enumerate(anchors):
        upper = candidates.reach(anchor.vector)
        lower = -upper
        if anchor.parent >= 0:
            slack = candidates.reach(anchor.vector - anchors[anchor.parent].vector)
            parent_lower, parent_upper = bounds_cache[anchor.parent]
            lower = np.maximum(lower, parent_lower - slack)
            upper = np.minimum(upper, parent_upper + slack)
            if last_child[anchor.parent] == anchor_index:
                del bounds_cache[anchor.parent]

        eligible = ((candidates.labels == anchor.label) == same_label) & (
            candidates.ids != anchor.vec_id
        )
        indices = _prune_candidates(lower, upper, eligible, anchor.windows, k)
        lower[indices] = upper[indices] = scores = candidates.score(
            indices, anchor.vector
        )
        if anchor_index in last_child:
            bounds_cache[anchor_index] = lower, upper
        for window_index, (min_score, max_score) in enumerate(anchor.windows):
            in_window = np.flatnonzero((min_score <= scores) & (scores <= max_score))
            top_k = in_window[_top_k_indices(scores[in_window], k)]
            yield anchor.vec_id, window_index, candidates.ids[indices[top_k]], scores[
                top_k
            ]


def _prune_candidates(
    lower: np.ndarray,
    upper: np.ndarray,
    eligible: np.ndarray,
    windows: Sequence[tuple[int, int]],
    k: int,
) -> np.ndarray:
    """Return the indices of eligible candidates that could rank in the top ``k`` of any window.

    If at least ``k`` candidates are guaranteed to lie in a window, their k-th largest lower bound becomes its minimum.
    """
    overlaps = np.zeros(len(lower), bool)
    for min_score, max_score in windows:
        guaranteed_lower = lower[eligible & (min_score <= lower) & (upper <= max_score)]
        threshold = (
            np.partition(guaranteed_lower, -k)[-k]
            if len(guaranteed_lower) >= k
            else min_score
        )
        overlaps |= (threshold <= upper) & (lower <= max_score)
    return np.flatnonzero(overlaps & eligible)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties are broken by lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
