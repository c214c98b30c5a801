import math
from collections import Counter

import numpy as np
import pytest

from salesloom.llm.anchor_trees import (
    Anchor,
    Candidates,
    search_windows,
    build_spanning_tree,
)
from salesloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import collect_multiset


def make_embeddings(rows):
    return make_df(rows, "vec_id long, embedding array<double>, label int").repartition(
        3
    )


def brute_force_triplets(anchors, rows):
    triplets = Counter()
    for anchor_id, anchor_vector, anchor_label in anchors:
        scores = [
            sum(
                math.floor(256 * a) * math.floor(256 * b)
                for a, b in zip(anchor_vector, row[1])
            )
            for row in rows
        ]
        ranked = sorted(
            (-score, row[0], row[2]) for score, row in zip(scores, rows, strict=True)
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ][:10]
            triplets.update(
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(hard_negatives, 1)
            )
    return triplets


def make_clustered_vectors(rng, count, spread):
    centroids = rng.normal(size=(6, 16)) / 4
    return (
        centroids[rng.integers(6, size=count)] + rng.normal(size=(count, 16)) * spread
    )


@pytest.mark.parametrize(
    ("spread", "size"), [(0.002, 1), (0.3, 1), (0.3, 3000), (0.05, 900_000)]
)
def test_mining_matches_brute_force_across_multiple_tiles(spread, size):
    rng = np.random.default_rng(0)
    vectors = (
        make_clustered_vectors(rng, 600, spread)
        * rng.choice([0.5, 1], size=(600, 1))
        * size
    )
    vectors[::3] = vectors[0]
    rows = list(
        zip(
            range(600),
            vectors.tolist(),
            rng.choice([0, 0, 1, 2], size=600).tolist(),
            strict=True,
        )
    )
    expected = brute_force_triplets(rows[::10], rows)
    assert (
        collect_multiset(
            mine_hard_negatives(
                make_embeddings(rows[::10]),
                make_embeddings(rows),
                block_values=16 * 160,
            )
        )
        == expected
    )
    assert len(expected) > 2000


def test_builds_minimum_spanning_tree_in_topological_order():
    points = np.random.default_rng(1).integers(-50, 50, size=(40, 3))
    visit_positions, parents = build_spanning_tree(points)
    assert (
        sorted(visit_positions) == list(range(40))
        and (parents < visit_positions).all()
        and (parents < 0).sum() == 1
    )
    components, mst_weight = list(range(40)), 0
    for distance, a, b in sorted(
        (math.dist(points[a], points[b]), a, b) for a in range(40) for b in range(a)
    ):
        if components[a] != components[b]:
            components, mst_weight = [
                components[a] if component == components[b] else component
                for component in components
            ], mst_weight + distance
    edges = (points - points[np.argsort(visit_positions)][parents])[parents >= 0]
    assert np.linalg.norm(edges, axis=1).sum() == pytest.approx(mst_weight)


def test_nearby_anchors_rescore_few_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    rescored_counts = []
    original_score = Candidates.score
    monkeypatch.setattr(
        Candidates,
        "score",
        lambda self, rows, query: rescored_counts.append(len(rows))
        or original_score(self, rows, query),
    )
    anchor_vectors, candidate_vectors = (
        (make_clustered_vectors(rng, *params) * 256).astype(int)
        for params in ((300, 0.005), (5000, 0.3))
    )
    visit_positions, parents = build_spanning_tree(anchor_vectors)
    anchors = [
        Anchor(-1 - i, 0, anchor_vectors[i], parents[i], [(20_000, 90_000)])
        for i in np.argsort(visit_positions)
    ]
    candidates = Candidates(
        np.arange(5000),
        np.ones(5000),
        candidate_vectors,
        np.linalg.norm(anchor_vectors, axis=1).max(),
    )
    for anchor_id, _, _, scores in search_windows(
        anchors, candidates, 10, same_label=False
    ):
        exact_scores = candidate_vectors @ anchor_vectors[-1 - anchor_id]
        assert sorted(scores) == sorted(exact_scores[exact_scores <= 90_000])[-10:]
    assert sum(rescored_counts) < 0.1 * 300 * 5000


def test_score_window_is_inclusive_and_ties_break_by_smallest_id():
    scores = {1: 29, 2: 30, 3: 90, 4: 91, 6: 30, 7: 30}
    rows = [
        (0, [1.0], 0),
        (8, [100.0], 0),
        (9, [100.0], 0),
        *((vec_id, [float(score)], 1) for vec_id, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings(rows[:1]),
        make_embeddings(rows),
        MiningConfig(positives=1, negatives=3, scale=1),
    )
    assert collect_multiset(triplets_df) == Counter(
        [(0, 8, 1, 3, 100, 90), (0, 8, 2, 2, 100, 30), (0, 8, 3, 6, 100, 30)]
    )


def test_handles_edge_case_rows():
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [], 0),
        (3, [-1.0, 0.0], 0),
        (4, [0.5, 0.0, 9.0], 1),
    ]
    valid_rows += [(5, [0.0, 0.0], 1), (6, [-0.5, 0.0], 1), (-7, [0.25, 0.25], 2)]
    invalid_rows = [
        (None, [0.5], 1),
        (10, None, 1),
        (11, [0.5], None),
        (12, [0.5, None], 1),
    ]
    invalid_rows += [
        (13, [0.5, math.nan], 1),
        (14, [math.inf], 0),
        (15, [0.5, -math.inf], 1),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings([*valid_rows, *valid_rows, (4, [0.6], 2), *invalid_rows])
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'theirs' AS vector", "'theirs' AS tree", "'theirs' AS position"
    )
    assert (
        collect_multiset(mine_hard_negatives(embeddings_df, embeddings_df))
        == brute_force_triplets(valid_rows, valid_rows)
        != Counter()
    )
    assert mine_hard_negatives(embeddings_df, make_embeddings([])).isEmpty()
    assert mine_hard_negatives(make_embeddings([]), make_embeddings([])).isEmpty()
    with pytest.raises(ValueError, match="lower the scale"):
        mine_hard_negatives(embeddings_df, make_embeddings([(1, [1e30], 0)]))
