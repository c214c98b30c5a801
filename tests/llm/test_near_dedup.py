from collections import Counter
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from salesloom.llm import near_dedup, queries
from salesloom.llm.definitions import NEAR_DUPLICATES_SQL
from salesloom.llm.near_dedup import near_duplicate_groups
from salesloom.llm.sketches import MinHashConfig, compute_minhashes
from tests.llm.corpus import (
    ASCII_LOWER,
    make_documents,
    apply_random_edits,
    random_text,
    random_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_multiset, collect_by_key


def brute_force_near_dedup(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = split_words(text.translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingle_sets[a]
            and 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    }


@pytest.mark.parametrize("block_docs", [256, 7])
def test_loose_clusters_and_transitive_chains_match_brute_force(block_docs):
    rng = Random(block_docs)
    original = random_words(rng, 150)
    chain = [random_words(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        " ".join(words)
        for words in chain
        + [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)]
    ]
    texts += [random_text(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents(texts), block_docs=block_docs)
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 5)


def test_templated_page_groups_match_brute_force():
    rng = Random(2)
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, rng.randint(8, 30))}" for _ in range(250)]
    texts += [f"{text} more" for text in texts[:40]]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(texts), MinHashConfig(shingle_words=4), block_docs=16
    )
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 4)


def test_pages_sharing_only_a_template_are_replicated_to_few_tiles(monkeypatch):
    rng = Random(3)
    replica_counts = []
    original_link_tiles = near_dedup._link_tiles
    monkeypatch.setattr(
        near_dedup,
        "_link_tiles",
        lambda *args: replica_counts.append(args[0].count())
        or original_link_tiles(*args),
    )
    template = random_text(rng, 103)
    texts = [f"{template} {random_text(rng, 20)}" for _ in range(3000)]
    groups_df = near_duplicate_groups(
        make_documents(texts + [f"{text} more" for text in texts[:300]]),
        MinHashConfig(4),
    )
    assert collect_by_key(groups_df, "doc_id", "component_id") == {
        doc_id: doc_id % 3000 for doc_id in range(3300)
    }
    assert replica_counts[0] < 10 * 3300 and sum(replica_counts[1:]) <= 600


def test_similarity_threshold_is_inclusive():
    texts = ["a b c d", "a b c d e", "p q r", "p q r s"]
    groups_df = near_duplicate_groups(
        make_documents(texts), MinHashConfig(shingle_words=1)
    )
    assert collect_by_key(groups_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_handles_edge_case_rows():
    long_text = random_text(Random(0), 200_000)
    texts = [
        None,
        None,
        " \n",
        "One\ttwo",
        "one two",
        "one two",
        "one two",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    docs_df = with_conflicting_columns(
        make_documents(texts, [0, 1, 2, -3, 4, 4, None, 5, 6, 7, 8])
    )
    assert collect_multiset(near_duplicate_groups(docs_df)) == Counter(
        [
            (0, 0, 0, True),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (-3, 1, -3, True),
            *[(4, 1, -3, False)] * 2,
        ]
        + [
            (None, 1, None, True),
            (5, 1, 5, True),
            (6, 1, 6, True),
            (7, 199_996, 7, True),
            (8, 199_997, 7, False),
        ]
    )
    assert near_duplicate_groups(make_documents([])).isEmpty()


def test_handles_large_groups_of_exact_and_near_duplicates(as_if_large):
    rng = Random(1)
    duplicate_text = random_text(rng, 50)
    shared_prefix = random_text(rng, 200)
    texts = (
        [duplicate_text] * 1000
        + [f"{shared_prefix} {i}" for i in range(1000)]
        + [random_text(rng, 10) for _ in range(1000)]
    )
    component_sizes = collect_multiset(
        near_duplicate_groups(make_documents(texts)), "component_id"
    )
    assert (
        component_sizes[0,] == component_sizes[1000,] == 1000
        and len(component_sizes) == 1002
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "similarity"), [(0, 0.0), (60, 0.5), (80, 0.8)])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared, similarity):
    config = MinHashConfig(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(60):
        words = [f"{trial}-{i}" for i in range(180 - shared)]
        shingle_sets = config.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[-90:])])
        )
        signatures = config.signatures(compute_minhashes(shingle_sets))
        estimates += [*config.estimate(signatures[0], signatures[1:])]
    assert signatures.shape == (2, 32 * bits)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.025)


def test_sample_corpus_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, str(data_dir)).toArrow(), expected)
