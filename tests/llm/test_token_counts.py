from collections import Counter

from salesloom.llm import queries
from salesloom.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import collect_multiset, collect_by_key


def test_suffix_sums_match_hand_computed_values(tokenizer):
    texts = [None, "", " a a", " a a", " a" * 5, " a" * 100_000]
    histogram_df = build_length_histogram(
        with_conflicting_columns(make_documents(texts, [0, None, 2, 2, 3, 4])),
        tokenizer,
    )
    columns = (
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "truncated_tokens",
        "share_at_most",
    )
    assert collect_by_key(histogram_df, "n_tokens", *columns) == {
        0: (2, 6, 100_009, 0, 2 / 6),
        2: (2, 4, 100_009, 8, 4 / 6),
        5: (1, 2, 100_005, 14, 5 / 6),
        100_000: (1, 1, 100_000, 100_009, 1.0),
    }
    assert collect_multiset(
        compute_truncation_totals(histogram_df, [0, 3, 5, 10**6])
    ) == Counter(
        [
            (0, 4, 0, 100_009),
            (3, 2, 10, 99_999),
            (5, 1, 14, 99_995),
            (10**6, 0, 100_009, 0),
        ]
    )
    quantiles_df = compute_length_quantiles(histogram_df, [0, 0.5, 0.67, 1])
    assert collect_by_key(quantiles_df, "share", "n_tokens") == {
        0: 0,
        0.5: 2,
        0.67: 5,
        1: 100_000,
    }


def test_empty_corpus_produces_empty_histogram(tokenizer):
    histogram_df = build_length_histogram(make_documents([]), tokenizer)
    assert (
        histogram_df.isEmpty()
        and compute_truncation_totals(histogram_df, [8]).isEmpty()
    )


def test_sample_corpus_truncation_matches_brute_force_at_every_limit(
    spark, data_root, library_tokenizer
):
    data_dir = str(data_root / "sf0.01")
    texts = [
        text
        for (text,) in queries.read_table(spark, data_dir, "documents")
        .select("text")
        .collect()
    ]
    lengths = [
        len(encoding)
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = {
        limit: (count, sum(min(n, limit) for n in lengths))
        for limit, count in Counter(lengths).items()
    }
    assert (
        collect_by_key(
            queries.token_length_histogram(spark, data_dir),
            "n_tokens",
            "n_docs",
            "truncated_tokens",
        )
        == expected
    )


def test_handles_edge_case_limits_and_quantiles(tokenizer):
    histogram_df, empty_df = (
        build_length_histogram(make_documents(texts), tokenizer)
        for texts in (["a", "a b"], [])
    )
    assert compute_truncation_totals(histogram_df, [2, 2]).collect() == [(2, 0, 3, 0)]
    assert sorted(compute_length_quantiles(histogram_df, [0, 1, 1.5]).collect()) == [
        (0, 1),
        (1, 2),
    ]
    assert (
        compute_truncation_totals(empty_df, [2]).isEmpty()
        and compute_length_quantiles(empty_df, [0.5]).isEmpty()
    )
