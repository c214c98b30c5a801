from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm.periodic_runs import (
    RunThresholds,
    find_runs,
    find_sequence_runs,
    most_repetitive_run,
)
from salesloom.llm.suffix_index import WaveletTree
from tests.llm.corpus import (
    make_documents,
    random_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def brute_force_runs(words, min_words=24, min_periods=3):
    """Find periodic runs by comparing the words with each shifted copy, keeping the smallest period per span."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], symbols[period:] != symbols[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_periods * period)):
            periods.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped_indices)


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in make_nested_repeats(rng, rng.randrange(depth))
    ]
    pattern += rng.choices("abc", k=rng.randint(0, 1))
    repeats = rng.choice([1, 2, 3, 3, 4, 14 if len(pattern) < 9 else 5])
    return (pattern * (repeats + 1))[rng.randrange(len(pattern)) :][
        : len(pattern) * repeats + rng.randint(0, 3)
    ]


@given(st.data())
def test_range_successor_matches_linear_scan(data):
    values = data.draw(st.permutations(range(data.draw(st.integers(1, 140)))))
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    bounds = np.arange(len(values) + 3)
    actual = WaveletTree(np.array(values)).successor(
        np.array([[low], [high]]).repeat(len(bounds), 1), bounds
    )
    assert actual.tolist() == [
        min((v for v in values[low:high] if v >= b), default=len(values))
        for b in bounds
    ]


@settings(max_examples=400, deadline=None)
@given(st.integers(), st.sampled_from([3, 4, 7, 11, 24, 50]), st.integers(3, 4))
def test_nested_repeats_match_brute_force(seed, min_words, min_periods):
    words = make_nested_repeats(Random(seed), 4)
    runs = find_sequence_runs(
        np.array([ord(word) for word in words]), RunThresholds(min_words, min_periods)
    )
    assert list(map(tuple, runs.T.tolist())) == brute_force_runs(
        words, min_words, min_periods
    )


def test_finds_overlapping_runs_in_fibonacci_word():
    previous, word = [1], [0]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert (
        list(map(tuple, find_sequence_runs(np.array(word)).T.tolist()))
        == brute_force_runs(word)
        != []
    )


def test_corpus_runs_match_brute_force():
    rng = Random(0)
    separators = [" ", " ", "\n", "\t \r", "\v", "\f"]
    texts = [
        "".join(word + rng.choice(separators) for word in make_nested_repeats(rng, 3))
        for _ in range(200)
    ]
    texts += ["x " * 23, " x" * 23, "x " * 24, "x X " * 12, "é\xa0y z " * 12]
    runs_df = find_runs(make_documents(texts))
    for doc_id, (runs, collapsed) in collect_by_key(
        runs_df, "doc_id", "runs", "collapsed"
    ).items():
        words = split_words(texts[doc_id])
        assert runs == brute_force_runs(words) and collapsed == collapse_runs(
            words, runs
        )


def test_most_repetitive_run_breaks_ties_by_earliest_start():
    texts = ["a b " * 30 + "c " * 30, "a b " * 30 + "c " * 31, "a"]
    runs_df = find_runs(make_documents(texts)).withColumn("best", most_repetitive_run())
    assert collect_by_key(runs_df, "doc_id", "best") == {
        0: (0, 60, 2),
        1: (60, 31, 1),
        2: None,
    }


def test_handles_edge_case_rows():
    pattern = random_words(Random(1), 70_000)
    texts = [
        None,
        "",
        " \n",
        "go " * 30,
        "go " * 30,
        "go " * 30,
        " ".join(pattern * 3),
        "on " * 300_000,
    ]
    runs_df = find_runs(
        with_conflicting_columns(make_documents(texts, [0, 1, 2, 3, 3, None, 4, 5]))
    )
    assert runs_df.orderBy("doc_id").collect() == [
        (None, 30, [(0, 30, 1)], "go"),
        *[(doc_id, 0, [], "") for doc_id in range(3)],
        *[(3, 30, [(0, 30, 1)], "go")] * 2,
        (4, 210_000, [(0, 210_000, 70_000)], " ".join(pattern)),
        (5, 300_000, [(0, 300_000, 1)], "on"),
    ]
    assert (
        find_runs(make_documents([None])).collect() == [(0, 0, [], "")]
        and find_runs(make_documents([])).isEmpty()
    )


def test_rejects_min_periods_below_three():
    with pytest.raises(ValueError, match="three periods"):
        RunThresholds(min_periods=2)
