from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import queries
from salesloom.llm.quality_rules import apply_quality_rules, fit_prior
from tests.llm.corpus import (
    random_text,
    make_df,
    uses_python_udf,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

COLUMNS = "doc_id long, text string, source string"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_brute_force():
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "😀#\t", "\n \n", "\xa0", "<>\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    phrase = random_text(rng, 9)
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        f"{phrase} {random_text(rng, 42)} {phrase}",
        random_text(rng, 60_000) * 2,
    ]
    quality_df = apply_quality_rules(
        make_df([(n, text, "site") for n, text in enumerate(texts)], COLUMNS)
    )
    assert collect_by_key(quality_df, "doc_id", *MEASURES) == dict(
        enumerate(map(brute_force, texts))
    )
    assert not uses_python_udf(quality_df)


def test_blocks_large_low_quality_host_but_not_small_sample_host(as_if_large):
    valid_text = random_text(Random(1), 30)
    pages = [
        (valid_text if n % 10 else "short", f"site{n // 30}.example")
        for n in range(900)
    ]
    pages += [
        ("short" if n % 5 else valid_text, f"https://user@WWW.Spam.example:8080/{n}")
        for n in range(500)
    ]
    pages += [
        (valid_text, "small.example"),
        ("short", "small.example"),
        ("short", "small.example"),
    ]
    quality_df = apply_quality_rules(
        make_df([(n, *page) for n, page in enumerate(pages)], COLUMNS)
    )
    assert set(collect_multiset(quality_df.filter("host_blocked"), "host")) == {
        ("spam.example",)
    }
    kept_counts = collect_multiset(quality_df.filter("kept"), "host")
    assert (
        kept_counts["spam.example",],
        kept_counts["small.example",],
        kept_counts["site0.example",],
    ) == (0, 1, 27)


def test_host_blocking_matches_reference_implementation():
    rng = Random(3)
    valid_text = random_text(Random(1), 30)
    failure_probs = {f"site{n}.example": rng.betavariate(1, 2) for n in range(80)}
    failures = {
        host: [rng.random() < prob for _ in range(rng.randint(1, 30))]
        for host, prob in failure_probs.items()
    }
    rates = [sum(flags) / len(flags) for flags in failures.values()]
    mean = np.mean(rates)
    mean_inverse_size = np.mean([1 / len(flags) for flags in failures.values()])
    between_host_variance = (np.var(rates) - mean * (1 - mean) * mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = mean * (1 - mean) / between_host_variance - 1
    smoothed_rates = {
        host: (sum(flags) + mean * strength) / (len(flags) + strength)
        for host, flags in failures.items()
    }

    pages = [
        ("short" if failed else valid_text, host)
        for host in failures
        for failed in failures[host]
    ]
    quality_df = apply_quality_rules(
        make_df([(n, *page) for n, page in enumerate(pages)], COLUMNS)
    )
    assert dict(
        collect_multiset(quality_df, "host", "host_failure_rate").keys()
    ) == pytest.approx(smoothed_rates)
    expected = {
        n: text == valid_text and smoothed_rates[host] <= 0.5
        for n, (text, host) in enumerate(pages)
    }
    assert (
        collect_by_key(quality_df, "doc_id", "kept") == expected
        and max(smoothed_rates.values()) > 0.5
    )


def test_fit_prior_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(4, 16, 5000))
    prior = fit_prior(
        make_df(zip(sizes, failures, strict=True), "host_docs long, host_failures long")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.15)


def test_handles_edge_case_rows():
    valid_text = random_text(Random(2), 30)
    rows = [
        (0, valid_text, None),
        (0, valid_text, None),
        (None, valid_text.upper(), ""),
    ]
    rows += [(1, None, None), (2, valid_text.replace(" ", " | "), None)]
    quality_df = apply_quality_rules(with_conflicting_columns(make_df(rows, COLUMNS)))
    assert collect_multiset(
        quality_df, "doc_id", "failed_rules", "host_failure_rate", "kept"
    ) == Counter(
        [*[(0, "", None, True)] * 2, (None, "shouting", None, False)]
        + [(1, "too_short", None, False), (2, "symbols", None, False)]
    )
    assert apply_quality_rules(make_df([], COLUMNS)).isEmpty()


def test_rules_agree_with_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_by_host_rules(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rates_df = (
        quality_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    )
    pass_rates = collect_by_key(rates_df, "quality", "kept")
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
