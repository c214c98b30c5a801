"""Heuristic quality filters with host-level blocking, using only DataFrame operations.

Metrics are computed per row in a single scan, so neither words nor texts are shuffled. Failures are then aggregated by
host. A beta prior fitted across all hosts shrinks each host's failure rate toward the overall mean (empirical Bayes).
This keeps a few bad pages from blocking a small host, while a large spam host is blocked entirely, including the pages
that pass the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.columns import WORD_PATTERN, let, text_or_empty
from salesloom.llm.joins import join_skewed_groups
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

WINDOW_WORDS = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
# Captures the host after an optional scheme, user info and "www." prefix.
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A value equal to a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_duplicate_line_percent: int = 50
    max_symbols_per_100_words: int = 20
    max_capital_percent: int = 50
    mean_word_chars: tuple[int, int] = (2, 16)
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, given by its ``mean`` and ``strength`` (effective sample size in documents)."""

    mean: float
    strength: float


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``compute_document_metrics`` columns, the failed rules and the host's status for each row.

    ``base_failed`` flags documents that are too short or too repetitive, and ``failed_rules`` is a comma-separated list
    of all failed rules. ``host_failure_rate`` is the posterior rate, and ``host_blocked`` is true if it exceeds the
    threshold. A document is ``kept`` if it passes every rule and its host is not blocked.

    Null and empty texts have no words and fail as too short. Long texts are not truncated. Rows without a host have a
    null rate and are evaluated on their text alone. Duplicate rows are each counted and returned, and ids may be null.
    Other columns are not read, and empty input returns no rows.
    """
    rules = _build_rule_conditions(thresholds)
    checked_docs = compute_document_metrics(docs, host_col).withColumns(
        {
            "base_failed": rules["too_short"] | rules["repetitive"],
            "failed_rules": F.concat_ws(
                ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
            ),
        }
    )
    checked_docs = materialize(checked_docs, "quality-measures")
    host_stats = evaluate_hosts(
        checked_docs.withColumn("failed", F.col("failed_rules") != ""),
        thresholds.max_host_failure_rate,
    )
    has_host = F.col("host").isNotNull()
    enriched_docs = join_skewed_groups(
        checked_docs.filter(has_host), host_stats, "host", "host_docs"
    )
    enriched_docs = enriched_docs.unionByName(
        checked_docs.filter(~has_host), allowMissingColumns=True
    ).fillna({"host_blocked": False})
    is_kept = (F.col("failed_rules") == "") & ~F.col("host_blocked")
    return project(
        enriched_docs,
        *checked_docs.columns,
        "host_failure_rate",
        "host_blocked",
        kept=is_kept,
    )


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` and return each host's counts, posterior failure rate and blocked flag."""
    aggregations = {"host_docs": F.count("*"), "host_failures": F.count_if("failed")}
    host_stats = summarize(checked_docs.dropna(subset="host"), ["host"], **aggregations)
    host_stats = materialize(host_stats, "hosts")
    prior = fit_prior(host_stats)
    posterior_rate = (F.col("host_failures") + prior.mean * prior.strength) / (
        F.col("host_docs") + prior.strength
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": posterior_rate,
            "host_blocked": posterior_rate > max_failure_rate,
        }
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, correcting for sampling variance.

    Hosts are weighted equally, so a host with a large share of the corpus does not dominate the prior.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if mean in (None, 0, 1) or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    )


def compute_document_metrics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the following metrics for each row.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: number of ``#*$%&|<>`` and A-Z characters, respectively.
    - ``n_lines``, ``n_dup_lines``: number of non-blank lines, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text.

    Words are split on ASCII whitespace and lines on ``\\n``. ``host_col`` may contain URLs or bare hostnames; both are
    normalized to the lowercase host without ``www.``.
    """
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    parsed_docs = project(
        docs,
        "doc_id",
        host=F.nullif(
            F.regexp_extract(
                F.lower(F.trim(F.col(host_col).cast("string"))), HOST_PATTERN, 1
            ),
            F.lit(""),
        ),
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        n_capitals=F.regexp_count(text, F.lit("[A-Z]")),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.col("n_capitals"),
    }
    return project(
        parsed_docs,
        "doc_id",
        "host",
        **{name: metric.cast("long") for name, metric in metrics.items()},
    )


def _window_hashes(words: Column) -> Column:
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash.

    Duplicates are found with an ``O(n log n)`` sort, which only runs for the few texts that have any.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window_hash, i: F.struct(
                window_hash.alias("hash"), i.alias("start")
            ),
        )
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _build_rule_conditions(thresholds: QualityThresholds) -> dict[str, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    min_chars, max_chars = (
        F.col("n_words") * chars for chars in thresholds.mean_word_chars
    )
    return {
        "too_short": F.col("n_words") < thresholds.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", thresholds.max_repeat_percent, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", thresholds.max_duplicate_line_percent, "n_lines"
        ),
        "symbols": exceeds_percent(
            "n_symbols", thresholds.max_symbols_per_100_words, "n_words"
        ),
        "shouting": exceeds_percent(
            "n_capitals", thresholds.max_capital_percent, "word_chars"
        ),
        "word_length": ~F.col("word_chars").between(min_chars, max_chars),
    }
