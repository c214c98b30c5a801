"""Exact token counts from a histogram of encoded lengths.

Documents are counted by length on the map side, so only the histogram is shuffled. The distinct lengths sum to at most
the total token count, so ``t`` tokens produce at most about ``sqrt(2 t)`` rows. Totals, quantiles and truncation
statistics are then derived from suffix sums over those rows without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.bpe import ByteBpe, encoded_lengths
from salesloom.llm.columns import constant_array
from salesloom.operators.keyed import project, summarize
from salesloom.operators.ranking import with_running_totals
from salesloom.sources.scratch import materialize


def build_length_histogram(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with statistics for that length as a context limit.

    - ``n_docs``: number of documents of exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of this length or longer.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    - ``share_at_most``: fraction of documents of this length or shorter, i.e. the row's quantile.
    - ``total_docs``, ``total_tokens``: corpus totals.

    Every row of ``docs`` is counted, including duplicates and rows with a null id. Null or empty text has length 0, and
    long text is encoded in full. Other columns are not read. An empty corpus returns no rows.
    """
    counts_df = materialize(
        summarize(encoded_lengths(docs, tokenizer), ["n_tokens"], n_docs=F.count("*")),
        "lengths",
    )
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    total_docs, total_tokens = (
        F.lit(total).cast("long")
        for total in counts_df.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    )
    return project(
        with_running_totals(
            counts_df,
            [],
            [length.desc()],
            docs_at_least=n_docs,
            tokens_at_least=length * n_docs,
        ),
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        truncated_tokens=total_tokens
        - F.col("tokens_at_least")
        + length * F.col("docs_at_least"),
        share_at_most=(total_docs - F.col("docs_at_least") + n_docs) / total_docs,
        total_docs=total_docs,
        total_tokens=total_tokens,
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``.

    A document exactly at the limit is not truncated. Limits are deduplicated, and an empty histogram returns no rows.
    """
    limit = F.col("context_limit")

    def get_total_above_limit(suffix_sum_col: str):
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    lost_tokens = get_total_above_limit(
        "tokens_at_least"
    ) - limit * get_total_above_limit("docs_at_least")
    return summarize(
        histogram.withColumn(
            "context_limit", F.explode(constant_array(limits, "long"))
        ),
        ["context_limit"],
        truncated_docs=get_total_above_limit("docs_at_least"),
        kept_tokens=F.max("total_tokens") - lost_tokens,
        lost_tokens=lost_tokens,
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest length ``n_tokens`` that covers at least that fraction of documents.

    A share of 0 returns the minimum length, and a share above 1 returns no row. An empty histogram returns no rows.
    """
    # Use decimals for exact comparison: 0.07 of 100 documents is 7, not 7.000000000000001.
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
    )
    matched_df = exploded_df.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return summarize(
        matched_df.withColumn("share", F.col("share").cast("double")),
        ["share"],
        n_tokens=F.min("n_tokens"),
    )
