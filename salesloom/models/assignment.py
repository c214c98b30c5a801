"""Predict which rep serves a stockist from the codes reported on its sales lines.

Each reported rep code and territory code is a feature. Training on stockists with a known rep gives each feature its
most likely rep and a confidence score. A stockist's features then vote, weighted by their share of its sales lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import strip_to_null
from salesloom.operators.keyed import last_per_key, skew_safe_join, project, summarize
from salesloom.sources.scratch import checkpoint

# A reported rep code identifies one person, so it outweighs a territory, which several reps may share.
FEATURE_WEIGHTS = {"mr_emp_id": 4, "hq_code": 1}
FEATURE_KEY = ("kind", "clue")

# Shares and votes are fixed-point integers, so sums and ties do not depend on row order.
FIXED_POINT_SCALE = 1_000_000


def infer_reps(
    sales: DataFrame, mapping: DataFrame, holdout_suffixes: Sequence[str] = ("0", "5")
) -> DataFrame:
    """Return ``mapped_rep`` and ``predicted_rep`` for each stockist with sales.

    ``subset`` is ``open`` if there is no mapped rep, ``test`` if the stockist code has a holdout suffix, and ``train``
    otherwise. Test labels are excluded from training, so they can be used to measure accuracy.
    """
    line_counts = checkpoint(
        summarize(
            sales,
            ["stockist_code", *FEATURE_WEIGHTS],
            lines=F.count("*"),
            first_id=F.min("id"),
        )
        .withColumn("stockist_code", strip_to_null("stockist_code"))
        .dropna(subset="stockist_code")
    )
    labels = project(
        mapping,
        "id",
        stockist_code=strip_to_null("stockist_code"),
        mapped_rep=strip_to_null("be_emp_id_1"),
    )
    subset = (
        F.when(F.isnull("mapped_rep"), "open")
        .when(F.substring("stockist_code", -1, 1).isin(list(holdout_suffixes)), "test")
        .otherwise("train")
    )
    stockists = checkpoint(
        summarize(
            line_counts,
            ["stockist_code"],
            hq_code=F.min_by("hq_code", "first_id"),
            all_lines=F.sum("lines"),
        )
        .join(last_per_key(labels, ["stockist_code"], "id"), "stockist_code", "left")
        .withColumn("subset", subset)
    )
    features = _extract_features(line_counts, stockists)
    predictions = _predict_by_vote(
        features, _learn_rules(features.filter("subset = 'train'"))
    )
    stockist_labels = stockists.select(
        "stockist_code", "hq_code", "subset", "mapped_rep"
    )
    return stockist_labels.join(predictions, "stockist_code", "left")


def _extract_features(line_counts: DataFrame, stockists: DataFrame) -> DataFrame:
    """Unpivot each stockist's reported codes into features, with the ``share`` of its lines that contain them."""
    stack_args = ", ".join(
        f"'{name}', {name}, {weight}" for name, weight in FEATURE_WEIGHTS.items()
    )
    return (
        line_counts.selectExpr(
            "stockist_code",
            "lines",
            f"stack({len(FEATURE_WEIGHTS)}, {stack_args}) AS (kind, clue, weight)",
        )
        .filter("clue != ''")
        .join(stockists, "stockist_code")
        .withColumn(
            "share", F.ceil(F.col("lines") / F.col("all_lines") * FIXED_POINT_SCALE)
        )
    )


def _learn_rules(train_features: DataFrame) -> DataFrame:
    """Learn each feature's ``rep`` and confidence (``trust``). A pseudocount of 0.5 stockists discounts rare features."""
    vote_totals = summarize(
        train_features, [*FEATURE_KEY, "mapped_rep"], votes=F.sum("share")
    )
    confidence = F.max("votes") / (F.sum("votes") + FIXED_POINT_SCALE / 2)
    return summarize(
        vote_totals,
        FEATURE_KEY,
        rep=_top_voted_candidate("mapped_rep"),
        trust=confidence,
    )


def _predict_by_vote(features: DataFrame, rules: DataFrame) -> DataFrame:
    votes = F.expr("sum(ceil(share * weight * trust))")
    vote_totals = summarize(
        skew_safe_join(features, rules, FEATURE_KEY),
        ["stockist_code", "rep"],
        votes=votes,
    )
    return summarize(
        vote_totals, ["stockist_code"], predicted_rep=_top_voted_candidate("rep")
    )


def _top_voted_candidate(candidate_col: str) -> Column:
    return F.min_by(candidate_col, F.struct(F.negative("votes"), candidate_col))
