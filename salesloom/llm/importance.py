"""Quality classification by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on target documents and one on the whole raw
corpus. A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
keeping the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.

The corpus is scanned twice per resampling stage and its text is never shuffled. Regardless of corpus size, only a
table of ``BUCKETS`` ratios and the ids of a bounded sample of examples are collected and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import RaggedArray, chunks, combine_hashes, map_batches
from salesloom.llm.columns import sanitize_text
from salesloom.llm.joins import broadcast_if_small
from salesloom.llm.words import words_and_punctuation
from salesloom.operators.keyed import project, summarize
from salesloom.operators.ranking import with_running_totals
from salesloom.sources.scratch import materialize

TOKEN_BITS, PAIR_BITS = 20, 16
BUCKETS = (1 << TOKEN_BITS) + (1 << PAIR_BITS)
# An immediately repeated token signals low quality regardless of the token, so all such bigrams share a bucket.
REPEAT_BUCKET = BUCKETS - 1
COUNT_COLUMNS = [f"count_{n}" for n in range(32)]
COUNT_BATCH_ROWS = 4096
# Rows per count type (``BucketCounts`` field), and rows of each type in the slice a task computes ratios for at once.
KIND_ROWS = BUCKETS // len(COUNT_COLUMNS)
SLICE_ROWS = 64

SMOOTHING = 0.5
# The target model differs from the raw model only in buckets whose count deviates by this many standard deviations.
SIGNIFICANCE = 3
# The equivalent threshold for the difference between positive and negative examples, used with ``contrast``.
CONTRAST_SIGNIFICANCE = 3.5
# Weights are normalized to a passage of this many tokens to avoid length bias. Weights of short texts shrink toward 1,
# as if the texts were padded with neutral tokens.
PASSAGE_TOKENS, NEUTRAL_TOKENS = 1000, 100
# Log ratios are quantized to integer multiples of this, so a document's sum does not depend on neighbouring rows.
RESOLUTION = 2.0**-20
# One in this many positive examples is held out from the target model and used to tune ``k``.
FOLDS = 5
MAX_EXAMPLES = 1_000_000


class BucketCounts(NamedTuple):
    """Per-bucket term frequencies in both corpora, and document frequencies in the positive and negative examples."""

    raw: np.ndarray
    target: np.ndarray
    wanted_docs: np.ndarray
    unwanted_docs: np.ndarray


class Sampler(NamedTuple):
    """The state a task needs to reproduce a resampling decision for any document."""

    log_ratios: np.ndarray
    seed: int
    least_key: float = -np.inf

    def log_weights(self, buckets: RaggedArray) -> np.ndarray:
        total = buckets.sums(self.log_ratios[buckets.values]) * RESOLUTION
        return total * PASSAGE_TOKENS / (buckets.sizes / 2 + NEUTRAL_TOKENS)

    def gumbel_noise(self, doc_ids: pa.Array) -> np.ndarray:
        ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
        uniform = (
            (combine_hashes([np.full(1, self.seed, np.uint64), ids]) >> 12) + 0.5
        ) / 2**52
        return -np.log(-np.log(uniform))


class ResampleResult(NamedTuple):
    """Output of ``resample``. ``verdicts`` has ``doc_id``, ``log_weight``, a 1-based ``rank`` and ``kept``."""

    verdicts: DataFrame
    sampler: Sampler


def classify_quality(
    docs: DataFrame, labels: DataFrame, seed: int = 0, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Resample toward documents labelled ``quality = 1``, then resample the result toward those also ``toxic = 0``.

    Low-quality text differs from prose in most tokens and toxic text in very few, so in a single stage the quality
    signal would mask the toxicity signal. Returns one row per ``doc_id`` with ``quality_log_weight``,
    ``civility_log_weight`` (null if rejected in the first stage) and ``kept``. Null labels are ignored. See
    ``resample`` for ``max_examples`` and edge cases.
    """
    is_high_quality = F.col("quality") == 1
    quality_result = resample(
        docs,
        project(labels, "doc_id", wanted=is_high_quality),
        seed=seed,
        max_examples=max_examples,
    )
    examples = project(
        labels.filter(is_high_quality), "doc_id", wanted=F.col("toxic") == 0
    )
    civility_result = resample(
        docs,
        examples,
        seed=seed + 1,
        after=[quality_result.sampler],
        contrast=True,
        max_examples=max_examples,
    )
    combined_df = project(
        quality_result.verdicts, "doc_id", quality_log_weight="log_weight"
    ).unionByName(
        project(
            civility_result.verdicts, "doc_id", "kept", civility_log_weight="log_weight"
        ),
        allowMissingColumns=True,
    )
    weight_aggs = {
        name: F.max(name) for name in ("quality_log_weight", "civility_log_weight")
    }
    return summarize(
        combined_df, ["doc_id"], **weight_aggs, kept=F.count_if("kept") > 0
    )


def resample(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    false_negative_cost: int = 2,
    seed: int = 0,
    after: Sequence[Sampler] = (),
    contrast: bool = False,
    max_examples: int = MAX_EXAMPLES,
) -> ResampleResult:
    """Sample ``k`` documents that resemble the positive (``wanted``) rows of ``examples`` (``doc_id``, ``wanted``).

    By default, ``k`` minimizes the misclassification cost on examples the target model has not seen, where dropping a
    positive costs ``false_negative_cost`` times as much as keeping a negative. If either class has no examples, all
    documents are kept. Only documents kept by the samplers in ``after`` are considered.

    With ``contrast``, the two models differ only in n-grams whose document frequency separates positive from negative
    examples. This finds the few discriminative words that noise from long documents would otherwise mask.
    The target model is fitted on a random sample of about ``max_examples`` examples if there are more. The raw model
    always uses all documents, and ``k`` is always tuned on all examples.

    Null or empty text has log weight 0, and long text is not truncated. Rows with the same ``doc_id``, including null,
    are treated as one document with their minimum weight. Ties are broken by the noise, which depends only on the id
    and ``seed``. Other columns are ignored, and an empty corpus returns no rows.
    """
    corpus = project(docs, doc_id=F.col("doc_id").cast("long"), text=sanitize_text())
    is_held_out = (
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FOLDS)) == 0
        if k is None
        else F.lit(False)
    )
    labels_df = summarize(
        examples.dropna(subset=["doc_id", "wanted"]),
        ["doc_id"],
        wanted=F.bool_and("wanted"),
    )
    labels_df = materialize(labels_df, "examples")
    train_df = labels_df.filter(~(F.col("wanted") & is_held_out))
    sample_bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")),
        F.lit(max(train_df.count(), 1)),
    )
    labelled_df = corpus.join(
        broadcast_if_small(train_df.filter(sample_bucket < max_examples)),
        "doc_id",
        "left",
    )
    sampler = Sampler(
        _fit_log_ratios(_count_ngrams(labelled_df, after, contrast), contrast), seed
    )

    utility = (
        F.when(~F.col("wanted"), -1)
        .when(F.col("wanted") & is_held_out, FOLDS * false_negative_cost)
        .otherwise(0)
    )
    scored_df = summarize(
        _weigh(corpus, sampler, after),
        ["doc_id"],
        log_weight=F.min("log_weight"),
        key=F.min("key"),
    )
    scored_df = materialize(
        scored_df.join(labels_df, "doc_id", "left").withColumn("worth", utility),
        "weights",
    )
    ranked_df = with_running_totals(
        scored_df, [], [F.desc("key"), "doc_id"], rank=F.lit(1), gain=F.col("worth")
    )
    ranked_df = materialize(ranked_df, "draw")
    if k is None:
        best_cutoff, n_docs, can_tune_k = ranked_df.agg(
            F.max(F.struct("gain", "rank")), F.count("*"), F.max("worth") > 0
        ).first()
        k = best_cutoff["rank"] if can_tune_k else n_docs
    is_selected = F.col("rank") <= k
    (min_key,) = (
        ranked_df.filter(is_selected)
        .agg(F.coalesce(F.min("key"), F.lit(np.inf)))
        .first()
    )
    return ResampleResult(
        project(ranked_df, "doc_id", "log_weight", "rank", kept=is_selected),
        sampler._replace(least_key=min_key),
    )


def ngram_buckets(texts: pa.Array) -> RaggedArray:
    """Hash each token, and the bigram it ends, into buckets. Case is preserved, as all-caps is a quality signal."""
    tokens = words_and_punctuation(texts)
    prev_tokens = np.roll(tokens.values, 1)
    prev_tokens[tokens.bounds[:-1][tokens.sizes > 0]] = 0
    bigram_buckets = (
        combine_hashes([prev_tokens, tokens.values]) >> 64 - PAIR_BITS
    ) + (1 << TOKEN_BITS)
    bigram_buckets[prev_tokens == tokens.values] = REPEAT_BUCKET
    return RaggedArray(
        np.column_stack([tokens.values >> 64 - TOKEN_BITS, bigram_buckets])
        .view(np.int64)
        .ravel(),
        2 * tokens.bounds,
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], after: Sequence[Sampler]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield the rows kept by earlier stages, with buckets in place of their text. Rescoring is cheaper than a join."""
    for chunk in chunks(batches, "text"):
        batch = chunk.drop_columns("text")
        buckets = ngram_buckets(chunk["text"])
        for sampler in after:
            keys = sampler.log_weights(buckets) + sampler.gumbel_noise(batch["doc_id"])
            selected_indices = np.flatnonzero(keys >= sampler.least_key)
            batch = batch.take(selected_indices)
            buckets = buckets.take(selected_indices)
        yield batch, buckets


def _dedup_buckets_per_document(buckets: RaggedArray) -> np.ndarray:
    doc_bucket_keys = np.sort(buckets.owners * BUCKETS + buckets.values)
    return doc_bucket_keys[np.diff(doc_bucket_keys, prepend=-1) > 0] % BUCKETS


def _count_ngrams(
    labelled_df: DataFrame, after: Sequence[Sampler], contrast: bool
) -> DataFrame:
    """Count n-grams in a single scan of the documents. ``wanted`` is null for documents that are not examples.

    Each task emits its totals once, with many buckets per row. Document frequencies are counted only with ``contrast``.
    """
    shape = len(BucketCounts._fields), BUCKETS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        counts = BucketCounts(*totals)
        for batch, buckets in _extract_features(batches, after):
            class_masks = batch["wanted"], pc.invert(batch["wanted"])
            positives, negatives = (
                buckets.take(np.flatnonzero(mask.fill_null(False)))
                for mask in class_masks
            )
            np.add.at(counts.raw, buckets.values, 1)
            np.add.at(counts.target, positives.values, 1)
            if contrast:
                np.add.at(counts.wanted_docs, _dedup_buckets_per_document(positives), 1)
                np.add.at(
                    counts.unwanted_docs, _dedup_buckets_per_document(negatives), 1
                )
        count_matrix = totals.reshape(-1, len(COUNT_COLUMNS))
        nonzero_rows = np.flatnonzero(count_matrix.any(axis=1))
        for row_indices in np.split(
            nonzero_rows, range(COUNT_BATCH_ROWS, len(nonzero_rows), COUNT_BATCH_ROWS)
        ):
            yield pa.record_batch(
                [row_indices, *count_matrix[row_indices].T], ["row", *COUNT_COLUMNS]
            )

    schema = ", ".join(f"{name} long" for name in ["row", *COUNT_COLUMNS])
    sums = {name: F.sum(name) for name in COUNT_COLUMNS}
    return materialize(
        summarize(map_batches(labelled_df, count_partition, schema), ["row"], **sums),
        "ngram-counts",
    )


def _fit_log_ratios(counts_df: DataFrame, contrast: bool) -> np.ndarray:
    """Return the log ratios of all buckets. Tasks compute them per slice, as the counts are eight times as large."""
    sliced_df = counts_df.selectExpr(
        "*",
        f"row DIV {KIND_ROWS} AS kind",
        f"row % {KIND_ROWS} DIV {SLICE_ROWS} AS slice",
    )
    totals_by_kind = dict(
        summarize(
            sliced_df, ["kind"], total=F.expr(f"sum({' + '.join(COUNT_COLUMNS)})")
        ).collect()
    )
    totals = BucketCounts(
        *(totals_by_kind.get(kind, 0) for kind in range(len(BucketCounts._fields)))
    )

    def fit_slice(table: pa.Table) -> pa.Table:
        counts = np.zeros((len(totals), SLICE_ROWS, len(COUNT_COLUMNS)), np.int64)
        counts[table["kind"], table["row"].to_numpy() % SLICE_ROWS] = np.column_stack(
            [table[name] for name in COUNT_COLUMNS]
        )
        ratios = _log_ratios(
            BucketCounts(*counts.reshape(len(totals), -1)), totals, contrast
        )
        return pa.table({"slice": table["slice"][:1], "ratios": [ratios.tobytes()]})

    slices = np.zeros(
        (KIND_ROWS // SLICE_ROWS, SLICE_ROWS * len(COUNT_COLUMNS)), np.int32
    )
    for slice_id, ratios in (
        sliced_df.groupBy("slice")
        .applyInArrow(fit_slice, "slice long, ratios binary")
        .collect()
    ):
        slices[slice_id] = np.frombuffer(ratios, np.int32)
    return slices.ravel()


def _poisson_deviance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Poisson deviance between observed and expected counts, in squared standard deviations.

    Unlike a normal approximation, this also holds for rare tokens.
    """
    return 2 * (
        observed
        * np.log(
            np.divide(
                observed, expected, out=np.ones(len(observed)), where=observed > 0
            )
        )
        - observed
        + expected
    )


def _log_ratios(
    counts: BucketCounts, totals: BucketCounts, contrast: bool
) -> np.ndarray:
    """Return the log ratio of target to raw probability for the given buckets, in units of ``RESOLUTION``."""
    raw, target, positive_docs, negative_docs = counts
    expected = raw * (totals.target / max(totals.raw, 1))
    if contrast:
        pooled_rates = (positive_docs + negative_docs) / max(
            totals.wanted_docs + totals.unwanted_docs, 1
        )
        deviance = _poisson_deviance(
            positive_docs, pooled_rates * totals.wanted_docs
        ) + _poisson_deviance(negative_docs, pooled_rates * totals.unwanted_docs)
        is_significant = deviance > CONTRAST_SIGNIFICANCE**2
    else:
        is_significant = _poisson_deviance(target, expected) > SIGNIFICANCE**2
    ratios = (target + SMOOTHING) / (expected + SMOOTHING)
    return np.rint(is_significant * np.log(ratios) / RESOLUTION).astype(np.int32)


def _weigh(corpus: DataFrame, sampler: Sampler, after: Sequence[Sampler]) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buckets in _extract_features(batches, after):
            ids = batch["doc_id"]
            log_weights = sampler.log_weights(buckets)
            yield pa.record_batch(
                [ids, log_weights, log_weights + sampler.gumbel_noise(ids)],
                ["doc_id", "log_weight", "key"],
            )

    return map_batches(
        corpus, score_partition, "doc_id long, log_weight double, key double"
    )
