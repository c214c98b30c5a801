import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesloom.llm import importance, queries
from salesloom.llm.importance import Sampler, classify_quality, ngram_buckets, resample
from tests.llm.corpus import (
    make_documents,
    random_words,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

LABELS = "doc_id long, quality int, toxic int"


def make_two_topic_corpus(count):
    """Generate texts that use one vocabulary at even indices and another at odd indices."""
    rng = Random(0)
    vocabularies = random_words(rng, 20), random_words(rng, 20)
    return [" ".join(rng.choices(vocabularies[i % 2], k=80)) for i in range(count)]


@pytest.mark.parametrize(("sample", "toxic_kept"), [("sf0.01", 0.35), ("sf0.1", 0.08)])
def test_classifier_accuracy_on_held_out_labels(spark, data_root, sample, toxic_kept):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / sample), name)
        for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    ).join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    kind = (
        F.when(F.col("quality") == 0, "junk")
        .when(F.col("toxic") == 1, "toxic")
        .otherwise("clean")
        .alias("kind")
    )
    keep_rates = collect_by_key(
        predictions_df.groupBy(kind).agg(
            F.avg(F.col("kept").cast("int")).alias("share")
        ),
        "kind",
        "share",
    )
    assert (
        keep_rates["clean"] > 0.97
        and keep_rates["junk"] < 0.05
        and keep_rates["toxic"] < toxic_kept
    )


def test_weights_and_sample_match_python_reference():
    rng = Random(3)
    vocabulary = random_words(rng, 9)
    word_weights = [[8, 8, 4, 2, 1, 1, 1, 1, 1], [1, 1, 1, 2, 2, 2, 4, 8, 8], [1] * 9]
    texts = [
        rng.choices(vocabulary, word_weights[i % 3], k=rng.randint(1, 90))
        for i in range(150)
    ]

    def extract_ngrams(words):
        return [
            *words,
            *(
                ("repeat",) if a == b else (a, b)
                for a, b in zip([None, *words], words, strict=False)
            ),
        ]

    raw_counts, target_counts = (
        Counter(ngram for words in corpus for ngram in extract_ngrams(words))
        for corpus in (texts, texts[:90:3])
    )
    # This corpus has no n-gram hash collisions, so unhashed counts must give the same model.
    assert len(set(ngram_buckets(pa.array(map(" ".join, texts))).values)) == len(
        raw_counts
    )

    def compute_log_ratio(ngram):
        observed = target_counts[ngram]
        expected = raw_counts[ngram] * target_counts.total() / raw_counts.total()
        deviance = 2 * (
            (observed and observed * math.log(observed / expected))
            - observed
            + expected
        )
        return math.log((observed + 0.5) / (expected + 0.5)) if deviance > 9 else 0

    log_weights = [
        sum(map(compute_log_ratio, extract_ngrams(words))) * 1000 / (len(words) + 100)
        for words in texts
    ]
    examples_df = make_df(
        [(doc_id, True) for doc_id in range(0, 90, 3)], "doc_id long, wanted boolean"
    )
    result_df, sampler = resample(
        make_documents(map(" ".join, texts)), examples_df, k=70
    )
    noise = sampler.gumbel_noise(pa.array(range(150)))
    ranked_ids = sorted(
        range(150), key=lambda doc_id: -(log_weights[doc_id] + noise[doc_id])
    )
    assert collect_by_key(result_df, "doc_id", "log_weight") == pytest.approx(
        dict(enumerate(log_weights)), abs=1e-3
    )
    assert collect_by_key(result_df, "rank", "doc_id", "kept") == {
        rank: (doc_id, rank <= 70) for rank, doc_id in enumerate(ranked_ids, start=1)
    }


def test_weight_ties_break_by_noise_and_key_ties_by_id(monkeypatch):
    docs_df = make_documents(["the same text"] * 30)
    empty_examples_df = make_df([], "doc_id long, wanted boolean")
    result_df, sampler = resample(docs_df, empty_examples_df, k=10, seed=5)
    ids_by_noise = np.argsort(-sampler.gumbel_noise(pa.array(range(30))))
    assert collect_by_key(result_df, "rank", "doc_id") == dict(
        enumerate(ids_by_noise.tolist(), start=1)
    )
    monkeypatch.setattr(
        importance,
        "_weigh",
        lambda df, *_: df.selectExpr("*", "0D AS log_weight", "0D AS key"),
    )
    assert collect_by_key(
        resample(docs_df, empty_examples_df, k=10).verdicts, "doc_id", "rank"
    ) == {doc_id: doc_id + 1 for doc_id in range(30)}


def test_query_classifies_every_document_and_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = collect_by_key(
        queries.quality_by_resampling(spark, data_dir), "doc_id", "kept"
    )
    labels = queries.read_table(spark, data_dir, "labels").collect()
    assert len(predictions) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        np.mean(
            [
                predictions[label.doc_id] == (label.quality > label.toxic)
                for label in labels
            ]
        )
        > 0.95
    )


def test_gumbel_max_sampling_is_proportional_to_weight():
    weights = np.array([0.6, 0.3, 0.1])
    ids = pa.array([10, 11, 12])
    sampled_indices = [
        np.argmax(np.log(weights) + Sampler(np.zeros(0), seed).gumbel_noise(ids))
        for seed in range(4000)
    ]
    assert np.bincount(sampled_indices) / 4000 == pytest.approx(weights, abs=0.025)


def test_samples_exactly_k_documents_regardless_of_partitioning():
    docs_df = make_documents(make_two_topic_corpus(200))
    examples_df = make_df(
        [(doc_id, True) for doc_id in range(0, 60, 2)], "doc_id long, wanted boolean"
    )
    results = [resample(df, examples_df, k=40) for df in (docs_df, docs_df.coalesce(1))]
    multi_partition, single_partition = (
        collect_by_key(result.verdicts, "doc_id", "rank", "kept") for result in results
    )
    sampled_ids = [
        doc_id for doc_id, (_, is_kept) in multi_partition.items() if is_kept
    ]
    assert (
        multi_partition == single_partition
        and len(sampled_ids) == 40
        and all(doc_id % 2 == 0 for doc_id in sampled_ids)
    )


def test_subsampling_examples_changes_weights_but_still_classifies_every_document():
    docs_df = make_documents(make_two_topic_corpus(400))
    examples_df = make_df(
        [(doc_id, doc_id % 2 == 0) for doc_id in range(400)],
        "doc_id long, wanted boolean",
    )
    subsampled_df, full_df = (
        resample(docs_df, examples_df, max_examples=limit).verdicts
        for limit in (60, 400)
    )
    assert collect_by_key(subsampled_df, "doc_id", "kept") == {
        doc_id: doc_id % 2 == 0 for doc_id in range(400)
    }
    assert collect_multiset(subsampled_df, "log_weight") != collect_multiset(
        full_df, "log_weight"
    )


def test_distinguishes_topics_in_scripts_without_spaces():
    rng = Random(2)
    topic_chars = ("山川海空森花雨雪風星", "金銀株税銭売買貸借損")
    docs_df = make_documents(
        ["".join(rng.choices(topic_chars[doc_id % 2], k=80)) for doc_id in range(200)]
    )
    examples_df = make_df(
        [(doc_id, doc_id % 2 == 0) for doc_id in range(60)],
        "doc_id long, wanted boolean",
    )
    assert collect_by_key(
        resample(docs_df, examples_df, k=100).verdicts, "doc_id", "kept"
    ) == {doc_id: doc_id % 2 == 0 for doc_id in range(200)}


def test_handles_edge_case_rows():
    texts = make_two_topic_corpus(200)
    long_text = " ".join(Random(1).choices(texts[0].split(), k=150_000))
    edge_cases_df = make_documents(
        [None, "", texts[0], texts[0], long_text], [200, 201, 0, None, 202]
    )
    labels = [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(150)] + [
        (0, 1, 0),
        (150, None, None),
        (None, 1, 0),
        (999, 0, 0),
    ]
    predictions_df = classify_quality(
        with_conflicting_columns(make_documents(texts).union(edge_cases_df)),
        make_df(labels, LABELS),
    )
    actual = collect_by_key(predictions_df, "doc_id", "quality_log_weight", "kept")
    assert len(actual) == 204 and actual[200][0] == actual[201][0] == 0
    assert all(actual[doc_id][1] for doc_id in [None, *range(0, 203, 2)])
    assert not any(actual[doc_id][1] for doc_id in range(1, 150, 2))


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_keeps_all_documents_when_a_label_class_is_missing(quality):
    predictions_df = classify_quality(
        make_documents(make_two_topic_corpus(60)),
        make_df([(doc_id, quality, 0) for doc_id in range(0, 60, 2)], LABELS),
    )
    assert collect_multiset(predictions_df, "kept") == Counter({(True,): 60})


def test_empty_corpus_returns_no_predictions():
    assert classify_quality(make_documents([]), make_df([], LABELS)).isEmpty()
