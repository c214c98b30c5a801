from collections import Counter
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from salesloom.llm import decontamination, queries
from salesloom.llm.cgk import find_best_alignment
from salesloom.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    leak_frequencies,
    search_index,
)
from salesloom.llm.leak_index import MatchConfig, index_benchmark, read_block
from tests.llm.corpus import (
    make_documents,
    edit_distance,
    apply_random_edits,
    random_text,
    random_words,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

symbols = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def make_benchmark(*texts):
    return make_df(enumerate(texts), "item_id long, text string")


@given(symbols, symbols)
def test_best_alignment_matches_brute_force(passage, words):
    edits, first, last = find_best_alignment(np.array(passage), np.array(words))
    assert (
        edits
        == edit_distance(passage, words, anywhere=True)
        == edit_distance(passage, words[first : last + 1])
    )


def test_finds_edited_copies_at_target_recall_without_false_positives():
    rng = Random(1)
    items = [random_words(rng, rng.randint(10, 64)) for _ in range(60)]
    texts, expected = [], {}
    for doc_id in range(600):
        item = items[doc_id % 60]
        words = (
            random_words(rng, doc_id % 7)
            + apply_random_edits(rng, item, len(item) // 5 + doc_id // 400)
            + ["end"] * 9
        )
        texts.append(" ".join(words))
        if (distance := edit_distance(item, words, anywhere=True)) <= len(item) // 5:
            expected[doc_id] = (doc_id % 60, distance)
    leaks_df = find_leaks(
        make_documents(texts), make_benchmark(*map(" ".join, items)), block_words=1000
    )
    actual = collect_by_key(
        leaks_df.filter("NOT partial"), "doc_id", "item_id", "edits"
    )
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected) > 380


def test_leak_detection_ignores_case_and_punctuation():
    item = "Où est la gare? She said it is two streets from here."
    text = "Well: OÙ EST\xa0LA GARE—she said, “it is\ntwo streets from here”!"
    leaks_df = find_leaks(make_documents([text]), make_benchmark(item))
    assert collect_multiset(leaks_df) == Counter([(0, 0, 12, 0, 1, 12, False)])


def test_finds_leaks_in_scripts_without_spaces():
    item = "小明有五个苹果，他吃了两个，请问还剩下几个？"
    texts = [
        "题目：小明有五个苹果,他吃了两个。请问还剩下几个🍎",
        "小红有五个苹果，她吃了两个，请问还剩几个？",
        "小明有五个朋友。",
    ]
    leaks_df = find_leaks(make_documents(texts), make_benchmark(item))
    assert collect_multiset(leaks_df) == Counter(
        [(0, 0, 19, 0, 2, 20, False), (1, 0, 19, 3, 0, 17, False)]
    )


def test_leaks_match_brute_force_across_item_lengths():
    rng = Random(5)
    items = [random_words(rng, size) for size in [*range(1, 14), 63, 64, 65, 130, 200]]
    texts, expected = [], {}
    for doc_id in range(30 * len(items)):
        item = items[doc_id % len(items)]
        edits = (0, len(item) // 5, len(item) // 4 + 1)[doc_id // len(items) % 3]
        words = (
            random_words(rng, doc_id % 5)
            + apply_random_edits(rng, item, edits)
            + random_words(rng, doc_id % 7)
        )
        texts.append(" ".join(words))
        if (distance := edit_distance(item, words, anywhere=True)) <= len(item) // 5:
            expected[doc_id] = (doc_id % len(items), len(item), distance)
    leaks_df = find_leaks(
        make_documents(texts),
        make_benchmark(*map(" ".join, items)),
        MatchConfig(partial_share=1),
    )
    actual = collect_by_key(leaks_df, "doc_id", "item_id", "n_words", "edits")
    assert (
        {leak for leak in expected.items() if not leak[1][2]}
        <= actual.items()
        <= expected.items()
    )
    assert len(actual) >= 0.98 * len(expected) > 350


def test_leak_frequencies_report_item_length_and_document_count():
    docs_df = make_documents(["Yes, it is.", "Oh yes", "Who wrote Hamlet? Yes!"])
    leaks_df = find_leaks(docs_df, make_benchmark("yes", "Who wrote Hamlet?"))
    assert collect_multiset(leak_frequencies(leaks_df)) == Counter(
        [(0, 1, 3), (1, 3, 1)]
    )


def test_boilerplate_instruction_is_not_flagged_as_contamination():
    instruction = "Read the following passage and answer the question."
    preamble = random_text(Random(6), 20)
    benchmark_df = make_benchmark(
        f"{instruction}\n{random_text(Random(7), 40)}\nAnswer:",
        f"{preamble}\n{random_text(Random(8), 12)}",
    )
    flagged_df = flag_contaminated(
        make_documents([instruction, f"{instruction}\nAnswer:", preamble]), benchmark_df
    )
    assert collect_by_key(flagged_df, "doc_id", "contaminated", "n_partial_items") == {
        0: (False, 0),
        1: (False, 0),
        2: (False, 1),
    }


def test_half_of_item_is_partial_leak_regardless_of_length():
    items = [random_words(Random(size), size) for size in (20, 640)]
    spans_in_tenths = [(0, 5), (5, 10), (0, 3), (0, 10)]
    texts = [
        " ".join(item[start * len(item) // 10 : end * len(item) // 10])
        for item in items
        for start, end in spans_in_tenths
    ]
    flagged_df = flag_contaminated(
        make_documents(texts), make_benchmark(*map(" ".join, items))
    )
    expected = [(False, 1), (False, 1), (False, 0), (True, 0)] * 2
    assert collect_by_key(
        flagged_df, "doc_id", "contaminated", "n_partial_items"
    ) == dict(enumerate(expected))


def test_match_does_not_cross_document_boundaries():
    words = random_words(Random(3), 30)
    docs_df = make_df(
        [(0, " ".join(words[:15])), (1, " ".join(words[15:]))],
        "doc_id long, text string",
    ).coalesce(1)
    assert collect_multiset(
        find_leaks(docs_df, make_benchmark(" ".join(words))), "n_words", "partial"
    ) == {(15, True): 2}


def test_multi_block_index_splits_hot_item_and_scans_corpus_once(spark, monkeypatch):
    texts = [random_text(Random(seed), 10) for seed in range(100)]
    rows = [
        *enumerate(texts),
        *((item_id, texts[0]) for item_id in [None, *range(100, 200)]),
    ]
    index = index_benchmark(
        make_df(rows, "item_id long, text string"),
        MatchConfig(partial_share=1),
        block_words=250,
    )
    items_per_block = [
        len(read_block(address).targets.items) for address in index.blocks
    ]
    assert (
        len(items_per_block) == 9
        and sum(items_per_block) == len(rows)
        and max(items_per_block) < 50
    )

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # A single task receives three chunks of rows and buffers two at a time.
    monkeypatch.setattr(decontamination, "HELD_WORDS", 2000)
    docs_df = make_documents(
        [texts[i // 25] if i % 25 == 0 else "" for i in range(2500)]
    ).coalesce(1)
    leaks_df = search_index(docs_df.mapInArrow(count_rows, docs_df.schema), index)
    assert collect_multiset(leaks_df, "doc_id", "item_id") == Counter(
        (25 * texts.index(text), item_id) for item_id, text in rows
    )
    assert rows_read.value == 2500


def test_handles_edge_case_rows():
    rng = Random(4)
    item = random_text(rng, 20)
    texts = [
        None,
        "",
        "ok",
        f"{item} {item}",
        f"{item} {item}",
        f"{random_text(rng, 300_000)} {item}",
        item,
    ]
    docs_df = with_conflicting_columns(make_documents(texts, [0, 1, 2, 3, 3, 4, None]))
    benchmark_df = make_benchmark(item, item, None, "", "ok")
    assert collect_multiset(
        flag_contaminated(docs_df, benchmark_df.union(benchmark_df)),
        "doc_id",
        "n_items",
        "item_id",
        "first_word",
    ) == Counter(
        [(doc_id, 0, None, None) for doc_id in (0, 1, None)]
        + [(2, 1, 4, 0), (3, 2, 0, 0), (3, 2, 0, 0), (4, 2, 0, 300_000)]
    )
    assert (
        find_leaks(docs_df, make_benchmark()).isEmpty()
        and flag_contaminated(make_documents([]), benchmark_df).isEmpty()
    )


def test_sample_corpus_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    docs, items = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: any(item.text.lower() in doc.text.lower() for item in items)
        for doc in docs
    }
    assert (
        collect_by_key(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
