from collections import Counter
from random import Random

import pytest

from salesloom.llm import joins, queries
from salesloom.llm.line_dedup import SHORT_CHARS, dedup_lines, remove_duplicate_lines
from tests.llm.corpus import (
    make_documents,
    edit_distance,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key


def is_near_duplicate(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    if max_edits == 1:
        return max(len(left), len(right)) <= 1
    return edit_distance(left, right) <= max_edits


def brute_force_line_dedup(texts, max_edits, min_chars):
    def is_duplicate(line, other):
        return (
            line == other
            or min(len(line), len(other)) >= min_chars
            and is_near_duplicate(line, other, max_edits)
        )

    seen_lines, deduped_texts = set(), {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


def add_typos(rng, line, n_edits):
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randint(0, len(line)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        line = (
            line[:position]
            + rng.choice("abé😀") * n_added
            + line[position + n_removed :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "lengths"),
    [
        (0, [3, 20]),
        (
            1,
            [
                1,
                2,
                3,
                4,
                5,
                6,
                9,
                40,
                *range(SHORT_CHARS * 2 - 50, SHORT_CHARS * 2 - 43),
                1500,
            ],
        ),
        (2, [1, 2, 4, 6, 9, 30]),
    ],
)
@pytest.mark.parametrize("min_chars", [1, 5])
def test_line_dedup_matches_brute_force(max_edits, lengths, min_chars):
    rng = Random(max_edits)
    originals = ["".join(rng.choices("abé😀", k=length)) for length in lengths * 2]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randint(0, max_edits + 1))
        for _ in range(300)
    ]
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    deduped_df = dedup_lines(make_documents(texts), max_edits, min_near_chars=min_chars)
    assert collect_by_key(deduped_df, "doc_id", "text") == brute_force_line_dedup(
        texts, max_edits, min_chars
    )
    assert not uses_python_udf(deduped_df)


def test_verifies_shared_variant_candidates_and_matches_against_removed_lines():
    texts = [
        "the page number is ab",
        "the page number is ba",
        "the page number is 1b",
        "the page number is 12",
    ]
    assert collect_by_key(
        dedup_lines(make_documents(texts)), "doc_id", "n_removed"
    ) == {0: 0, 1: 0, 2: 1, 3: 1}


def test_removes_short_near_duplicates_unless_min_near_chars_is_set():
    docs_df = make_documents(["Page 1 of 10\na", "Page 2 of 10\nb"])
    assert collect_by_key(dedup_lines(docs_df), "doc_id", "n_removed") == {0: 0, 1: 2}
    assert collect_by_key(
        dedup_lines(docs_df, min_near_chars=16), "doc_id", "n_removed"
    ) == {0: 0, 1: 0}


def test_handles_edge_case_rows():
    long_text = random_text(Random(0), 8_000)
    texts = [
        None,
        "",
        "a\n\n \na\nbb\n",
        "a\n\n \na\nbb\n",
        "bb",
        "first",
        "first\nsecond",
        long_text,
        f"{long_text}!",
    ]
    docs_df = with_conflicting_columns(
        make_documents(texts, [0, 1, 2, 2, 3, None, 4, 5, 6])
    )
    deduped_df = dedup_lines(docs_df)
    assert collect_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(
        [
            (0, None, 0, 0),
            (1, "", 1, 0),
            *[(2, "a\n\n \nbb\n", 6, 1)] * 2,
            (3, "", 1, 1),
        ]
        + [
            (None, "first", 1, 0),
            (4, "second", 2, 1),
            (5, long_text, 1, 0),
            (6, "", 1, 1),
        ]
    )
    assert set(collect_multiset(deduped_df, "doc", "staying", "rebuilt", "line")) == {
        ("theirs",) * 4
    }
    assert dedup_lines(make_documents([])).isEmpty()


def test_finds_near_duplicates_for_duplicate_or_null_ids_without_broadcast(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    texts = [
        "this is page number 1",
        "a\nthis is page number 2",
        "this is page number 3\nbb",
    ]
    deduped_df = dedup_lines(make_documents([*texts, texts[2]], [None, 7, 7, 7]))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(None, texts[0]), (7, "a"), (7, "bb"), (7, "bb")]
    )


def test_handles_lines_with_thousands_of_exact_or_near_duplicates(as_if_large):
    texts = [
        f"Visitor number {chr(0x4E00 + i)} of today\nHome | About" for i in range(3000)
    ]
    deduped_df = remove_duplicate_lines(make_documents([*texts, None, " \n"]))
    assert deduped_df.columns == ["doc_id", "text"] and collect_multiset(
        deduped_df
    ) == Counter([(0, texts[0])])


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in queries.read_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    deduped_df = queries.deduplicated_lines(spark, data_dir).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == list(
        brute_force_line_dedup(texts, 1, 1).values()
    )
