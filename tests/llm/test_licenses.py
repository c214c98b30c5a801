import re
from collections import Counter
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import queries
from salesloom.llm.license_rules import BASE_PHRASES, RULES
from salesloom.llm.licenses import detect_licenses, scan_licenses
from tests.llm.corpus import (
    ASCII_LOWER,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PATTERNS = [re.compile(rule.whole_words) for rule in RULES]
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa-4.0",
    "Photo: CC BY-SA. Text: CC BY.": "cc-by,cc-by-sa",
    "the GNU Lesser General Public License": "lgpl",
    "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "the GNU Affero General Public License v3": "agpl-3.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "SPDX-License-Identifier: Homemade": "unknown-license",
    "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
    "SPDX-License-Identifier: MIT OR MIT-0": "mit,mit-0",
    "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) AND ISC": "bsd-3-clause,gpl-2.0-or-later,isc",
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR Zlib": "apache-2,llvm-exception,zlib",
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "classpath-exception-2.0,gpl-2.0",
    "SPDX-License-Identifier: ISC\n2024, written at Harvard and MIT": "isc",
    "License: Apache 2.0": "apache-2",
    "An Apache 2.0 licensed library": "apache-2",
    "We ran Apache 2.0 on the server, and Apache 1.1 before that.": "",
    "Send a cc by Friday. She studied at MIT. They won in the EPL 2-0. An artistic 2.0 of the city.": "",
    "This is not licensed under the GPLv3.": "",
    "Tous droits réservés.": "all-rights-reserved",
    "Er kam mit dem Zug. The general public has a driving license.": "",
}


def test_most_specific_rule_determines_license_label():
    scanned_df = scan_licenses(make_documents(NOTICES))
    assert collect_by_key(scanned_df, "doc_id", "labels") == dict(
        enumerate(NOTICES.values())
    )
    assert all(
        bool(labels) == (0 < score <= 1)
        for labels, score in collect_multiset(scanned_df, "labels", "score")
    )
    assert not uses_python_udf(scanned_df)


def test_spans_flag_suppressed_matches():
    spans_df = detect_licenses(make_documents(["Photo CC BY-ND 3.0 or text cc-by."]))
    assert collect_multiset(
        spans_df, "label", "first_word", "last_word", "suppressed"
    ) == Counter(
        [
            ("cc-by-nd-3.0", 1, 5, False),
            ("cc-by-nd", 1, 3, True),
            ("cc-by", 1, 2, True),
            ("cc-by", 8, 9, False),
        ]
    )


def test_base_phrase_detection_matches_brute_force():
    rng = Random(0)
    parts = [
        "under the",
        "MIT",
        "license",
        "mit license",
        "Apache License",
        "version",
        "2",
        "20",
    ]
    parts += ["cc by", "NC", "é", "İ"]
    parts += [phrase for _, _, phrase in BASE_PHRASES]
    separators = [" ", "-", ",\n", "_", "", "\xa0"]
    texts = [
        "".join(part + rng.choice(separators) for part in rng.choices(parts, k=12))
        for _ in range(300)
    ]

    def compute_expected(text):
        words = re.findall(WORD, text.translate(ASCII_LOWER))
        phrases = [(label, phrase.split()) for label, _, phrase in BASE_PHRASES]
        starts = range(len(words))
        label_by_start = {
            start: label
            for label, phrase in phrases
            for start in starts
            if words[start : start + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(label_by_start.values())))
        return (
            len(words),
            len(label_by_start),
            min(label_by_start, default=None),
            max(label_by_start, default=None),
            labels,
        )

    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert collect_by_key(
        scan_licenses(make_documents(texts)), "doc_id", *columns
    ) == dict(enumerate(map(compute_expected, texts)))


def brute_force_detections(text):
    """Apply every rule and flag suppressed matches by pairwise comparison."""
    normalized = f" {' '.join(re.findall(WORD, text.translate(ASCII_LOWER)))} "
    spans = [
        (
            rule_id,
            normalized.count(" ", 0, match.start(2)) - 1,
            normalized.count(" ", 0, match.end(2)) - 1,
        )
        for rule_id, pattern in enumerate(PATTERNS)
        for match in pattern.finditer(normalized)
    ]

    def suppresses(rule_id, start, end, other_rule_id, other_start, other_end):
        if RULES[rule_id].priority != RULES[other_rule_id].priority:
            return (
                RULES[rule_id].priority > RULES[other_rule_id].priority
                and start <= other_end
                and other_start <= end
            )
        return (
            rule_id < other_rule_id
            if (start, end) == (other_start, other_end)
            else start <= other_start and other_end <= end
        )

    return [
        (*span, any(suppresses(*other, *span) for other in spans)) for span in spans
    ]


def test_keyword_prefilter_and_suppression_match_brute_force():
    rng = Random(1)
    parts = [
        *NOTICES,
        "not licensed under the",
        "compatible with",
        "version 2",
        "or later",
        "License",
        "4.0",
    ]
    texts = [" ".join(rng.choices(parts, k=6)) for _ in range(200)]
    actual = collect_multiset(
        detect_licenses(make_documents(texts)),
        "doc_id",
        "rule",
        "first_word",
        "last_word",
        "suppressed",
    )
    assert actual == Counter(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force_detections(text)
    )


def test_sample_corpus_matches_brute_force(spark, data_root):
    def compute_expected_labels(text):
        labels = {
            RULES[rule_id].label
            for rule_id, _, _, suppressed in brute_force_detections(text)
            if RULES[rule_id].base or not suppressed
        }
        return ",".join(sorted(filter(None, labels)))

    data_dir = str(data_root / "sf0.001")
    expected = {
        doc.doc_id: compute_expected_labels(doc.text)
        for doc in queries.read_table(spark, data_dir, "documents").collect()
    }
    assert (
        collect_by_key(queries.license_scan(spark, data_dir), "doc_id", "labels")
        == expected
    )


def test_handles_edge_case_rows():
    texts = [
        None,
        "",
        "cc by nc",
        "cc by nc",
        "other text",
        "cc by nc",
        "x cc by nc " * 20_000,
    ]
    docs_df = with_conflicting_columns(make_documents(texts, [0, 1, 2, 2, 2, None, 3]))
    no_match_fields = (0, None, None, "", "", 0.0)
    match_fields = ("cc-by-nc", "cc-by-nc", 0.8)
    assert collect_multiset(scan_licenses(docs_df)) == Counter(
        [
            (0, 0, *no_match_fields),
            (1, 0, *no_match_fields),
            (2, 2, *no_match_fields),
            *[(2, 3, 1, 0, 0, *match_fields)] * 2,
        ]
        + [
            (None, 3, 1, 0, 0, *match_fields),
            (3, 80_000, 20_000, 1, 79_997, *match_fields),
        ]
    )
    assert scan_licenses(make_documents([])).isEmpty()


@settings(max_examples=1000, deadline=None)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    assert rule.keyword in data.draw(
        st.from_regex(rule.context + rule.pattern, fullmatch=True)
    ).split(" ")
