"""Rule-based license detection using only DataFrame operations.

Each text is tokenized once and checked against the rule keywords. Only rules whose keyword is present are evaluated,
so most documents skip the rule regexes entirely. Matches are word spans, and only these are shuffled.
A match is *suppressed* if it overlaps a higher-priority match or is contained in a match of the same priority.
Ties between identical spans go to the earlier rule.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.columns import constant_array, let, text_or_empty
from salesloom.llm.license_rules import RULES, Rule
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

# All non-alphanumeric ASCII characters are word separators.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
RULE_TYPE = "struct<rule: int, label: string, keyword: string, pattern: string, priority: int, score: double, base: boolean>"
# Rule fields copied onto each match, so tasks downstream of the scan do not need to load the rules and their patterns.
RULE_METADATA_FIELDS = ("rule", "label", "priority", "score", "base")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of the license matches for each input row.

    ``n_base`` counts base rule matches, including suppressed ones. ``first_word`` and ``last_word`` are their minimum
    and maximum zero-based start positions, or null if there are none. ``base_labels`` lists their labels, and
    ``labels`` also includes those of all unsuppressed matches; both are sorted and comma-separated. ``score`` is the
    highest confidence among unsuppressed matches, or 0.

    Null text is treated as empty, and long text is not truncated. Duplicate rows each get the same result, and IDs may
    be null or non-unique. Other columns are not read, and empty input returns no rows.
    """
    scanned = materialize(_match_rules(docs, rules), "license-scan")
    is_base = F.col("base")
    is_unsuppressed = ~F.col("suppressed")

    def collect_labels(condition: Column) -> Column:
        return F.concat_ws(
            ",", F.sort_array(F.collect_set(F.when(condition, F.col("label"))))
        )

    summary = summarize(
        _resolve_overlaps(scanned, rules),
        ["doc"],
        n_base=F.count_if(is_base),
        first_word=F.min(F.when(is_base, F.col("start"))),
        last_word=F.max(F.when(is_base, F.col("start"))),
        base_labels=collect_labels(is_base),
        labels=collect_labels(is_base | is_unsuppressed),
        score=F.max(F.when(is_unsuppressed, F.col("score"))),
    )
    joined = scanned.join(summary, "doc", "left").select(
        "doc.doc_id", "n_words", *summary.drop("doc").columns
    )
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per match: ``doc_id``, the ``rule`` index, its ``label`` and ``score``, the span from
    ``first_word`` to ``last_word``, and a ``suppressed`` flag. Matches from duplicate rows are reported once.
    """
    resolved = _resolve_overlaps(
        materialize(_match_rules(docs, rules), "license-scan"), rules
    )
    spans = resolved.select(
        "doc.doc_id", "rule", "label", "score", "suppressed", "start", "end"
    )
    return spans.withColumnsRenamed({"start": "first_word", "end": "last_word"})


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Return the rules, in order, as a constant array of structs with whole-word patterns."""
    rows = [
        rule._asdict() | {"rule": index, "pattern": rule.whole_words}
        for index, rule in enumerate(rules)
    ]
    return constant_array(rows, RULE_TYPE)


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return a ``doc`` key, ``n_words`` and an array of all rule ``matches`` for each row."""
    text, words = text_or_empty(), F.col("words")
    tokenized = project(
        docs,
        "text",
        doc=F.struct("doc_id", F.xxhash64(text).alias("version")),
        # Unicode lowercasing is much faster than translating only A-Z, and preserves word boundaries and keywords.
        words=F.regexp_extract_all(F.lower(text), F.lit(f"[^{SEPARATORS}]+"), 0),
    )

    def apply_candidate_rules(keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rule_table(rules), lambda rule: F.array_contains(keywords, rule["keyword"])
        )
        lowercased = F.translate(
            F.concat(F.lit(" "), text, F.lit(" ")),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
        normalized = F.regexp_replace(lowercased, f"[{SEPARATORS}]+", " ")
        matches_by_rule = let(
            normalized,
            lambda col: F.transform(
                candidate_rules, lambda rule: _find_match_spans(col, rule)
            ),
        )
        return F.when(F.size(keywords) > 0, F.flatten(F.array_compact(matches_by_rule)))

    keywords = F.array_intersect(
        words, constant_array(sorted({rule.keyword for rule in rules}), "string")
    )
    return project(
        tokenized,
        "doc",
        n_words=F.size(words).cast("long"),
        matches=let(keywords, apply_candidate_rules),
    )


def _find_match_spans(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's match spans in normalized, space-delimited text, or null if there are none.

    Each match is wrapped in brackets, which cannot occur in normalized text. Their word positions give the spans.
    """

    def extract_spans(marked_words: Column) -> Column:
        def find_positions(bracket: str) -> Column:
            positions = F.transform(
                marked_words,
                lambda word, i: F.when(word.contains(bracket), i.cast("long") - 1),
            )
            return F.array_compact(positions)

        def build_span(start: Column, end: Column) -> Column:
            return F.struct(
                *(rule[name].alias(name) for name in RULE_METADATA_FIELDS),
                start.alias("start"),
                end.alias("end"),
            )

        return F.zip_with(find_positions("["), find_positions("]"), build_span)

    marked_words = F.split(
        F.regexp_replace(normalized_text, rule["pattern"], F.lit(" $1[$2]")), " "
    )
    return F.when(
        F.regexp_like(normalized_text, rule["pattern"]),
        let(marked_words, extract_spans),
    )


def _resolve_overlaps(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode matches into rows with rule metadata and a ``suppressed`` flag, using two window passes per document."""
    matches = scanned.select("doc", F.inline("matches")).repartition("doc").distinct()
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")
    window = Window.partitionBy("doc").rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy(start, end.desc(), "rule")
    following = window.orderBy(start.desc(), end, F.desc("rule"))

    def is_suppressed(level: int) -> Column:
        within_same_priority = (
            F.max(F.when(priority == level, end)).over(preceding) >= end
        )
        overlaps_higher_before = (
            F.max(F.when(priority > level, end)).over(preceding) >= start
        )
        overlaps_higher_after = (
            F.min(F.when(priority > level, start)).over(following) <= end
        )
        return F.when(
            priority == level,
            within_same_priority | overlaps_higher_before | overlaps_higher_after,
        )

    priority_levels = sorted({rule.priority for rule in rules})
    return matches.withColumn(
        "suppressed", F.coalesce(*map(is_suppressed, priority_levels), F.lit(False))
    )
