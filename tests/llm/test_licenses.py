"""Tests for license detection rules: keyword prefilters, match positions and overlap resolution."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from lakemart.llm.license_rules import RULES, Priority, Rule
from lakemart.llm.licenses import find_licenses, summarize_licenses
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, tokenize_words


def generate_matching_texts(rule: Rule) -> set[str]:
    texts = set()

    @settings(
        max_examples=6,
        database=None,
        derandomize=True,
        deadline=None,
        phases=[Phase.generate],
    )
    @given(
        st.from_regex(
            rule.pattern.replace(r"\S+", "word").replace(r"\d", "[0-9]"), fullmatch=True
        )
    )
    def collect_example(text: str) -> None:
        texts.add(text)

    collect_example()
    return texts


@pytest.fixture(scope="module")
def examples() -> dict[Rule, set[str]]:
    return {rule: generate_matching_texts(rule) for rule in RULES}


def brute_force_detections(text: str) -> list[tuple]:
    """Apply every rule without its keyword prefilter, then resolve overlaps by comparing all pairs of detections."""
    normalized = f" {' '.join(tokenize_words(text))} "
    detections = [
        (
            rule_index,
            rule,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(detection, other) -> bool:
        (rule_index, rule, first, last), (
            other_rule_index,
            other_rule,
            other_first,
            other_last,
        ) = (detection, other)
        if rule.priority != other_rule.priority:
            return (
                rule.priority > other_rule.priority
                and first <= other_last
                and other_first <= last
            )
        return other_last <= last and (first, -last, rule_index) < (
            other_first,
            -other_last,
            other_rule_index,
        )

    unsuppressed = (
        detection
        for detection in detections
        if not any(suppresses(other, detection) for other in detections)
    )
    return [
        (rule.label, first, last)
        for _, rule, first, last in unsuppressed
        if rule.priority < Priority.DENIAL
    ]


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len(examples) == len(RULES) > 300
    assert [
        text
        for rule, texts in examples.items()
        for text in texts
        if rule.keyword not in text.split()
    ] == []


def test_detections_match_brute_force(spark, examples):
    phrases = sorted(text for texts in examples.values() for text in texts)
    rng = random.Random(4)
    texts = [
        *phrases,
        *(", ".join(rng.choices(phrases, k=12)) for _ in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    expected = Counter(
        (doc_id, *detection)
        for doc_id, text in enumerate(texts)
        for detection in brute_force_detections(text)
    )
    assert (
        Counter(
            to_sorted_rows(
                find_licenses(documents(spark, enumerate(texts))).drop("confidence")
            )
        )
        == expected
    )


def test_summaries_match_known_cases(spark):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": (
            8,
            1,
            2,
            2,
            ["cc-by"],
            ["cc-by", "cc-by-nc-sa"],
            0.8,
        ),
        "GNU Lesser General Public License": (5, 0, None, None, [], ["lgpl"], 0.6),
        "MIT\nLicense, or Apache License 2.0": (
            7,
            2,
            0,
            3,
            ["apache", "mit"],
            ["apache", "apache-2.0", "mit"],
            0.8,
        ),
        "It is not licensed under the GPL v3.": (8, 0, None, None, [], [], 0.0),
        "summit license, mit licenseé, cc bye": (6, 0, None, None, [], [], 0.0),
        "cc by " * 20_000: (40_000, 20_000, 0, 39_998, ["cc-by"], ["cc-by"], 0.6),
        None: (0, 0, None, None, [], [], 0.0),
    }
    summaries_df = summarize_licenses(documents(spark, enumerate(cases)))
    assert to_sorted_rows(summaries_df) == [
        (doc_id, *summary) for doc_id, summary in enumerate(cases.values())
    ]


def test_duplicate_rows_and_null_ids_are_summarized_independently(spark):
    docs = documents(
        spark,
        [
            (1, "mit license"),
            (1, "mit license"),
            (None, "cc by cc by"),
            (None, "nothing"),
        ],
    )
    summaries_df = summarize_licenses(docs).select(
        "doc_id", "n_words", "n_base", "score"
    )
    assert to_sorted_rows(summaries_df) == [
        (None, 1, 0, 0.0),
        (None, 4, 2, 0.6),
        (1, 2, 1, 0.6),
        (1, 2, 1, 0.6),
    ]
