"""Tests for phrase and proximity search against a brute-force scan, and for the contamination rule on known cases."""

from __future__ import annotations

import random

import pytest

from lakemart.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
)
from lakemart.llm.positional_index import PositionalIndex
from lakemart.llm.sieve import bloom_prefilter
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_words,
    with_conflicting_columns,
)


def brute_force_phrase_match(words: list[str], terms: list[str], slop: int):
    for start in (pos for pos, word in enumerate(words) if terms and word == terms[0]):
        remaining = iter(range(start, min(start + len(terms) + slop, len(words))))
        positions = [
            next((pos for pos in remaining if words[pos] == term), None)
            for term in terms
        ]
        if None not in positions:
            yield start, positions[-1]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(12)
    return [
        *(" ".join(rng.choices("aaaabbcD", k=rng.randrange(60))) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory) -> PositionalIndex:
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(documents(spark, enumerate(texts)), index_dir)
    return PositionalIndex.open(spark, index_dir)


def test_index_reports_document_lengths(index, texts):
    lengths = [(doc_id, len(tokenize_words(text))) for doc_id, text in enumerate(texts)]
    assert to_sorted_rows(index.lengths()) == [row for row in lengths if row[1]]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(spark, index, texts, slop):
    rng = random.Random(13)
    phrases = [rng.choices("aabcd", k=rng.randrange(7)) for _ in range(30)]
    phrases += [["É", "é"], ["é", "é"], ["a", "absent"]]
    matches_df = index.search(
        create_local_dataframe(
            spark, enumerate(phrases), "phrase_id int, terms array<string>"
        ),
        slop,
    )
    assert to_sorted_rows(matches_df) == [
        (phrase_id, doc_id, *span)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for span in brute_force_phrase_match(tokenize_words(text), terms, slop)
    ]


def numbers(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, numbers(0, 20))] * 2 + [
        (2, numbers(7, 20)),
        (3, "Short item"),
        (4, None),
        (None, "unnamed"),
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string")
    )


def test_contamination_metrics_match_known_cases(spark, benchmark):
    cases = {
        numbers(0, 12): (12, 0, [], False),
        numbers(2, 17).upper(): (15, 15, [1], True),
        f"{numbers(0, 20)}, {numbers(7, 20)}": (33, 33, [1, 2], True),
        f"{numbers(0, 13)} {numbers(100, 347)}": (260, 13, [1], True),
        f"{numbers(0, 13)} {numbers(100, 348)}": (261, 13, [1], False),
        "a short-item, unnamed": (4, 3, [3], True),
        None: (0, 0, [], False),
    }
    metrics_df = measure_contamination(documents(spark, enumerate(cases)), benchmark)
    assert to_sorted_rows(metrics_df) == [
        (doc_id, *expected) for doc_id, expected in enumerate(cases.values())
    ]


def test_slop_matches_passage_with_inserted_words(spark, benchmark):
    docs = documents(spark, [(1, f"{numbers(0, 6)} um er {numbers(6, 13)}")])
    assert [
        drop_contaminated(docs, benchmark, ContaminationRule(slop=slop)).count()
        for slop in (1, 2)
    ] == [1, 0]


def test_null_ids_and_duplicate_rows_are_measured_independently(spark, benchmark):
    docs = documents(
        spark,
        [(None, "short item"), (None, "clean"), (5, "short item"), (5, "short item")],
    )
    metrics_df = measure_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit"
    )
    assert to_sorted_rows(metrics_df) == [
        (None, 1, 0),
        (None, 2, 2),
        (5, 2, 2),
        (5, 2, 2),
    ]


@pytest.mark.parametrize("width", ["int", "bigint"])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark, width):
    filtered_df = bloom_prefilter(
        spark.range(300_000),
        spark.range(0, 300_000, 3).selectExpr(f"{width}(id) AS id"),
        "id",
    )
    assert (
        filtered_df.filter("id % 3 = 0").count() == 100_000
        and filtered_df.count() < 101_000
    )
