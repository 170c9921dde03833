"""Tests that sort-based exact deduplication matches a brute-force reference regardless of range boundaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lakemart.llm.content_sort import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sample_range_boundaries,
    with_range_partition,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_duplicates(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return Counter(
        (
            doc_id,
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows: a third duplicate one text, and another third have it as a prefix."""
    rng = random.Random(3)
    hot_text = generate_text(rng, 30)
    texts = [hot_text + " " * rng.randrange(3) for _ in range(400)]
    texts += [f"{hot_text} {i % 390}" for i in range(400)]
    texts += [generate_text(rng, rng.randrange(3)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a b", "a\x0b\x0cb", "ab", "Ab"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, hot_text),
        (None, "alone"),
        (5000, "twice"),
        (5000, "twice"),
        (5000, "same id"),
    ]


@pytest.mark.parametrize("ranges", [1, 4, 25])
def test_duplicate_groups_match_brute_force(spark, rows, ranges):
    assert Counter(
        to_sorted_rows(find_exact_duplicates(documents(spark, rows), ranges))
    ) == brute_force_duplicates(rows)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, [(1, "ab"), (2, "a b"), (3, "ab\n"), (4, None), (5, "")])
    assert to_sorted_rows(drop_exact_duplicates(docs, 4)) == to_sorted_rows(
        docs.filter("doc_id IN (2, 4)")
    )


def test_duplicates_and_common_prefixes_do_not_skew_partitions(spark, rows):
    docs = documents(spark, rows).select("doc_id", "text")
    sizes = [
        size
        for _, size in to_sorted_rows(
            with_range_partition(docs, sample_range_boundaries(docs, 20))
            .groupBy("range")
            .count()
        )
    ]
    assert len(sizes) == 20 and max(sizes) < 1.5 * len(rows) / 20
