"""Tests that the Chosen Path similarity join finds the same clusters and links as an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakemart.llm.chosen_path import PathSearch, minhash_signature
from lakemart.llm.corpus import read_corpus_table
from lakemart.llm.crowds import count_cluster_links
from lakemart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from lakemart.llm.word_hashes import HashedWords
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    tokenize_words,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold: Fraction
) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def brute_force_clusters(rows, threshold: Fraction = Fraction(4, 5)) -> list[tuple]:
    pairs = find_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in rows}, threshold
    )
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    while unmerged_pairs := [
        (a, b) for a, b in pairs if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_pairs:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    return sorted(
        (
            doc_id,
            cluster_ids[doc_id],
            link_counts[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in cluster_ids
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return a near-threshold cluster, an edit chain, templated pages, similar pairs, duplicates and edge cases."""
    rng = random.Random(5)
    original = generate_text(rng, 150)
    template = generate_text(rng, 40)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(edited(rng, chain[-1], 1))
    texts = [edited(rng, original, rng.randrange(4)) for _ in range(150)] + chain
    texts += [f"{template} {generate_text(rng, 50)}" for _ in range(60)]
    for text in [generate_text(rng, 95) for _ in range(40)]:
        texts += [text, edited(rng, text, 2)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE!", "one two", original.upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("threshold", "small_bucket"), [("0.8", 256), ("0.8", 20), ("0.5", 100)]
)
def test_clusters_and_links_match_brute_force(spark, rows, threshold, small_bucket):
    search = PathSearch(float(threshold), small_bucket=small_bucket)
    assert to_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), search)
    ) == brute_force_clusters(rows, Fraction(threshold))


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    assert to_sorted_rows(cluster_near_duplicates(docs)) == brute_force_clusters(
        to_sorted_rows(docs.select("doc_id", "text"))
    )


def test_meets_recall_at_threshold_and_never_links_pairs_below_it(spark):
    def make_text(pair_id: int, num_words: int) -> str:
        return " ".join(f"w{pair_id}x{pos}" for pos in range(num_words))

    # A 54-word text has 50 shingles. Its 44-word prefix shares 40 of them, and its 43-word prefix shares 39.
    texts = [
        make_text(pair_id, num_words)
        for pair_id in range(1000)
        for num_words in (54, 44 - pair_id % 2)
    ]
    duplicates_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), PathSearch(recall=0.99)
    ).filter("NOT kept")
    remainders = Counter(
        doc_id % 4 for (doc_id,) in to_sorted_rows(duplicates_df.select("doc_id"))
    )
    assert remainders.keys() == {1} and remainders[1] >= 0.99 * 500


def test_null_id_row_is_kept_unless_it_duplicates_row_with_id(spark):
    rng = random.Random(6)
    duplicate_text = generate_text(rng, 100)
    unique_text = generate_text(rng, 100)
    docs = documents(
        spark,
        [
            (None, edited(rng, duplicate_text, 1)),
            (7, duplicate_text),
            (7, duplicate_text),
            (None, unique_text),
        ],
    )
    assert to_sorted_rows(drop_near_duplicates(docs).select("doc_id", "text")) == [
        (None, unique_text),
        (7, duplicate_text),
    ]


def find_links_in_single_group(spark, shingle_sets: dict[int, set], block_size: int):
    rows = [
        (set_id, 1, sorted(shingle_set)) for set_id, shingle_set in shingle_sets.items()
    ]
    df = create_local_dataframe(
        spark, rows, "set_id bigint, copies bigint, shingles array<bigint>"
    )
    return count_cluster_links(
        df.selectExpr("set_id", "0L AS crowd"), df, Fraction(4, 5), block_size
    )


def test_tiled_comparison_counts_each_link_once(spark, monkeypatch):
    monkeypatch.setattr("lakemart.llm.crowds._MEMBERS_AT_ONCE", 5)
    monkeypatch.setattr("lakemart.llm.crowds._COLUMNS_AT_ONCE", 7)
    rng = random.Random(7)
    shingle_sets = {
        set_id: set(range(60)) ^ set(rng.sample(range(80), rng.randrange(14)))
        for set_id in range(90)
    }
    link_counts_df = (
        find_links_in_single_group(spark, shingle_sets, 16)
        .groupBy("set_id")
        .sum("links")
        .filter("`sum(links)` > 0")
    )
    assert dict(to_sorted_rows(link_counts_df)) == Counter(
        set_id
        for pair in find_similar_pairs(shingle_sets, Fraction(4, 5))
        for set_id in pair
    )


def test_dense_cluster_skips_tiling_and_emits_one_row_per_set(spark):
    links_df = find_links_in_single_group(
        spark, {set_id: {*range(100), 1000 + set_id} for set_id in range(5000)}, 16
    )
    assert to_sorted_rows(links_df) == [(set_id, 4999, 0) for set_id in range(5000)]


def test_higher_recall_needs_more_runs_and_unreachable_recall_raises():
    assert (
        1
        == PathSearch(1.0).runs_needed()
        < PathSearch(recall=0.9).runs_needed()
        < PathSearch().runs_needed()
    )
    with pytest.raises(ValueError, match="too short"):
        PathSearch(0.01)


def test_minhash_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(8).integers(2**64, size=(300, 100), dtype=np.uint64)
    estimates = np.array(
        [
            (minhash_signature(row[:90]) == minhash_signature(row[10:])).mean()
            for row in hashes
        ]
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01) and estimates.std() < 0.04


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        "abcdefghi abcdefghj x y z",
        "abcdefghj abcdefghi x y z",
        "Abcdefghi, abcdefghj-x y\nz",
        "a " * 7,
        "a",
        "",
    ]
    hash_sets = [
        set(hashes) for hashes in HashedWords.of(pa.array(texts)).shingle_sets(5)
    ]
    assert [[len(left & right) for left in hash_sets] for right in hash_sets] == [
        [len(shingles(left) & shingles(right)) for left in texts] for right in texts
    ]
