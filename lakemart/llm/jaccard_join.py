"""Jaccard similarity join on word shingles, and near-duplicate removal.

Documents with identical shingle sets are deduplicated first. A Chosen Path search over the distinct sets generates
candidate pairs and clusters, and shingles are recomputed and compared exactly for those candidates only. There are
therefore no false positives, and the false negative rate is bounded by the search's configured miss probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import limit_arrow_batch_size, iter_text_batches
from lakemart.llm.chosen_path import PathSearch, minhash_signature
from lakemart.llm.corpus import doc_key
from lakemart.llm.crowds import count_cluster_links
from lakemart.llm.sieve import bloom_prefilter
from lakemart.llm.word_hashes import HashedWords
from lakemart.operators.graphs import connected_components_from_edges
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

SHINGLE_WORDS = 5

_SUMMARY_TYPE = pa.struct(
    {"digest": pa.binary(), "signature": pa.list_(pa.int32()), "sketch": pa.binary()}
)


def cluster_near_duplicates(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``search.threshold``.

    Returns one row per document: ``doc_id``; ``class_id``, the smallest id in its connected component; ``n_links``,
    the number of directly linked rows, including exact duplicates; and ``kept``, true for the smallest id.
    A text shorter than ``shingle_words`` words is a single shingle; a text that is null or has no words has no links.
    Identical rows count as duplicates of each other. Different texts with the same id share a cluster, and only one
    of them is used in comparisons. A null id is replaced by a surrogate key in ``class_id``. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", doc_key().alias("key"), "text")
    summarized = texts.withColumn("summary", _summarize_shingles("text", shingle_words))
    summaries = materialize(summarized.select("doc_id", "key", "summary.*"))
    distinct_sets = materialize(
        summaries.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("key").alias("set_id"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
            F.first("sketch").alias("sketch"),
        )
    )
    links = materialize(_verified_links(texts, distinct_sets, search, shingle_words))

    link_counts = per_key(links, ["set_id"], F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components_from_edges(links, "set_id", "reaches"), "set_id", "left"
    )
    by_digest = distinct_sets.select("digest", "set_id", "copies").join(
        components, "set_id", "left"
    )
    cluster_id = F.coalesce("component", "set_id", "key")
    return summaries.join(by_digest, "digest", "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        (cluster_id == F.col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_near_duplicates` cluster, with all its columns."""
    kept_keys = (
        cluster_near_duplicates(docs, search, shingle_words)
        .filter("kept")
        .select(F.col("class_id").alias("key"))
    )
    keyed_docs = docs.select(
        doc_key().alias("key"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_docs.join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key", "version"])
        .select("row.*")
    )


def _verified_links(
    texts: DataFrame, distinct_sets: DataFrame, search: PathSearch, shingle_words: int
) -> DataFrame:
    """Verify candidates and return ``set_id``, ``links`` and ``reaches`` rows, counting each link once per endpoint."""
    pairs, cluster_edges = search.candidates(distinct_sets)
    # Merge overlapping candidate clusters so that no pair is counted twice.
    components = connected_components_from_edges(cluster_edges, "one", "other")
    members = components.select(
        F.explode(F.array("one", "component")), "component"
    ).toDF("set_id", "crowd")
    clusters = materialize(members.distinct())

    candidate_ids = pairs.select(
        F.explode(F.array("one", "other")).alias("set_id")
    ).union(clusters.select("set_id"))
    candidate_texts = bloom_prefilter(
        texts.select(F.col("key").alias("set_id"), "text"), candidate_ids, "set_id"
    )
    shingled = candidate_texts.select(
        "set_id", _shingles("text", shingle_words).alias("shingles")
    )
    by_set_id = shingled.join(
        distinct_sets.select("set_id", "copies"), "set_id"
    ).groupBy("set_id")
    full_sets = materialize(
        by_set_id.agg(
            F.max("copies").alias("copies"), F.max("shingles").alias("shingles")
        )
    )

    threshold = Fraction(search.threshold).limit_denominator(10**6)
    return count_cluster_links(clusters, full_sets, threshold).union(
        _pair_links(_exclude_clustered_pairs(pairs, clusters), full_sets, threshold)
    )


def _exclude_clustered_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop pairs whose two sets belong to the same candidate cluster."""
    for side in ("one", "other"):
        pairs = pairs.join(clusters.toDF(side, f"{side}_crowd"), side, "left")
    return pairs.filter(
        F.coalesce(F.col("one_crowd") != F.col("other_crowd"), F.lit(True))
    ).select("one", "other")


def _pair_links(
    pairs: DataFrame, full_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            full_sets.toDF(side, f"{side}_copies", f"{side}_shingles"), side
        )
    overlap = F.size(F.array_intersect("one_shingles", "other_shingles")).cast("bigint")
    total_size = F.size("one_shingles").cast("bigint") + F.size("other_shingles")
    matches = pairs.filter(
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    endpoints = (
        F.struct(
            F.col(side).alias("set_id"),
            F.col(f"{opposite}_copies").alias("links"),
            F.col("one").alias("reaches"),
        )
        for side, opposite in (("one", "other"), ("other", "one"))
    )
    return matches.select(F.inline(F.array(*endpoints)))


def _summarize_shingles(text_col: str, shingle_words: int) -> Column:
    """Summarize each text's shingle set as a struct, or null if the set is empty.

    The struct holds a 128-bit ``digest``, a MinHash ``signature``, and a ``sketch`` of each signature value's low byte.
    """

    def summarize(shingles: np.ndarray) -> tuple | None:
        if not len(shingles):
            return None
        signature = minhash_signature(shingles)
        return (
            xxhash.xxh3_128_digest(shingles),
            signature,
            signature.astype(np.uint8).tobytes(),
        )

    @F.arrow_udf("digest binary, signature array<int>, sketch binary")
    def summarize_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(summarize, _shingle_sets(texts, shingle_words)), _SUMMARY_TYPE
        )

    return summarize_shingles(text_col)


def _shingles(text_col: str, shingle_words: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def list_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in _shingle_sets(texts, shingle_words)
            ],
            pa.list_(pa.int64()),
        )

    return list_shingles(text_col)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for batch in iter_text_batches(texts):
        yield from HashedWords.of(batch).shingle_sets(shingle_words)
