"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

Each set is represented by a MinHash signature, so two signatures match at a given position with probability equal to
the sets' Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples one or two positions and is
split recursively into child buckets of sets that share a token there. The sampling rate is chosen so that a pair at
the threshold shares slightly more than one child bucket on average. Such a pair therefore has a constant probability
of surviving a run of any depth, while much less similar pairs are eliminated.

Small buckets are compared by brute force. A large bucket of highly similar sets would barely shrink if split, so it is
emitted whole as a *dense cluster*. No bucket is truncated or dropped, and only small ones are collected into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import flat_bytes, flatten_lists
from lakemart.llm.sieve import bloom_prefilter
from lakemart.llm.word_hashes import splitmix64
from lakemart.operators.graphs import local_connected_components
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

SIGNATURE_TOKENS = 128

_PERMUTATIONS = (
    splitmix64(np.arange(SIGNATURE_TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
)
# Expected number of child buckets shared by a pair at the threshold.
_PAIR_GROWTH = 1.2
_DENSITY_SAMPLE_SIZE = 8
# Split a bucket only if its children will contain less than this fraction of its pairs in total.
_SHRINK_RATIO_THRESHOLD = 0.8
_MAX_LEVELS_PER_ROUND = 5
_SKETCH_BATCH_SIZE = 64
# In a small bucket, a pair whose sets both have more neighbors than this joins a dense cluster instead of being listed.
_MAX_LISTED_NEIGHBORS = 8


@dataclass(frozen=True)
class PathSearch:
    """Finds pairs at ``threshold`` similarity with probability ``recall``. Recall is higher for more similar pairs."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if not self._least_agreement():
            raise ValueError(
                f"signatures are too short to find pairs of similarity {self.threshold} with this recall"
            )

    def candidates(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs and dense-cluster edges, given ``set_id``, ``signature`` and ``sketch`` columns.

        Both results have the columns ``one`` and ``other``. A pair counts as found if it is listed, with ``one`` <
        ``other``, or if cluster edges connect its sets. All runs execute in parallel, each from its own root.
        """
        roots = sets.withColumn(
            "path", F.explode(F.sequence(F.lit(1), F.lit(self.runs_needed())))
        )
        small, edges = (
            reduce(DataFrame.union, dfs)
            for dfs in zip(*self._descend(roots, sets), strict=True)
        )
        pairs = self._brute_force(small, sets)
        return pairs.filter("NOT crowded").drop("crowded"), pairs.filter(
            "crowded"
        ).drop("crowded").union(edges)

    def runs_needed(self) -> int:
        """Return the number of runs needed to reach the target recall for pairs at the threshold."""
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        match_pmf = self._agreement_odds()
        base_samples, extra_sample_prob = divmod(self._places_sampled(), 1)
        # The survival probability decreases with each level towards a limit that holds for a run of any depth.
        survival_prob = np.ones_like(match_rate)
        for _ in range(1000):
            extinction_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - extinction_prob**base_samples * (
                1 - extra_sample_prob + extra_sample_prob * extinction_prob
            )
        survival_prob[: self._least_agreement()] = 0
        return next(
            runs
            for runs in count(1)
            if match_pmf @ (1 - (1 - survival_prob) ** runs) >= self.recall
        )

    def _places_sampled(self) -> float:
        """Return the mean number of signature positions sampled per bucket.

        This must also suffice for pairs with the minimum match count, or no number of runs would reach the recall.
        """
        return max(
            _PAIR_GROWTH / self.threshold, SIGNATURE_TOKENS / self._least_agreement()
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching positions for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _least_agreement(self) -> int:
        """Return the minimum match count for a candidate pair. This cutoff uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(self._agreement_odds().cumsum(), (1 - self.recall) / 10)
        )

    def _descend(
        self, roots: DataFrame, sets: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split until no buckets remain, yielding each round's small buckets (``path``, ``set_id``) and cluster edges."""
        signatures = sets.select("set_id", "signature")
        children = self._split(roots, F.lit(1))
        while True:
            sizes = per_key(children, ["path"], F.count("*").alias("size")).filter(
                F.col("size") > 1
            )
            buckets = materialize(children.join(sizes, "path"))
            small = buckets.filter(F.col("size") <= self.small_bucket).drop("size")
            large = buckets.filter(F.col("size") > self.small_bucket)
            if not large.count():
                yield small, large.select("set_id", "set_id")
                return
            is_dense = (
                F.col("similarity") * self._places_sampled() >= _SHRINK_RATIO_THRESHOLD
            )
            scored = large.join(
                materialize(_mean_similarities(large, signatures)), "path"
            )
            yield small, scored.filter(is_dense).select("set_id", "some_member")

            # Each level keeps a fraction of about sqrt(similarity) in the largest child. Aim well below small_bucket.
            size_ratio = 4 * F.col("size") / self.small_bucket
            levels = F.ceil(
                -2
                * F.log(size_ratio)
                / F.log(F.greatest("similarity", F.lit(1 / SIGNATURE_TOKENS)))
            )
            to_split = scored.filter(~is_dense).join(
                bloom_prefilter(signatures, large, "set_id"), "set_id"
            )
            children = materialize(
                self._split(to_split, F.least(levels, F.lit(_MAX_LEVELS_PER_ROUND)))
            )

    def _split(self, buckets: DataFrame, levels: Column) -> DataFrame:
        """Split buckets ``levels`` deep. Random choices are hashes of the path, so rows are processed independently."""

        def expand_path(path: Column) -> Column:
            def hash_child_path(sample_index: Column) -> Column:
                position = F.pmod(
                    F.xxhash64(path, sample_index), F.lit(SIGNATURE_TOKENS)
                )
                return F.xxhash64(path, sample_index, F.col("signature")[position])

            uniform = F.pmod(F.xxhash64(path), F.lit(2**20)) / 2**20
            return F.transform(
                F.sequence(F.lit(1), F.floor(uniform + self._places_sampled())),
                hash_child_path,
            )

        steps = F.sequence(F.lit(1), levels)
        initial_paths = F.array(F.col("path").cast("bigint"))
        paths = F.aggregate(
            steps,
            initial_paths,
            lambda parents, _: F.flatten(F.transform(parents, expand_path)),
        )
        # The array is never empty, but with a plain explode Spark would evaluate it twice to check.
        return buckets.withColumn("paths", paths).select(
            F.explode_outer("paths").alias("path"), "set_id"
        )

    def _brute_force(self, small_buckets: DataFrame, sets: DataFrame) -> DataFrame:
        members = small_buckets.join(sets.select("set_id", "sketch"), "set_id")
        buckets = members.groupBy("path").agg(
            F.sort_array(F.collect_list(F.struct("set_id", "sketch"))).alias("all")
        )
        compare = partial(_compare_buckets, least_agreement=self._least_agreement())
        bucket_arrays = buckets.select("all.set_id", "all.sketch")
        return materialize(
            bucket_arrays.mapInArrow(
                compare, "one bigint, other bigint, crowded boolean"
            ).distinct()
        )


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of 64-bit hashes. The low 32 bits set the order; the high 32 bits are the token."""
    low_bits = shingles.astype(np.uint32)
    num_blocks = min(len(shingles) // 2**14 + 1, SIGNATURE_TOKENS)
    argmins = [
        np.outer(factors, low_bits).argmin(axis=1)
        for factors in np.array_split(_PERMUTATIONS, num_blocks)
    ]
    return (shingles[np.concatenate(argmins)] >> np.uint64(32)).astype(np.int32)


def _mean_similarities(buckets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each bucket's representative (``some_member``) and sampled mean ``similarity``.

    The estimate is used only to guide the search.
    """

    def count_matches(left: Column, right: Column) -> Column:
        return F.size(
            F.filter(
                F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
            )
        )

    sample_ids = (
        F.min_by("set_id", F.xxhash64("path", "set_id", F.lit(i)))
        for i in range(_DENSITY_SAMPLE_SIZE)
    )
    sampled = materialize(
        buckets.groupBy("path").agg(
            F.posexplode(F.array(*sample_ids)).alias("draw", "set_id")
        )
    )
    ordered = F.sort_array(F.collect_list(F.struct("draw", "signature")))[
        "signature"
    ].alias("drawn")
    grouped = (
        sampled.join(signatures, "set_id")
        .groupBy("path")
        .agg(ordered, F.min("set_id").alias("some_member"))
    )
    matches = sum(
        count_matches(*pair)
        for pair in pairwise(F.col("drawn")[i] for i in range(_DENSITY_SAMPLE_SIZE))
    )
    return grouped.withColumn(
        "similarity", matches / ((_DENSITY_SAMPLE_SIZE - 1) * SIGNATURE_TOKENS)
    ).drop("drawn")


def _compare_buckets(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's candidate pairs. Within a dense cluster, link each member to the smallest set id instead."""
    for batch in batches:
        set_ids, offsets = flatten_lists(batch["set_id"])
        sketches = flat_bytes(batch["sketch"].flatten())[0].reshape(
            -1, SIGNATURE_TOKENS
        )
        pairs = [np.empty((3, 0), np.int64)]
        for start, stop in pairwise(offsets.tolist()):
            members, bucket = set_ids[start:stop], sketches[start:stop]
            blocks = (
                bucket[i : i + _SKETCH_BATCH_SIZE]
                for i in range(0, len(bucket), _SKETCH_BATCH_SIZE)
            )
            match_counts = np.concatenate(
                [
                    (block[:, None] == bucket).sum(axis=2, dtype=np.uint8)
                    for block in blocks
                ]
            )
            is_similar = match_counts >= least_agreement
            if np.count_nonzero(is_similar) == len(members):
                continue
            left, right = np.nonzero(is_similar & (members[:, None] < members))
            is_dense = is_similar.sum(axis=1) > _MAX_LISTED_NEIGHBORS + 1
            is_listed = ~(is_dense[left] & is_dense[right])
            pairs.append(
                np.array([members[left], members[right], np.zeros_like(left)])[
                    :, is_listed
                ]
            )
            if is_dense.any():
                components = local_connected_components(
                    left[~is_listed], right[~is_listed], len(members)
                )
                pairs.append(
                    np.array([members, members[components], np.ones_like(members)])[
                        :, is_dense
                    ]
                )
        left, right, is_dense = np.concatenate(pairs, axis=1)
        yield pa.record_batch(
            {"one": left, "other": right, "crowded": is_dense.astype(bool)}
        )
