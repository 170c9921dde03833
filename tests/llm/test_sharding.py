"""Tests for tree-based bin packing against a linear-scan reference, and for shard assignment invariants."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemart.llm.best_fit import pack, pack_evenly
from lakemart.llm.jobs import SHARDS, balanced_shards
from lakemart.llm.sharding import assign_shards, write_shards
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows, settings


@given(st.lists(st.integers(0, 120), max_size=200), st.integers(1, 100))
def test_best_fit_packing_matches_linear_scan(sizes, capacity):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            (remaining, bin_id)
            for bin_id, remaining in enumerate(free_space)
            if remaining >= sizes[item]
        ]
        expected[item] = min(candidate_bins)[1] if candidate_bins else len(free_space)
        free_space += [] if candidate_bins else [capacity]
        free_space[expected[item]] -= sizes[item]
    assert dict(enumerate(pack(np.array(sizes, int), capacity))) == expected


def test_tree_stays_balanced_for_sorted_input():
    assert pack(np.arange(30_001, 50_001), 60_000).max() == 19_999


def test_even_packing_finds_split_missed_by_greedy_assignment():
    sizes = np.array([3, 3, 2, 2, 2])
    assert np.bincount(pack_evenly(sizes, 2), sizes).tolist() == [6, 6]


@given(st.lists(st.integers(1, 9), min_size=1, max_size=120), st.integers(1, 16))
def test_even_packing_imbalance_is_bounded_by_largest_item(sizes, num_bins):
    assert np.ptp(
        np.bincount(pack_evenly(np.array(sizes), num_bins), sizes, num_bins)
    ) <= max(sizes)


def validate_and_get_shard_sizes(assignments: list[tuple]) -> list[int]:
    """Check the sharding invariants on (group, size, shard, slot) rows and return the sorted shard sizes."""
    rows_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for group, size, shard, slot in assignments:
        rows_by_shard[shard].append((slot, max(size or 0, 0)))
        shards_by_group[group].add(shard)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    assert all(
        sorted(slot for slot, _ in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return sorted(sum(size for _, size in rows) for rows in rows_by_shard.values())


def assign(spark, rows, **options) -> list[int]:
    df = create_local_dataframe(
        spark,
        [(*row, "stale") for row in rows],
        "group string, size bigint, shard string",
    )
    assignments = to_sorted_rows(
        assign_shards(df.repartition(3), "group", "size", **options)
    )
    assert [row[:2] for row in assignments] == to_sorted_rows(df.drop("shard"))
    return validate_and_get_shard_sizes(assignments)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    return [
        (f"g{rng.randrange(2500)}", int(rng.lognormvariate(3, 1))) for _ in range(4000)
    ]


def test_respects_capacity_with_minimum_shard_count(spark, rows):
    sizes = assign(spark, rows, capacity=5000, lane_groups=300)
    assert max(sizes) <= 5000 and len(sizes) == -(-sum(sizes) // 5000)


def test_small_groups_packed_across_many_partitions_yield_balanced_shards(spark):
    sizes = assign(
        spark, [(f"g{i}", 1 + i % 7) for i in range(80_000)], shards=3, lane_groups=5000
    )
    assert len(sizes) == 3 and max(sizes) < 1.001 * min(sizes)


def test_skewed_group_gets_own_shard_and_others_stay_balanced(spark, rows):
    *other_sizes, hot_shard_size = assign(
        spark, rows + [("hot", 100)] * 2000, shards=8, lane_groups=300
    )
    assert (
        hot_shard_size == 200_000
        and len(other_sizes) == 7
        and max(other_sizes) < 1.01 * min(other_sizes)
    )


def test_handles_nulls_and_fewer_groups_than_shards(spark):
    assert assign(
        spark, [(None, 5), (None, None), ("a", -3), ("a", 4), ("b", 4)], shards=16
    ) == [4, 4, 5]


@pytest.mark.parametrize("options", [{}, {"capacity": 1, "shards": 1}, {"shards": 0}])
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign(spark, [], **options)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            spark.range(900).selectExpr(
                "int(id % 2) AS shard", "449 - id DIV 2 AS slot"
            ),
            f"{tmp_path}/out",
        )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(450))


def test_sample_corpus_splits_into_sixteen_balanced_shards(spark, sample_dir):
    sizes = validate_and_get_shard_sizes(
        to_sorted_rows(
            balanced_shards(spark, sample_dir).select(
                "text_crc32", "size", "shard", "slot"
            )
        )
    )
    assert len(sizes) == SHARDS and max(sizes) < 1.01 * min(sizes)
