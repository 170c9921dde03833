"""Tests for PageRank score propagation and its data transfer costs."""

from __future__ import annotations

import pytest

from lakemart.operators.graphs import pagerank
from lakemart.session import create_local_dataframe
from lakemart.storage.scratch import materialize
from tests.compare import (
    to_sorted_rows,
    assert_same_rows,
    capture_shuffle_row_counts,
    stage_metric,
)


def test_iteration_does_not_collect_scores_or_shuffle_members(spark):
    num_nodes, num_rows = 50_000, 400_000
    columns = (
        "id DIV 4 AS `group`",
        f"pmod(hash(id DIV 4) + id % 4, {num_nodes}) AS node",
        "4L AS size",
    )
    members_df = materialize(spark.range(num_rows).selectExpr(*columns))

    def measure_costs(iterations: int) -> tuple[int, int]:
        with stage_metric(spark, "resultSize") as result_sizes:
            pagerank(members_df, iterations)
        with capture_shuffle_row_counts(spark) as shuffle_counts:
            pagerank(members_df, iterations)
        return sum(result_sizes), sum(shuffle_counts)

    bytes_to_driver, rows_shuffled = (
        cost - baseline
        for cost, baseline in zip(measure_costs(1), measure_costs(0), strict=True)
    )
    assert 0 < bytes_to_driver < 4 * num_nodes
    assert 0 < rows_shuffled < num_rows


@pytest.mark.parametrize("largest", [1, 2, 3])
def test_scores_are_independent_of_block_group_size_limit(spark, monkeypatch, largest):
    monkeypatch.setattr("lakemart.operators.graphs.LARGEST_GROUP_IN_BLOCK", largest)
    monkeypatch.setattr("lakemart.operators.graphs.MEMBERS_PER_BLOCK", 2)
    rows = [(1, 1, 3), (1, 2, 3), (1, 3, 3), (2, 3, 2), (2, 4, 2), (3, 5, 1)]
    ranked_df = pagerank(
        create_local_dataframe(spark, rows, "group long, node long, size long"), 1
    )
    incoming = {1: 1 / 2 + 1 / 3, 2: 1 / 2 + 1 / 3, 3: 1 / 2 + 1 / 2 + 1, 4: 1 / 3}
    assert_same_rows(
        to_sorted_rows(ranked_df),
        [
            (node, (0.15 + 0.85 * contribution) / 4)
            for node, contribution in incoming.items()
        ],
    )
