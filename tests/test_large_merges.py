"""Tests for merging batches too large to broadcast and for counting rows in large models."""

from __future__ import annotations

from lakemart.operators.merge import merge_into
from lakemart.plans.star import count_models
from lakemart.session import create_local_dataframe
from tests.compare import (
    to_sorted_rows,
    assert_same_rows,
    settings,
    capture_shuffle_row_counts,
    stage_metric,
)


def test_large_merge_shuffles_few_unmatched_target_rows(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.overwrite(spark.range(600_000).selectExpr("id AS k", "0 AS v"))
    batch_df = spark.range(0, 650_000, 5).selectExpr("id AS k", "1 AS v")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffle_row_counts(spark) as shuffle_counts:
        assert merge_into(table, batch_df, ["k"]) == 120_000
    counts_df = (
        table.read()
        .selectExpr("k % 5 = 0 AS offered", "v")
        .groupBy("offered", "v")
        .count()
    )
    assert to_sorted_rows(counts_df) == [(False, 0, 480_000), (True, 1, 130_000)]
    assert 0 < max(shuffle_counts) <= 130_000


def test_prefiltered_merge_handles_null_duplicate_and_mixed_type_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("lakemart.operators.merge.SIFT_ABOVE_ROWS", 0)
    monkeypatch.setattr("lakemart.operators.bitmaps.SIEVE_BLOCKS", 1)
    table = warehouse.table("raw.pairs")
    unmatched_rows = [
        (None, "a", 0),
        (1, None, 0),
        *((1, str(n), 0) for n in range(200)),
    ]
    table.overwrite(
        create_local_dataframe(
            spark,
            [*unmatched_rows, (1, "a", 0), (1, "a", 0)],
            "k long, j string, v int",
        )
    )
    batch = [(1, "a", 1), (None, "a", 2), (1, None, 3), (2, "a", 4)]
    assert (
        merge_into(
            table,
            create_local_dataframe(spark, batch, "k int, j string, v int"),
            ["k", "j"],
        )
        == 2
    )
    assert_same_rows(
        to_sorted_rows(table.read()), [*unmatched_rows, *batch, (1, "a", 1)]
    )


def test_model_row_count_alone_does_not_shuffle_ids(spark):
    counts_df = count_models(
        {
            "fct_orders": spark.range(10_000).selectExpr(
                "id DIV 2 * 100 AS order_item_id"
            )
        }
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        assert to_sorted_rows(counts_df.drop("entity_count")) == [
            ("fct_orders", 10_000)
        ]
    assert sum(shuffle_counts) < 10
    assert to_sorted_rows(counts_df) == [("fct_orders", 10_000, 5000)]
