"""Tests for sketch accuracy against exact results, and for the development sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakemart.analytics import jobs, sketches, sql
from lakemart.analytics.samples import sample_shop
from lakemart.plans.sales import Shop
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: list[int], exact: list[int]) -> None:
    errors = [
        (abs(estimate - count), count)
        for estimate, count in zip(estimates, exact, strict=True)
    ]
    assert (
        sum(error <= max(0.05 * count, 2) for error, count in errors)
        >= 0.95 * len(errors)
        > 0
    )
    assert all(
        error <= max(0.15 * count, 3) if count else error == 0
        for error, count in errors
    )


@pytest.mark.parametrize(
    ("job", "statement", "exact_columns"),
    [
        (jobs.approx_distinct_buyers, sql.EXACT_DISTINCT_BUYERS_SQL, 3),
        (jobs.approx_campaign_reach, sql.EXACT_CAMPAIGN_REACH_SQL, 2),
    ],
    ids=["by day", "by campaign"],
)
def test_buyer_estimates_are_within_tolerance_and_other_columns_are_exact(
    spark, data_dir, job, statement, exact_columns
):
    estimated = to_sorted_rows(job(spark, data_dir))
    exact = to_sorted_rows(run_sql(data_dir, statement))
    assert [row[:exact_columns] for row in estimated] == [
        row[:exact_columns] for row in exact
    ]
    for column in range(exact_columns, len(exact[0])):
        assert_close_counts(
            [row[column] for row in estimated], [row[column] for row in exact]
        )


def test_buyer_estimates_handle_high_cardinality_and_ignore_repeat_orders(spark):
    stores = spark.sql("SELECT 1L AS store_id, 'Niš' AS city")
    orders = spark.range(300_000).selectExpr(
        "id AS customer_id",
        "1L AS store_id",
        "timestamp_seconds(1780000000 + id % 3 * 86400) AS order_date",
    )
    baseline, with_duplicates = (
        to_sorted_rows(
            sketches.estimate_distinct_buyers(df, stores).drop("order_count")
        )
        for df in (
            orders,
            orders.unionByName(orders.filter("customer_id < 999")).repartition(5),
        )
    )
    assert baseline == with_duplicates
    assert_close_counts(
        [count for row in baseline for count in row[2:]], [1e5, 1e5, 1e5, 2e5, 1e5, 3e5]
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = to_sorted_rows(run_sql(data_dir, sql.SORTED_ORDER_VALUES_SQL))
    estimated = to_sorted_rows(jobs.approx_order_value_quantiles(spark, data_dir))
    for (city, month, count, *quantiles), (*group_key, values) in zip(
        estimated, exact, strict=True
    ):
        assert [city, month, count] == [*group_key, len(values)]
        for probability, value in zip(
            sketches.ORDER_VALUE_QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert value in values[max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(estimated: list[tuple], exact: dict[int, int]) -> None:
    total = sum(exact.values())
    reported_ids = {product_id for product_id, _, _ in estimated}
    assert {
        product_id
        for product_id, line_count in exact.items()
        if line_count >= 0.005 * total
    } <= reported_ids
    for product_id, estimate, total_lines in estimated:
        assert total_lines == total and exact[product_id] >= 0.004 * total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def test_finds_all_heavy_hitters(spark, data_dir):
    exact = dict(to_sorted_rows(run_sql(data_dir, sql.EXACT_PRODUCT_LINES_SQL)))
    assert_heavy_hitters(
        to_sorted_rows(jobs.approx_heavy_products(spark, data_dir)), exact
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END"
    items = spark.range(0, 600_000, 1, 6).selectExpr(f"{product_id_expr} AS product_id")
    assert_heavy_hitters(
        to_sorted_rows(sketches.find_frequent_products(items)),
        dict(to_sorted_rows(items.groupBy("product_id").count())),
    )


def test_sample_contains_ten_percent_of_orders_per_store_and_only_related_rows(
    spark, data_dir, warehouse
):
    shop = Shop.read(spark, data_dir)
    flagged_orders = sample_shop(shop, warehouse)
    store_counts = to_sorted_rows(
        flagged_orders.groupBy("store_id").agg(F.count("*"), F.count_if("sampled"))
    )
    assert sum(order_count for _, order_count, _ in store_counts) == shop.orders.count()
    assert all(
        sampled_count == math.ceil(order_count / 10)
        for _, order_count, sampled_count in store_counts
    )

    sample = Shop.read(spark, warehouse)
    for full_df, sampled_df, filter_df, join_key in [
        (shop.orders, sample.orders, flagged_orders.filter("sampled"), "order_id"),
        (shop.order_items, sample.order_items, sample.orders, "order_id"),
        (shop.customers, sample.customers, sample.orders, "customer_id"),
        (shop.stores, sample.stores, sample.orders, "store_id"),
        (shop.products, sample.products, sample.order_items, "product_id"),
    ]:
        expected_df = full_df.join(filter_df, join_key, "left_semi").select(
            full_df.columns
        )
        assert to_sorted_rows(sampled_df.select(full_df.columns)) == to_sorted_rows(
            expected_df
        )
