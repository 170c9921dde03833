"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakemart.operators.groups import per_key
from lakemart.plans.sales import Shop
from lakemart.plans.staging import read_folder_sources
from lakemart.plans.star import StarSchema
from lakemart.registry import get_jobs
from tests.compare import physical_plan, settings

# Jobs that return a lazy query plan rather than a materialized table.
REPORTS = """
    approx_campaign_reach approx_distinct_buyers approx_heavy_products approx_order_value_quantiles basket_pairs
    campaign_attribution campaign_clean campaign_overlaps campaign_performance channel_monthly_spend city_market_reach
    cohort_retention column_profile customer_rfm daily_order_anomalies dq_order_before_customer dq_price_outliers
    dq_relationships dq_repeated_lines dq_unique net_revenue_by_category order_status_transitions
    orders_missed_by_mark orders_with_weather price_elasticity product_abc sales_by_month sales_by_weather sales_cube
    store_rolling_revenue top_products_by_city weather_fetch_plan weather_gap_fill weather_gaps weather_refetch_plan
    campaign_header_drift campaign_load_preview customer_flows dq_repeated_hours product_price_history repurchase_curve
""".split()

# Simulate cluster scale: no join side is small enough to broadcast, and hot partitions far exceed the skew threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def count_skew_joins(df) -> int:
    """Execute the DataFrame and count the joins in which AQE split a skewed partition."""
    df.collect()
    final_plan = physical_plan(df).split("== Initial Plan ==")[0]
    return final_plan.count("Join(skew=true)")


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(get_jobs()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]*(ASC|DESC) NULLS)", plan
    )


def test_fact_table_pushes_down_filters_and_prunes_columns_without_forced_broadcast(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        models = StarSchema(spark).derive(
            ["fct_orders"], read_folder_sources(spark, awkward_dir).get
        )
        plan = physical_plan(models["fct_orders"])
    assert (
        "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan
    )
    assert (
        "ReadSchema: struct<customer_id:bigint>" in plan
        and "ReadSchema: struct<product_id:bigint>" in plan
    )
    assert "Broadcast" not in plan


def test_skew_join_applies_to_order_product_customer_and_store_keys(spark):
    def make_skewed_key(key: str, cardinality: int, seed: int):
        is_hot_key = F.pmod(F.hash("id", F.lit(seed)), 3) == 0
        return (
            F.when(is_hot_key, 0)
            .otherwise(F.pmod(F.xxhash64("id", F.lit(seed)), cardinality))
            .alias(key)
        )

    fact_ids_df = spark.range(0, 24_000, 1, 8)
    dim_ids_df = spark.range(2000)
    orders_df = fact_ids_df.select(
        F.col("id").alias("order_id"),
        make_skewed_key("customer_id", 2000, 1),
        make_skewed_key("store_id", 2000, 2),
        F.timestamp_seconds(F.col("id") + 1_780_000_000).alias("order_date"),
        F.md5(F.col("id").cast("string")).alias("status"),
    )
    items_df = fact_ids_df.select(
        F.xxhash64("id").alias("order_item_id"),
        make_skewed_key("order_id", 24_000, 3),
        make_skewed_key("product_id", 2000, 4),
        F.col("id").alias("quantity"),
        F.col("id").cast("decimal(18,2)").alias("unit_price"),
    )
    customers_df = dim_ids_df.toDF("customer_id")
    products_df = dim_ids_df.selectExpr("id AS product_id", "'x' AS category")
    shop = Shop(
        orders_df,
        items_df,
        customers_df,
        products_df,
        dim_ids_df.selectExpr("id AS store_id", "'x' AS city"),
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert count_skew_joins(shop.line_facts()) == 4


def test_skew_join_applies_when_joining_to_per_key_aggregate(spark):
    df = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "xxhash64(id) AS v"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            count_skew_joins(
                df.join(per_key(df, ["k"], F.min("v").alias("least")), "k")
            )
            == 1
        )
        assert (
            count_skew_joins(
                df.join(df.groupBy("k").agg(F.min("v").alias("least")), "k")
            )
            == 0
        )
