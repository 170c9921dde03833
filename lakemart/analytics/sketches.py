"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from __future__ import annotations

import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.analytics.campaigns import filter_valid_campaigns
from lakemart.functions.dates import CALENDAR, Calendar, utc_date
from lakemart.operators.spans import SpanAggregate, aggregate_over_spans
from lakemart.plans.sales import Shop
from lakemart.storage.scratch import materialize

# 2^13 registers: about 4 kB per sketch and a standard error of 1.2%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Enough counters to keep each product's count error below 0.05% of all order lines.
TRACKED_PRODUCTS = 6000
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_buyer_sketches(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return ``order_count`` and a HyperLogLog ``sketch`` of customer IDs per store ``city`` and ``date_day``."""
    store_cities = stores.select("store_id", "city").dropna()
    orders_with_city = orders.dropna(subset=["customer_id", "order_date"]).join(
        store_cities, "store_id"
    )
    return orders_with_city.groupBy(
        "city", utc_date("order_date").alias("date_day")
    ).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_buyers(
    orders: DataFrame,
    stores: DataFrame,
    calendar: Calendar = CALENDAR,
    window_days: int = 28,
) -> DataFrame:
    """Estimate daily and rolling ``window_days`` distinct buyers for each city and day with orders."""
    daily_sketches = daily_buyer_sketches(
        orders.filter(calendar.contains("order_date")), stores
    )
    rolling_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("date_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn(
        "trailing", F.hll_union_agg("sketch").over(rolling_window)
    ).select(
        "city",
        "date_day",
        "order_count",
        _estimate_cardinality("sketch").alias("buyers"),
        _estimate_cardinality("trailing").alias(f"buyers_{window_days}d"),
    )


def estimate_campaign_reach(
    campaigns: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count orders and estimate distinct buyers per campaign by merging its city's daily sketches."""
    campaign_reach = aggregate_over_spans(
        filter_valid_campaigns(campaigns),
        materialize(daily_buyer_sketches(orders, stores)),
        "city",
        order_count=SpanAggregate("order_count", operator.add),
        buyers=SpanAggregate("sketch", F.hll_union, _estimate_cardinality),
    )
    return campaign_reach.select("campaign_id", "order_count", "buyers").fillna(0)


def order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each store city and month."""
    quantiles = F.percentile_approx(
        "revenue", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_month = shop.sales_orders().groupBy(
        "city", F.month("date_day").cast("bigint").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )


def find_frequent_products(
    order_items: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find heavy hitters: products that account for at least ``min_share`` of all order lines.

    May include false positives whose share is up to twice ``tolerance`` below ``min_share``.
    """
    sketches = (
        order_items.filter(F.col("product_id").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
    )
    threshold = min_share - tolerance
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_PRODUCTS}), {math.ceil(1 / threshold)})"
    # Group by a constant, because the sketch of an empty partition can't be combined.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("total_lines"), F.expr(top_k_sql).alias("leaders")
    )
    estimates = merged.select(
        F.inline("leaders").alias("product_id", "line_estimate"), "total_lines"
    )
    return estimates.filter(F.col("line_estimate") >= threshold * F.col("total_lines"))


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate an HLL sketch's cardinality. The self-union makes the result independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
