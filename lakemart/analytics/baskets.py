"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.cooccurrence import (
    get_basket_members,
    frequent_pairs,
    find_frequent_itemsets,
    count_item_support,
    count_neighbours,
)
from lakemart.operators.graphs import pagerank


def product_pairs(order_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = _order_basket_items(order_items)
    pairs = frequent_pairs(basket_items, min_baskets)
    support = count_item_support(basket_items)
    for side in "ab":
        pairs = pairs.join(
            support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    confidence = F.col("together") / F.col("baskets_a")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "together",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * _count_baskets(basket_items).scalar() / F.col("baskets_b")).alias(
            "lift"
        ),
    )


def product_bundles(
    order_items: DataFrame,
    min_baskets: int = 10,
    min_share: Fraction = Fraction("0.0002"),
) -> DataFrame:
    """Return frequent itemsets of any size that meet both support thresholds, ``min_baskets`` and ``min_share``."""
    basket_items = _order_basket_items(order_items)
    min_support = max(
        min_baskets, math.ceil(min_share * _count_baskets(basket_items).first()[0])
    )
    return find_frequent_itemsets(basket_items, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").cast("bigint").alias("set_size"),
        F.col("baskets").alias("basket_count"),
    )


def product_centrality(order_items: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    basket_items = _order_basket_items(order_items)
    scores = pagerank(
        basket_items.withColumnsRenamed({"basket": "group", "item": "node"}), iterations
    )
    degrees = count_neighbours(basket_items).withColumnRenamed("item", "node")
    return degrees.join(scores.hint("merge"), "node").withColumnRenamed(
        "node", "product_id"
    )


def _order_basket_items(order_items: DataFrame) -> DataFrame:
    return get_basket_members(order_items, "order_id", "product_id")


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.agg(F.count_distinct("basket"))
