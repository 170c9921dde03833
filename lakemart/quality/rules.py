"""Custom business rules. A comparison with null never counts as a violation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import MONEY_TOTAL, line_amount
from lakemart.operators.groups import per_key

MAX_CAMPAIGN_DAYS = 90
# A z-score gets the first severity whose threshold it exceeds; at or below the last one it is not an outlier.
OUTLIER_GRADES = {"EXTREME": 10, "SEVERE": 5, "MODERATE": 3}

# Maps each campaign rule to its violation predicate.
CAMPAIGN_RULES: dict[str, Callable[[], Column]] = {
    "campaign_dates_valid": lambda: F.col("start_date") > F.col("end_date"),
    "campaign_spend_within_budget": lambda: F.col("spend") > F.col("budget"),
    "campaign_max_duration": lambda: F.datediff("end_date", "start_date")
    > MAX_CAMPAIGN_DAYS,
}


def outlier_grade(exceeds: Callable[[int], Column]) -> Column:
    """Return a z-score's severity, or null if it is not an outlier. ``exceeds`` tests it against a threshold."""
    return F.coalesce(
        *(
            F.when(exceeds(threshold), severity)
            for severity, threshold in OUTLIER_GRADES.items()
        )
    )


def find_campaign_rule_violations(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and violated rule, with the rule's name in ``check_name``."""
    violations = F.array_compact(
        F.array(
            *(F.when(predicate(), name) for name, predicate in CAMPAIGN_RULES.items())
        )
    )
    detail_columns = (
        "campaign_id",
        "campaign_name",
        "channel",
        "start_date",
        "end_date",
        "budget",
        "spend",
    )
    return campaigns.select(F.explode(violations).alias("check_name"), *detail_columns)


def price_outliers(products: DataFrame) -> DataFrame:
    """Return high-price outliers by descending z-score. The mean and standard deviation use positive prices only."""
    price = F.col("unit_price").cast("double")
    stats_struct = F.struct(
        F.avg(price).alias("avg_price"), F.stddev_samp(price).alias("stddev_price")
    )
    statistics = products.filter(F.col("unit_price") > 0).agg(stats_struct).scalar()
    z_score = F.try_divide(price - F.col("avg_price"), "stddev_price")
    return (
        products.select("product_id", "unit_price", statistics.alias("statistics"))
        .select("product_id", "unit_price", "statistics.*")
        .withColumns(
            {
                "z_score": F.round(z_score, 2),
                "severity": outlier_grade(lambda threshold: z_score > threshold),
            }
        )
        .filter(F.col("severity").isNotNull())
        .orderBy(F.desc("z_score"), "product_id")
    )


def find_orders_before_signup(
    fct_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Return fact rows dated before the customer's account was created.

    The join uses the natural key, which distinguishes customers even if their surrogate keys collide.
    """
    joined = fct_orders.join(
        dim_customers.select("customer_id", "created_at"), "customer_id"
    )
    violations = joined.filter(F.col("created_at") > F.col("order_date"))
    return violations.select(
        "order_item_id", "order_id", "customer_id", "order_date", "created_at"
    )


def orders_in_future(fct_orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return fact rows dated after ``as_of`` (default: now)."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    return fct_orders.filter(F.col("order_date") > now).select(
        "order_item_id", "order_id", "order_date"
    )


def find_duplicate_lines(order_items: DataFrame) -> DataFrame:
    """Return lines duplicated within an order under different IDs, which the uniqueness checks miss.

    ``first_item_id`` is the line to keep, and ``excess_amount`` is the revenue added by its duplicates.
    """
    dedup_key = ["order_id", "product_id", "quantity", "unit_price"]
    grouped = order_items.dropna(subset=["order_id", "product_id"]).groupBy(dedup_key)
    duplicate_counts = grouped.agg(
        F.min("order_item_id").alias("first_item_id"),
        (F.count("*") - 1).alias("repeats"),
    )
    excess_amount = (line_amount() * F.col("repeats")).cast(MONEY_TOTAL)
    return duplicate_counts.filter(F.col("repeats") > 0).withColumn(
        "excess_amount", excess_amount
    )


def find_orders_without_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders that have no order lines and are therefore missing from the fact table."""
    unmatched_orders = orders.join(
        per_key(order_items, ["order_id"]), "order_id", "left_anti"
    )
    return unmatched_orders.select(
        "order_id", "customer_id", "store_id", "order_date", "status"
    )
