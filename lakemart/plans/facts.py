"""The two fact tables of the star schema.

No join strategy hints are used. Every dimension except the date dimension grows with the business, so Spark
broadcasts one only while it is below the session's threshold, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemart.functions.amounts import line_amount
from lakemart.functions.dates import CALENDAR, Calendar, date_key, utc_date
from lakemart.functions.keys import KeyFunction, surrogate_key
from lakemart.plans.dimensions import with_location
from lakemart.sources.tables import WEATHER_MEASURES


def order_facts(
    order_items: DataFrame,
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_stores: DataFrame,
    calendar: Calendar = CALENDAR,
    key: KeyFunction = surrogate_key,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Build facts for order lines with a matching order, customer, product and store, dated within the calendar.

    Orders are joined to their dimensions before the order lines, which have several times as many rows. The date
    dimension has no gaps, so a range filter pushed down to the scan replaces a join to it.

    ``key`` must be the function used to build the dimensions. Hashes don't compress, so the keys, like the amount,
    are computed after the last shuffle. ``cluster_by`` (ID columns or ``date_key``) co-locates rows with equal values.
    """
    headers = (
        orders.filter(calendar.contains("order_date"))
        .select("order_id", "customer_id", "store_id", "order_date", "status")
        .join(dim_stores.select("store_id"), "store_id")
        .join(dim_customers.select("customer_id"), "customer_id")
    )
    items = order_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price"
    )
    lines = items.join(dim_products.select("product_id"), "product_id").join(
        headers, "order_id"
    )
    # Keep order-level columns adjacent so that their repeated values compress as one run.
    lines = lines.select(
        "status",
        date_key(utc_date("order_date")).alias("date_key"),
        *headers.drop("status").columns,
        *items.drop("order_id").columns,
    )
    if cluster_by:
        # Unlike range partitioning, rebalancing needs no sampling pass, which would run the joins twice.
        lines = lines.hint("rebalance", *cluster_by).sortWithinPartitions(
            *cluster_by, "order_id", "order_item_id"
        )
    return lines.select(
        "order_item_id",
        "order_id",
        key("customer_id").alias("customer_key"),
        key("product_id").alias("product_key"),
        key("store_id").alias("store_key"),
        "date_key",
        "customer_id",
        "product_id",
        "store_id",
        "order_date",
        "status",
        "quantity",
        "unit_price",
        line_amount().alias("sales_amount"),
    )


def weather_facts(weather: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Build hourly weather facts for the cities in the location dimension."""
    weather_with_location = with_location(weather, "location", dim_location)
    return weather_with_location.select(
        "location_key", "location_city", "observed_at", *WEATHER_MEASURES
    )
