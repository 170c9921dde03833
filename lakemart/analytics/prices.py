"""Product price history, derived from order lines because the catalogue stores only the current list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.running import top_per_group
from lakemart.plans.sales import Shop


def price_periods(shop: Shop) -> DataFrame:
    """Return each product's periods of constant weekly modal price, from ``first_week`` through ``last_week``.

    Weeks start on Monday. The modal price is the positive price on the most lines, with ties going to the higher price.
    Weeks without sales do not end a period. ``line_count`` counts the lines sold at the modal price during the period.
    Includes lines from all dated orders, regardless of year, customer or store.
    """
    product_week_key = ["product_id", "week"]
    lines = shop.order_items.filter(
        F.isnotnull("product_id") & (F.col("unit_price") > 0)
    )
    dated_lines = lines.join(shop.dated_orders(), "order_id").withColumn(
        "week", F.trunc("date_day", "week")
    )
    price_counts = dated_lines.groupBy(*product_week_key, "unit_price").agg(
        F.count("*").alias("lines")
    )
    modal_prices = top_per_group(
        price_counts, product_week_key, [F.desc("lines"), F.desc("unit_price")], 1
    )

    product_window = Window.partitionBy("product_id").orderBy("week")
    with_change_flag = modal_prices.withColumn(
        "changed", F.col("unit_price") != F.lag("unit_price").over(product_window)
    )
    periods = with_change_flag.withColumn(
        "period_no", 1 + F.count_if("changed").over(product_window)
    )
    return periods.groupBy("product_id", "period_no", "unit_price").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.sum("lines").alias("line_count"),
    )
