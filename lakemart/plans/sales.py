"""Sales data with one row per valid order line, the basis of every revenue report.

A line is valid if its order and product exist, the order's customer and store exist, and the order date is within
the calendar, regardless of status. Unlike in the fact table, duplicate cities cause no join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.amounts import line_amount, money_sum, integer_sum
from lakemart.functions.dates import (
    CALENDAR,
    Calendar,
    date_key,
    get_session_calendar,
    utc_date,
)
from lakemart.sources.tables import SHOP_TABLES, Inputs, read_table


def line_totals() -> list[Column]:
    """Return the ``line_count``, ``units`` and ``revenue`` aggregates for order lines. The sums ignore nulls."""
    return [
        F.count("*").alias("line_count"),
        integer_sum("quantity").alias("units"),
        money_sum(line_amount()).alias("revenue"),
    ]


@dataclass(frozen=True)
class Shop:
    """The five tables of the order database, each unique by its ID, and the reporting calendar."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    calendar: Calendar = CALENDAR

    @classmethod
    def read(
        cls, spark: SparkSession, inputs: Inputs, calendar: Calendar | None = None
    ) -> Shop:
        """Read the shop tables from a data directory or warehouse, defaulting to the session's calendar."""
        return cls(
            *(read_table(spark, inputs, name) for name in SHOP_TABLES),
            calendar or get_session_calendar(spark),
        )

    def dated_orders(self) -> DataFrame:
        """Return all dated orders with the UTC ``date_day``, without calendar or foreign key filtering."""
        return self.orders.filter(F.isnotnull("order_date")).select(
            "order_id",
            "customer_id",
            "store_id",
            "order_date",
            "status",
            utc_date("order_date").alias("date_day"),
        )

    def counted_orders(self) -> DataFrame:
        """Return orders in the calendar with a known store and customer, plus store ``city`` and UTC ``date_day``."""
        orders_in_range = self.dated_orders().filter(
            self.calendar.contains("order_date")
        )
        orders_with_store = orders_in_range.join(
            self.stores.select("store_id", "city"), "store_id"
        )
        return orders_with_store.join(
            self.customers.select("customer_id"), "customer_id"
        )

    def known_items(self) -> DataFrame:
        """Return the order lines that match a product, with the product's ``category``."""
        items = self.order_items.select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price"
        )
        return items.join(self.products.select("product_id", "category"), "product_id")

    def sales_lines(self) -> DataFrame:
        return self.known_items().join(self.counted_orders(), "order_id")

    def sales_orders(self) -> DataFrame:
        """Return one row per order that has sales lines, with its :func:`line_totals`.

        Lines are pre-aggregated before the join, so even a wholesale order shuffles only a few rows, and
        downstream distinct order counts become plain row counts.
        """
        return (
            self.known_items()
            .groupBy("order_id")
            .agg(*line_totals())
            .join(self.counted_orders(), "order_id")
        )

    def line_facts(self) -> DataFrame:
        """Return the sales lines as fact rows with natural keys instead of surrogate keys."""
        return self.sales_lines().select(line_fact_columns())


def line_fact_columns() -> list[Column | str]:
    return [
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "store_id",
        date_key(utc_date("order_date")).alias("date_key"),
        "order_date",
        "status",
        "quantity",
        "unit_price",
        line_amount().alias("sales_amount"),
    ]
