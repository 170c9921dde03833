"""Incremental refresh, validation and reconciliation of the order-line fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import line_amount, money_sum
from lakemart.functions.dates import utc_month
from lakemart.operators.batch import Batch
from lakemart.operators.groups import per_key
from lakemart.operators.merge import replace_groups
from lakemart.plans.history import union_extracts, get_latest_versions
from lakemart.plans.sales import Shop
from lakemart.storage.scratch import materialize
from lakemart.storage.table import StoredTable


def store_line_facts(table: StoredTable, shop: Shop) -> None:
    """Write the facts by date in evenly sized files, so that recent orders, which change most, span few files."""
    table.overwrite(shop.line_facts().hint("rebalance", "date_key"))


def refresh_line_facts(table: StoredTable, shop: Shop, changes: DataFrame) -> None:
    """Recompute and replace the facts of the extracted orders, so that the table matches a full rebuild.

    ``changes`` holds all extracts since ``shop.orders``. Lines are inserted, updated or deleted with their order.
    """
    change_batch = Batch.in_place(changes, ["order_id"])
    orders = get_latest_versions(
        union_extracts(change_batch.narrow(shop.orders, "order_id"), changes)
    )
    affected = replace(
        shop,
        orders=orders,
        order_items=change_batch.narrow(shop.order_items, "order_id"),
    )
    replace_groups(table, change_batch, ["order_id"], affected.line_facts())


def validate_order_lines(shop: Shop, *, any_year: bool = False) -> DataFrame:
    """Return every order line with its order's columns, its store's ``city`` and a rejection reason in ``fault``.

    The reason is the first match among ``no_order``, ``no_customer``, ``no_product``, ``no_store`` and
    ``outside_calendar``, or null for a valid line. With ``any_year``, ``no_date`` replaces ``outside_calendar``.
    """

    def select_with_flag(df: DataFrame, flag: str, *columns: str) -> DataFrame:
        return df.select(*columns, F.lit(True).alias(flag))

    orders = (
        select_with_flag(
            shop.orders,
            "has_order",
            "order_id",
            "customer_id",
            "store_id",
            "order_date",
            "status",
        )
        .join(
            select_with_flag(shop.stores, "has_store", "store_id", "city"),
            "store_id",
            "left",
        )
        .join(
            select_with_flag(shop.customers, "has_customer", "customer_id"),
            "customer_id",
            "left",
        )
    )
    lines = shop.order_items.join(
        select_with_flag(shop.products, "has_product", "product_id"),
        "product_id",
        "left",
    )
    parents = ("order", "customer", "product", "store")
    calendar_reason = F.when(shop.calendar.contains("order_date"), None).otherwise(
        "outside_calendar"
    )
    rejection_reason = F.coalesce(
        *(
            F.when(F.col(f"has_{parent}").isNull(), f"no_{parent}")
            for parent in parents
        ),
        F.when(F.isnull("order_date"), "no_date") if any_year else calendar_reason,
    )
    validated_lines = lines.join(orders, "order_id", "left").withColumn(
        "fault", rejection_reason
    )
    return validated_lines.drop(*(f"has_{parent}" for parent in parents))


def reconcile(shop: Shop, locations: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Reconcile source lines with fact rows by ``verdict`` and month, and quarantine the rejected lines.

    The verdict is ``kept``, ``repeated`` if duplicates of the store's city fan out the join, or a rejection reason.
    """
    city_counts = per_key(locations, ["city"], F.count("*").alias("listings"))
    is_rejected = F.col("fault").isNotNull()
    fan_out = F.when(is_rejected, 0).otherwise(F.coalesce("listings", F.lit(1)))
    verdict = F.coalesce("fault", F.when(fan_out > 1, "repeated").otherwise("kept"))
    # Materialize so the joins run once for both outputs. Rejected lines keep row-level detail; the rest are aggregated.
    line_summary = materialize(
        validate_order_lines(shop)
        .join(city_counts, "city", "left")
        .groupBy(
            verdict.alias("verdict"),
            utc_month("order_date").alias("order_month"),
            fan_out.alias("copies"),
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in shop.order_items.columns
            ),
        )
        .agg(F.count("*").alias("lines"), money_sum(line_amount()).alias("amount"))
    )
    quarantine.overwrite(
        line_summary.filter(F.col("copies") == 0).select(
            *shop.order_items.columns, "verdict"
        )
    )
    return line_summary.groupBy("verdict", "order_month").agg(
        F.sum("lines").alias("source_lines"),
        money_sum("amount").alias("source_amount"),
        F.sum(F.col("lines") * F.col("copies")).alias("fact_rows"),
        money_sum(F.col("amount") * F.col("copies")).alias("fact_amount"),
    )
