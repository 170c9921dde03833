"""A small, referentially consistent sample of the shop tables for development."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lakemart.operators.groups import per_key
from lakemart.operators.sampling import with_sample_flag
from lakemart.plans.sales import Shop
from lakemart.session import collect_concurrent_results
from lakemart.storage.warehouse import Warehouse


def sample_shop(
    shop: Shop, target: Warehouse, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Write one in ``one_in`` orders, stratified by store, to ``target`` along with all related rows.

    Returns the sample assignments: every order with its store and a ``sampled`` flag.
    """
    flagged = with_sample_flag(
        shop.orders.select("order_id", "store_id"), "store_id", "order_id", one_in, seed
    )
    assignments = target.table("sample.draw").overwrite(flagged)

    def write_matching_rows(
        feed: str, source_df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        matched = source_df.join(per_key(keys_df, [join_key]), join_key, "left_semi")
        return target.raw(feed).overwrite(matched.select(source_df.columns))

    def write_items_and_products() -> None:
        order_items = write_matching_rows(
            "shop_order_items", shop.order_items, orders, "order_id"
        )
        write_matching_rows("shop_products", shop.products, order_items, "product_id")

    orders = write_matching_rows(
        "shop_orders", shop.orders, assignments.filter("sampled"), "order_id"
    )
    write_customers = partial(
        write_matching_rows, "shop_customers", shop.customers, orders, "customer_id"
    )
    write_stores = partial(
        write_matching_rows, "shop_stores", shop.stores, orders, "store_id"
    )
    collect_concurrent_results(
        target.spark, [write_items_and_products, write_customers, write_stores]
    )
    return assignments
