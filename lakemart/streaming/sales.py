"""Streaming jobs that build sales facts and hourly aggregates from order lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemart.functions.amounts import (
    MONEY,
    MONEY_TOTAL,
    line_amount,
    money_sum,
    integer_sum,
)
from lakemart.functions.dates import utc_hour
from lakemart.operators.batch import Batch, get_referenced_rows
from lakemart.operators.merge import OnMatch, merge_into, replace_groups
from lakemart.plans.sales import Shop, line_fact_columns
from lakemart.plans.upkeep import validate_order_lines
from lakemart.sources.tables import INSTANT, TEXT, WHOLE, build_schema
from lakemart.storage.scratch import materialize
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming.batches import (
    append_once,
    build_batch_metadata,
    create_batch_writer,
    is_batch_committed,
)

_STORE_HOUR_COLUMN_TYPES = {"store_id": WHOLE, "hour_start": INSTANT}
_TOTALS_COLUMN_TYPES = {"line_count": WHOLE, "units": WHOLE, "revenue": MONEY_TOTAL}


def live_line_facts(warehouse: Warehouse) -> StoredTable:
    """Return the fact table of valid order lines, which uses natural keys instead of surrogate keys."""
    key_types = dict.fromkeys(
        (
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "store_id",
            "date_key",
        ),
        WHOLE,
    )
    sale_types = dict(
        order_date=INSTANT,
        status=TEXT,
        quantity=WHOLE,
        unit_price=MONEY,
        sales_amount=MONEY_TOTAL,
    )
    return warehouse.table("live.line_facts", build_schema(**key_types, **sale_types))


def unmatched_lines(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of rejected order lines, with the reason in ``fault``."""
    return warehouse.table("quarantine.live_order_lines")


def hourly_store_sales(warehouse: Warehouse) -> StoredTable:
    """Return the table of line counts, units and revenue per store and UTC hour."""
    return warehouse.table(
        "live.hourly_store_sales",
        build_schema(**_STORE_HOUR_COLUMN_TYPES, **_TOTALS_COLUMN_TYPES),
        ["hour_start", "store_id"],
    )


def append_line_facts(
    lines: DataFrame, read_shop: Callable[[], Shop], warehouse: Warehouse
) -> DataStreamWriter:
    """Append valid order lines to the fact table and quarantine the rest.

    Each batch is joined to the other four shop tables as of processing time.
    """
    facts = live_line_facts(warehouse)
    quarantine = unmatched_lines(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        shop = read_shop()
        orders = get_referenced_rows(shop.orders, batch, "order_id")
        customers = get_referenced_rows(
            shop.customers.select("customer_id"), orders, "customer_id"
        )
        products = get_referenced_rows(
            shop.products.select("product_id"), batch, "product_id"
        )
        batch_shop = replace(
            shop,
            orders=orders,
            order_items=batch,
            customers=customers,
            products=products,
        )
        validated = materialize(validate_order_lines(batch_shop))
        accepted = validated.filter(F.isnull("fault")).select(line_fact_columns())
        rejected = validated.filter(F.isnotnull("fault")).select(
            *batch.columns, "fault"
        )
        append_once({facts: accepted, quarantine: rejected}, batch_id)

    return create_batch_writer(lines, warehouse, "line_facts", process_batch)


def aggregate_hourly_sales(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain :func:`hourly_store_sales` by joining the streams on ``order_id``. Either side may arrive first.

    An unbounded stream-stream join would keep every line in state forever, with all lines of a hot key in one task.
    Instead, lines are pre-aggregated by order and state is kept in two tables: each order's store and hour, and the
    pending totals whose order has not arrived. Each batch adds its lines for known orders, plus any pending totals
    for its new orders. The input must not contain duplicate orders or lines.
    """
    totals = hourly_store_sales(warehouse)
    known_orders = warehouse.table(
        "live.placed_orders",
        build_schema(order_id=WHOLE, **_STORE_HOUR_COLUMN_TYPES),
        ["order_id"],
    )
    pending_totals = warehouse.table(
        "live.early_lines",
        build_schema(order_id=WHOLE, **_TOTALS_COLUMN_TYPES),
        ["order_id"],
    )
    sum_exprs = [
        *(integer_sum(name).alias(name) for name in ("line_count", "units")),
        money_sum("revenue").alias("revenue"),
    ]
    has_order = F.isnotnull("store_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Pending totals are committed last, so a retried batch can still read the rows it needs to match.
        if is_batch_committed(pending_totals, batch_id):
            return
        by_order = batch.groupBy("order_id").agg(
            *(F.max(name).alias(name) for name in _STORE_HOUR_COLUMN_TYPES), *sum_exprs
        )
        incoming = Batch.staged(by_order, ["order_id"])
        with_order = incoming.rows.filter(has_order)
        without_order = incoming.rows.filter(~has_order).drop(*_STORE_HOUR_COLUMN_TYPES)
        new_orders = with_order.drop(*_TOTALS_COLUMN_TYPES)
        in_range = incoming.covers("order_id")
        late_lines = materialize(
            without_order.join(known_orders.read().filter(in_range), "order_id")
        )
        matched_pending = new_orders.join(
            pending_totals.read().filter(in_range), "order_id"
        )
        append_once({known_orders: new_orders}, batch_id)

        matched = (
            with_order.filter(F.col("line_count") > 0)
            .unionByName(late_lines)
            .unionByName(matched_pending)
        )
        if not is_batch_committed(totals, batch_id):
            increments = matched.groupBy(*_STORE_HOUR_COLUMN_TYPES).agg(*sum_exprs)
            merge_into(
                totals,
                increments,
                list(_STORE_HOUR_COLUMN_TYPES),
                on_match=OnMatch(add=True),
                notes=build_batch_metadata(batch_id),
            )
        unmatched = without_order.join(late_lines, "order_id", "left_anti")
        replace_groups(
            pending_totals,
            new_orders,
            ["order_id"],
            unmatched,
            build_batch_metadata(batch_id),
        )

    headers = orders.select(
        "order_id", "store_id", utc_hour("order_date").alias("hour_start")
    ).dropna()
    amounts = lines.filter(F.isnotnull("order_id")).select(
        "order_id",
        F.lit(1).alias("line_count"),
        F.col("quantity").alias("units"),
        line_amount().alias("revenue"),
    )
    combined = headers.unionByName(amounts, allowMissingColumns=True)
    return create_batch_writer(combined, warehouse, "hourly_store_sales", process_batch)
