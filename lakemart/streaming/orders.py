"""Streaming jobs over order extracts: current state, distinct versions, stalled orders, sessions and data quality."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemart.functions.text import tidy
from lakemart.operators.batch import Batch, get_referenced_rows
from lakemart.operators.merge import OnMatch, merge_into, replace_groups
from lakemart.operators.timeseries import (
    events_to_spans,
    merge_sessions,
    find_nearby_sessions,
)
from lakemart.plans.history import (
    ORDER_STATE,
    VERSION_ORDER,
    as_initial_extract,
    get_latest_versions,
)
from lakemart.plans.sales import Shop
from lakemart.sources.tables import (
    INSTANT,
    ORDER_COLUMNS,
    SCHEMAS,
    TEXT,
    WHOLE,
    build_schema,
)
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming.batches import (
    build_batch_metadata,
    create_batch_writer,
    is_batch_committed,
)

OPEN_STATUSES = ("pending", "paid", "shipped")
STALLED_AFTER = timedelta(hours=168)
SESSION_GAP = timedelta(minutes=30)
PULL_QUALITY_METRICS = (
    "null_rows",
    "unknown_customers",
    "unknown_stores",
    "before_customer",
    "in_future",
)


def live_orders(warehouse: Warehouse) -> StoredTable:
    """Return the table of current order versions, including ``extracted_at`` for comparison with later changes."""
    return warehouse.table("live.orders", SCHEMAS["order_extracts"])


def order_versions(warehouse: Warehouse) -> StoredTable:
    """Return the append-only table of distinct order versions."""
    return warehouse.table("live.order_versions", SCHEMAS["shop_orders"])


def stalled_orders(warehouse: Warehouse) -> StoredTable:
    """Return the table of open orders that have not been updated within the stall threshold."""
    schema = build_schema(
        order_id=WHOLE, store_id=WHOLE, status=TEXT, updated_at=INSTANT
    )
    return warehouse.table("live.stalled_orders", schema)


def order_sessions(warehouse: Warehouse) -> StoredTable:
    """Return the sessions table. Single-order sessions are retained because late orders may extend them."""
    schema = build_schema(
        customer_id=WHOLE, first_at=INSTANT, last_at=INSTANT, events=WHOLE
    )
    return warehouse.table(
        "live.order_sessions", schema, cluster_by=["first_at", "customer_id"]
    )


def pull_counts(warehouse: Warehouse) -> StoredTable:
    """Return the table of running row counts and data quality violation counts per extract."""
    schema = build_schema(
        extracted_at=INSTANT,
        row_count=WHOLE,
        **dict.fromkeys(PULL_QUALITY_METRICS, WHOLE),
    )
    return warehouse.table("live.pull_counts", schema)


def upsert_orders(
    changes: DataFrame, initial_orders: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert changes into :func:`live_orders`. Late, duplicate or stale changes never overwrite newer rows."""
    orders = _seed_orders(initial_orders, live_orders(warehouse))
    return create_batch_writer(
        changes, warehouse, "orders", lambda batch, _: _apply_changes(orders, batch)
    )


def emit_new_versions(pulls: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append new order versions to :func:`order_versions`, deduplicating within and across extracts."""
    versions = order_versions(warehouse)
    same_version = reduce(
        and_,
        (
            F.col(f"pulled.{name}").eqNullSafe(F.col(f"emitted.{name}"))
            for name in ORDER_COLUMNS
        ),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        emitted = get_referenced_rows(versions.read(), batch, "order_id").alias(
            "emitted"
        )
        versions.append(
            batch.select(*ORDER_COLUMNS)
            .distinct()
            .alias("pulled")
            .join(emitted, same_version, "left_anti")
        )

    return create_batch_writer(pulls, warehouse, "order_versions", process_batch)


def track_stalled_orders(
    changes: DataFrame,
    initial_orders: DataFrame,
    warehouse: Warehouse,
    stalled_after: timedelta = STALLED_AFTER,
) -> DataStreamWriter:
    """Maintain :func:`stalled_orders`: open orders unchanged for over ``stalled_after`` as of the latest extract.

    Only two kinds of order need re-evaluating after a batch: those it changed, and those that had not exceeded
    the threshold at the previous as-of time. Both are range predicates, so the orders scan can use data skipping.
    """
    orders = _seed_orders(
        initial_orders,
        warehouse.table("live.watched_orders", SCHEMAS["order_extracts"]),
    )
    stalled = stalled_orders(warehouse)

    def process_batch(batch: DataFrame, _: int) -> None:
        changed = Batch.in_place(batch, ["extracted_at"])
        if not changed.size:
            return
        _apply_changes(orders, batch)
        as_of = changed.greatest("extracted_at")
        candidates = orders.read()
        if stored_as_of := stalled.current().notes.get("clock"):
            previous = datetime.fromisoformat(stored_as_of)
            was_changed = F.col("extracted_at") >= changed.least("extracted_at")
            as_of = max(as_of, previous)
            candidates = candidates.filter(
                was_changed | (F.col("updated_at") >= previous - stalled_after)
            )
        stalled_rows = candidates.select(
            "order_id", "store_id", tidy("status").alias("status"), "updated_at"
        ).filter(
            F.col("status").isin(*OPEN_STATUSES)
            & (F.col("updated_at") < as_of - stalled_after)
        )
        replace_groups(
            stalled,
            candidates,
            ["order_id"],
            stalled_rows,
            {"clock": as_of.isoformat()},
        )

    return create_batch_writer(changes, warehouse, "stalled_orders", process_batch)


def track_sessions(
    orders: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Sessionize each customer's orders into :func:`order_sessions`, grouping orders at most ``gap`` apart.

    Regardless of a customer's history length, each batch reads only the sessions in its own time range and
    recomputes only those near one of its orders.
    """
    sessions = order_sessions(warehouse)
    session_key = ["customer_id", "first_at"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(sessions, batch_id):
            return
        spans = events_to_spans(
            batch.dropna(subset=["customer_id", "order_date"]),
            "customer_id",
            "order_date",
            gap,
        )
        incoming = Batch.staged(spans, ["first_at", "last_at"])
        affected = Batch.staged(
            find_nearby_sessions(sessions.read(), incoming, "customer_id", gap),
            session_key,
        )
        merged = merge_sessions(
            affected.rows.unionByName(incoming.rows), "customer_id", gap
        )
        replace_groups(
            sessions, affected, session_key, merged, build_batch_metadata(batch_id)
        )

    return create_batch_writer(orders, warehouse, "order_sessions", process_batch)


def order_bursts(warehouse: Warehouse) -> DataFrame:
    """Return sessions with at least two orders."""
    sessions = order_sessions(warehouse).read().filter(F.col("events") > 1)
    return sessions.toDF(
        "customer_id", "first_order_at", "last_order_at", "order_count"
    )


def monitor_pulls(
    pulls: DataFrame, read_shop: Callable[[], Shop], warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain :func:`pull_counts`, validating each batch against the customers and stores at processing time."""
    counts = pull_counts(warehouse)
    violations = {
        "null_rows": reduce(or_, (F.col(name).isNull() for name in ORDER_STATE)),
        "unknown_customers": F.col("customer_id").isNotNull()
        & F.col("has_customer").isNull(),
        "unknown_stores": F.col("store_id").isNotNull() & F.col("has_store").isNull(),
        "before_customer": F.col("created_at") > F.col("order_date"),
        "in_future": F.col("order_date") > F.col("extracted_at"),
    }
    agg_exprs = [
        F.count("*").alias("row_count"),
        *(F.count_if(violations[name]).alias(name) for name in PULL_QUALITY_METRICS),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(counts, batch_id):
            return
        shop = read_shop()
        customers = shop.customers.select(
            "customer_id", "created_at", F.lit(True).alias("has_customer")
        )
        stores = shop.stores.select("store_id", F.lit(True).alias("has_store"))
        referenced_customers = get_referenced_rows(customers, batch, "customer_id")
        enriched = batch.join(stores, "store_id", "left").join(
            referenced_customers, "customer_id", "left"
        )
        base = counts.current()
        by_extract = (
            counts.read(base)
            .unionByName(enriched.groupBy("extracted_at").agg(*agg_exprs))
            .groupBy("extracted_at")
        )
        totals = by_extract.agg(
            *(F.sum(name).alias(name) for name in ("row_count", *PULL_QUALITY_METRICS))
        )
        counts.replace(base, totals, build_batch_metadata(batch_id))

    return create_batch_writer(pulls, warehouse, "pull_counts", process_batch)


def pull_status(warehouse: Warehouse) -> DataFrame:
    """Return each extract's counts with status ``pass`` if it has no violations so far, otherwise ``error``."""
    status = F.when(F.greatest(*PULL_QUALITY_METRICS) == 0, "pass").otherwise("error")
    return pull_counts(warehouse).read().withColumn("status", status)


def _seed_orders(initial_orders: DataFrame, orders: StoredTable) -> StoredTable:
    if not orders.current().number:
        orders.append(as_initial_extract(initial_orders.select(*ORDER_COLUMNS)))
    return orders


def _apply_changes(orders: StoredTable, changes: DataFrame) -> None:
    merge_into(
        orders,
        get_latest_versions(changes),
        ["order_id"],
        on_match=OnMatch(if_newer=VERSION_ORDER),
    )
