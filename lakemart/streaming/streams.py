"""Registry of streaming jobs, mapping each name to its input feeds, writer and result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakemart.plans.sales import Shop
from lakemart.sources.tables import Inputs
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming import feeds, orders, sales
from lakemart.streaming.batches import (
    read_backfill_stream,
    run_available_now,
    read_landing_stream,
)


@dataclass(frozen=True)
class StreamDefinition:
    """A streaming job. ``writer`` takes one stream per feed, a function reading the shop tables, and the warehouse."""

    feeds: tuple[str, ...]
    writer: Callable[..., DataStreamWriter]
    result: Callable[[Warehouse], DataFrame]

    def follow(
        self,
        landing_dir: str,
        shop_inputs: Inputs,
        warehouse: Warehouse,
        files_per_batch: int,
    ) -> DataStreamWriter:
        """Build the writer for files arriving in ``landing_dir/<feed>``. ``shop_inputs`` supplies the other tables."""
        streams = (
            read_landing_stream(
                warehouse.spark, f"{landing_dir}/{feed}", feed, files_per_batch
            )
            for feed in self.feeds
        )
        return self.writer(
            *streams, partial(Shop.read, warehouse.spark, shop_inputs), warehouse
        )

    def backfill(self, data_dir: str, warehouse: Warehouse) -> DataFrame:
        """Process all available data in ``data_dir`` and return the result. Later calls resume from the checkpoint."""
        streams = (
            read_backfill_stream(warehouse, data_dir, feed) for feed in self.feeds
        )
        run_available_now(
            self.writer(
                *streams, partial(Shop.read, warehouse.spark, data_dir), warehouse
            )
        )
        return self.result(warehouse)


STREAMS = {
    "campaigns": StreamDefinition(
        ("campaign_files",),
        lambda lines, _, warehouse: feeds.upsert_campaign_files(lines, warehouse),
        lambda warehouse: feeds.live_campaigns(warehouse).read().drop("file_date"),
    ),
    "weather": StreamDefinition(
        ("weather_responses",),
        lambda responses, _, warehouse: feeds.upsert_weather(responses, warehouse),
        lambda warehouse: feeds.live_weather(warehouse).read(),
    ),
    "orders": StreamDefinition(
        ("order_extracts",),
        lambda extracts, read_shop, warehouse: orders.upsert_orders(
            extracts, read_shop().orders, warehouse
        ),
        lambda warehouse: orders.live_orders(warehouse).read().drop("extracted_at"),
    ),
    "order_versions": StreamDefinition(
        ("order_extracts",),
        lambda extracts, _, warehouse: orders.emit_new_versions(extracts, warehouse),
        lambda warehouse: orders.order_versions(warehouse).read(),
    ),
    "stalled_orders": StreamDefinition(
        ("order_extracts",),
        lambda extracts, read_shop, warehouse: orders.track_stalled_orders(
            extracts, read_shop().orders, warehouse
        ),
        lambda warehouse: orders.stalled_orders(warehouse).read(),
    ),
    "order_sessions": StreamDefinition(
        ("shop_orders",),
        lambda order_stream, _, warehouse: orders.track_sessions(
            order_stream, warehouse
        ),
        orders.order_bursts,
    ),
    "pull_counts": StreamDefinition(
        ("order_extracts",),
        orders.monitor_pulls,
        orders.pull_status,
    ),
    "line_facts": StreamDefinition(
        ("shop_order_items",),
        sales.append_line_facts,
        lambda warehouse: sales.live_line_facts(warehouse).read(),
    ),
    "hourly_store_sales": StreamDefinition(
        ("shop_orders", "shop_order_items"),
        lambda order_stream, lines, _, warehouse: sales.aggregate_hourly_sales(
            order_stream, lines, warehouse
        ),
        lambda warehouse: sales.hourly_store_sales(warehouse).read(),
    ),
}
