"""Watermark-based incremental loads and full loads of the order database's tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.batch import Batch
from lakemart.operators.merge import merge_into
from lakemart.session import collect_concurrent_results, create_local_dataframe
from lakemart.sources.database import Increment, ShopSource
from lakemart.sources.tables import INSTANT, SCHEMAS, get_id_column
from lakemart.storage.marks import (
    ControlTable,
    WatermarkParser,
    format_watermark,
    parse_id_mark,
    parse_time_mark,
)
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadConfig:
    """Incremental load settings for a feed: its watermark column and initial watermark."""

    feed: str
    mark_column: str
    first_mark: datetime | int | None = None

    @property
    def table(self) -> str:
        return RAW_TABLES[self.feed]

    @property
    def key(self) -> str:
        return get_id_column(self.feed)

    @property
    def parse_mark(self) -> WatermarkParser:
        is_timestamp = SCHEMAS[self.feed][self.mark_column].dataType == INSTANT
        return parse_time_mark if is_timestamp else parse_id_mark

    def increment(self, control_table: ControlTable) -> Increment:
        """Return the next increment. The watermark is inclusive, as more rows may have arrived with that value."""
        watermark = control_table.get(self.table, self.parse_mark)
        return Increment(
            self.feed,
            self.mark_column,
            self.first_mark if watermark is None else watermark,
        )


ORDERS = TableLoadConfig("shop_orders", "updated_at")
CUSTOMERS = TableLoadConfig("shop_customers", "created_at")
STORES = TableLoadConfig("shop_stores", "opened_at")
PRODUCTS = TableLoadConfig("shop_products", "created_at")
ORDER_ITEMS = TableLoadConfig("shop_order_items", "order_item_id")
ORDER_ITEMS_FROM_ZERO = TableLoadConfig(
    "shop_order_items", "order_item_id", first_mark=0
)
DATABASE_LOADS = (ORDERS, CUSTOMERS, STORES, PRODUCTS, ORDER_ITEMS)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``rows_updated`` counts all matched keys, whether or not their values changed."""

    table_name: str
    rows_extracted: int
    rows_updated: int
    rows_inserted: int
    advanced: bool


def load_incremental(
    warehouse: Warehouse, load: TableLoadConfig, source_df: DataFrame, run_at: datetime
) -> LoadReport:
    """Upsert the source rows at or after the stored watermark, then advance the watermark."""
    return load_extract(
        warehouse,
        load,
        source_df.filter(load.increment(warehouse.marks).condition()),
        run_at,
    )


def load_extract(
    warehouse: Warehouse, load: TableLoadConfig, extract: DataFrame, run_at: datetime
) -> LoadReport:
    """Upsert an extract, then advance the watermark to the extract's maximum. An empty extract writes nothing.

    The watermark advances only after the merge commits, so a run that fails in between is safe to retry: it reads
    the same rows, and the merge is idempotent.
    """
    table = warehouse.raw(load.feed)
    # Staging reads the source once and gives Spark the increment's size for join planning. An initial load has no join.
    create_batch = Batch.staged if table.current().paths else Batch.in_place
    batch = create_batch(extract, [load.key, load.mark_column])
    rows_updated = merge_into(table, batch, [load.key], defaults={INGESTED_AT: run_at})
    new_watermark = batch.greatest(load.mark_column)
    advanced = new_watermark is not None and warehouse.marks.advance(
        load.table, load.parse_mark, new_watermark, run_at
    )
    report = LoadReport(
        load.table, batch.size, rows_updated, batch.size - rows_updated, advanced
    )
    log.info("%s", report)
    return report


def load_database(
    warehouse: Warehouse,
    source: ShopSource,
    run_at: datetime,
    loads: Sequence[TableLoadConfig] = DATABASE_LOADS,
) -> list[LoadReport]:
    """Extract each table's increment from a single snapshot and load the tables concurrently."""
    extracts = source.extract([load.increment(warehouse.marks) for load in loads])
    load_tasks = (
        partial(load_extract, warehouse, load, extracts[load.feed], run_at)
        for load in loads
    )
    return collect_concurrent_results(warehouse.spark, load_tasks)


def summarize_loads(warehouse: Warehouse, reports: Sequence[LoadReport]) -> DataFrame:
    """Join the load reports with each table's current row count (``rows_stored``) and watermark (``new_mark``)."""
    schema = "table_name string, rows_extracted long, rows_updated long, rows_inserted long, advanced boolean"
    feed_by_table = {table: feed for feed, table in RAW_TABLES.items()}
    row_counts = (
        warehouse.raw(feed_by_table[report.table_name])
        .read()
        .agg(
            F.lit(report.table_name).alias("table_name"),
            F.count("*").alias("rows_stored"),
        )
        for report in reports
    )
    watermarks = warehouse.marks.read().select(
        "table_name", F.col("watermark_value").alias("new_mark")
    )
    return (
        create_local_dataframe(warehouse.spark, map(astuple, reports), schema)
        .join(reduce(DataFrame.unionByName, row_counts), "table_name")
        .join(watermarks, "table_name", "left")
        .select(
            "table_name",
            "rows_extracted",
            "rows_updated",
            "rows_inserted",
            "rows_stored",
            "advanced",
            "new_mark",
        )
    )


def land_snapshot(
    warehouse: Warehouse,
    source: ShopSource,
    loads: Sequence[TableLoadConfig] = DATABASE_LOADS,
) -> DataFrame:
    """Extract each table's increment into the ``landing`` layer without loading it into the raw tables.

    The ``landing.snapshot`` manifest is written last and returned. It records each landing table's version,
    row count and watermark range for this snapshot. Readers that resolve versions through the manifest
    never mix tables from different snapshots.
    """
    increments = {load: load.increment(warehouse.marks) for load in loads}
    extracts = source.extract(list(increments.values()))

    def write_landing_table(load: TableLoadConfig) -> tuple:
        table = warehouse.table(load.table.replace("raw.", "landing."))
        batch = Batch.in_place(table.overwrite(extracts[load.feed]), [load.mark_column])
        watermark_range = (increments[load].since, batch.greatest(load.mark_column))
        formatted_range = (
            None if watermark is None else format_watermark(watermark)
            for watermark in watermark_range
        )
        return load.table, table.current().number, batch.size, *formatted_range

    manifest = collect_concurrent_results(
        warehouse.spark, (partial(write_landing_table, load) for load in loads)
    )
    schema = "table_name string, landing_version long, rows_extracted long, from_mark string, to_mark string"
    return warehouse.table("landing.snapshot").overwrite(
        create_local_dataframe(warehouse.spark, manifest, schema).coalesce(1)
    )


def load_full(
    table: StoredTable, extract: DataFrame, run_at: datetime, *, replace: bool = False
) -> int:
    """Append a full extract or overwrite the table with it, without keys or watermarks. Return the loaded row count."""
    timestamped_df = extract.withColumn(INGESTED_AT, F.lit(run_at))
    row_count = (
        table.overwrite(timestamped_df) if replace else table.append(timestamped_df)
    ).count()
    log.info(
        "%s %d rows in %s",
        "Replaced the contents with" if replace else "Appended",
        row_count,
        table.path,
    )
    return row_count


def load_locations(warehouse: Warehouse, locations: DataFrame, run_at: datetime) -> int:
    """Overwrite the city locations table, which is manually maintained and has no key or watermark."""
    return load_full(warehouse.raw("city_locations"), locations, run_at, replace=True)
