"""Ingestion entry point: run the database, campaign, weather and location tasks against one warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.ingest.campaigns import load_campaign_files
from lakemart.ingest.tables import DATABASE_LOADS, load_database, load_locations
from lakemart.ingest.weather import build_weather_requests, load_weather
from lakemart.session import collect_concurrent_results, run_concurrently
from lakemart.sources.csv_files import unpack_files
from lakemart.sources.database import ShopSource, get_shop_source
from lakemart.sources.tables import read_table
from lakemart.sources.weather_answers import fetch_responses
from lakemart.storage.marks import WatermarkEntry, collect_watermark_entries
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

TASKS = ("database", "campaigns", "weather", "locations")


@dataclass(frozen=True)
class Feeds:
    """Ingestion sources. Any source not configured here or in the Spark session is read from the data directory."""

    spark: SparkSession
    data_dir: str
    drop_folder: str | None = None
    weather_url: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def mark(self, table: str) -> WatermarkEntry | None:
        """Return a table's watermark entry from the control table in the data directory."""
        return collect_watermark_entries(self.table("load_marks")).get(table)

    def shop(self) -> ShopSource:
        return get_shop_source(self.spark, self.data_dir)

    def campaign_folder(self) -> str:
        return self.drop_folder or unpack_files(self.table("campaign_files"))

    def weather_responses(self, new_orders: DataFrame) -> DataFrame:
        if self.weather_url is None:
            return self.table("weather_responses")
        return fetch_responses(
            build_weather_requests(new_orders, self.table("city_locations")),
            self.weather_url,
        )


@dataclass(frozen=True)
class IngestReport:
    """Reports from completed tasks and exceptions from failed tasks, keyed by task name."""

    reports: Mapping[str, object]
    errors: Mapping[str, Exception]

    @property
    def succeeded(self) -> bool:
        """Whether every task completed without failing or rejecting its batch."""
        campaign_report = self.reports.get("campaigns")
        return not self.errors and not (campaign_report and campaign_report.bad_budgets)

    def raise_errors(self) -> None:
        if self.errors:
            raise ExceptionGroup(
                f"failed to load: {', '.join(self.errors)}", list(self.errors.values())
            )


def ingest(
    warehouse: Warehouse, feeds: Feeds, run_at: datetime, tasks: Collection[str] = TASKS
) -> IngestReport:
    """Run the given ingestion tasks (all by default). The tasks are independent and run concurrently."""
    actions = build_ingest_tasks(warehouse, feeds, run_at)
    return run_loads(warehouse.spark, {task: actions[task] for task in tasks})


def build_ingest_tasks(
    warehouse: Warehouse, feeds: Feeds, run_at: datetime
) -> dict[str, Callable[[], object]]:
    """Return the task callables by name. Each opens its own feed, so a missing feed fails only that task."""
    return {
        "database": lambda: load_database(warehouse, feeds.shop(), run_at),
        "campaigns": lambda: load_campaign_files(
            warehouse, feeds.campaign_folder(), run_at
        ),
        "weather": lambda: load_weather(
            warehouse, feeds.shop(), feeds.weather_responses, run_at
        ),
        "locations": lambda: load_locations(
            warehouse, feeds.table("city_locations"), run_at
        ),
    }


def run_loads(
    spark: SparkSession, actions: Mapping[str, Callable[[], object]]
) -> IngestReport:
    """Run loads concurrently. Failures are logged and reported without stopping the other loads."""
    futures = run_concurrently(spark, actions)
    errors = {
        task: future.exception()
        for task, future in futures.items()
        if future.exception()
    }
    for task, error in errors.items():
        log.error("The %s load failed: %s", task, error)
    return IngestReport(
        {
            task: future.result()
            for task, future in futures.items()
            if task not in errors
        },
        errors,
    )


def adopt(
    warehouse: Warehouse, feeds: Feeds, only: Collection[str] | None = None
) -> Warehouse:
    """Bootstrap a warehouse from a previous one so that incremental loads resume from its watermarks.

    The previous control, campaign, weather and location tables are copied from the data directory. Database
    tables are backfilled up to and including their watermarks, using the previous load's completion time as the
    ingestion timestamp. ``only`` restricts the bootstrap to the given feeds; the others start empty.
    """
    if warehouse.marks.table.current().number:
        raise FileExistsError(f"{warehouse.root} has a control table already")
    watermarks = feeds.table("load_marks")
    if only is not None:
        watermarks = watermarks.filter(
            F.col("table_name").isin([RAW_TABLES[feed] for feed in only])
        )
    entries = collect_watermark_entries(watermarks)
    bootstrap_feed = partial(_bootstrap_table, warehouse, feeds, entries)
    collect_concurrent_results(
        warehouse.spark, (partial(bootstrap_feed, feed) for feed in only or RAW_TABLES)
    )
    warehouse.marks.table.overwrite(watermarks)
    return warehouse


def _bootstrap_table(
    warehouse: Warehouse, feeds: Feeds, entries: Mapping[str, WatermarkEntry], feed: str
) -> None:
    load = next((load for load in DATABASE_LOADS if load.feed == feed), None)
    entry = entries.get(RAW_TABLES[feed])
    if load is None:
        warehouse.raw(feed).overwrite(feeds.table(feed))
    elif entry and (watermark := load.parse_mark(entry.text)) is not None:
        backfill_df = feeds.table(feed).filter(
            F.col(load.mark_column) <= F.lit(watermark)
        )
        warehouse.raw(feed).overwrite(
            backfill_df.withColumn(INGESTED_AT, F.lit(entry.completed_at))
        )
