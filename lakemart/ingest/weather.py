"""Incremental load of hourly weather readings for the date range covered by new orders."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import Calendar, utc_date
from lakemart.operators.batch import Batch
from lakemart.operators.groups import keep_last
from lakemart.operators.merge import merge_into
from lakemart.operators.partitioning import spread
from lakemart.sources.database import Increment, ShopSource
from lakemart.sources.tables import WEATHER_MEASURES
from lakemart.sources.weather_answers import (
    explode_hourly_readings,
    parse_responses,
    get_invalid_responses,
)
from lakemart.storage.marks import WatermarkEntry, parse_id_mark
from lakemart.storage.scratch import materialize
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

WEATHER_TABLE = RAW_TABLES["weather_hours"]
WEATHER_QUARANTINE_TABLE = "quarantine.weather_responses"
READING_KEY = ("location", "observed_at")

# Returns the weather responses for a set of new orders, either from landed data or by calling the API.
ResponseSource = Callable[[DataFrame], DataFrame]


@dataclass
class WeatherLoadReport:
    """Metrics for one weather load. If ``days`` is None, no new order had a date and nothing was written."""

    days: Calendar | None = None
    responses_unreadable: int = 0
    readings_merged: int = 0
    advanced: bool = False


def read_orders_since(
    source: ShopSource, watermark: WatermarkEntry | None
) -> DataFrame:
    """Read the orders at or after the weather watermark, which is an order ID."""
    min_order_id = (watermark and parse_id_mark(watermark.text)) or 0
    return source.extract([Increment("shop_orders", "order_id", min_order_id)])[
        "shop_orders"
    ]


def order_window(orders: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest UTC order dates and the maximum order ID."""
    return orders.agg(
        utc_date(F.min("order_date")).alias("start_date"),
        utc_date(F.max("order_date")).alias("end_date"),
        F.max("order_id").alias("max_order_id"),
    )


def get_geocoded_locations(locations: DataFrame) -> DataFrame:
    """Return the distinct ``city, latitude, longitude`` rows in which all three values are non-null."""
    columns = ["city", "latitude", "longitude"]
    return (
        locations.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        .select(columns)
        .distinct()
    )


def build_weather_requests(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one request per geocoded location for the orders' date range, or none if no order has a date."""
    geocoded_locations = get_geocoded_locations(locations)
    requests = geocoded_locations.withColumn(
        "window", order_window(orders).select(F.struct("*")).scalar()
    )
    return requests.filter(F.isnotnull("window.start_date")).select(
        *geocoded_locations.columns,
        F.col("window.start_date").cast("string").alias("start_date"),
        F.col("window.end_date").cast("string").alias("end_date"),
        "window.max_order_id",
    )


def read_responses(warehouse: Warehouse, responses: DataFrame) -> tuple[DataFrame, int]:
    """Parse the responses and return their hourly readings and the number of invalid responses.

    Invalid responses are upserted into the quarantine table with their failure reason, so each is recorded once.
    """
    parsed_responses = materialize(parse_responses(spread(responses)))
    invalid_batch = Batch.in_place(
        get_invalid_responses(parsed_responses), ["response_id"]
    )
    if invalid_batch.size:
        quarantine = warehouse.table(WEATHER_QUARANTINE_TABLE)
        merge_into(quarantine, invalid_batch, ["response_id"])
        log.warning(
            "%d weather response(s) could not be read; see %s",
            invalid_batch.size,
            quarantine.path,
        )
    return explode_hourly_readings(parsed_responses), invalid_batch.size


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading for each city and hour, since the API revises its values."""
    return keep_last(
        readings.drop("true_utc"),
        READING_KEY,
        ["fetched_at", "response_id", "position"],
    )


def load_weather(
    warehouse: Warehouse,
    source: ShopSource,
    get_responses: ResponseSource,
    run_at: datetime,
) -> WeatherLoadReport:
    """Upsert readings for the date range of the orders at or after the watermark, then advance the watermark."""
    orders = read_orders_since(source, warehouse.marks.entry(WEATHER_TABLE))
    order_bounds = order_window(orders).first()
    if order_bounds.start_date is None:
        return WeatherLoadReport()

    date_range = Calendar(order_bounds.start_date, order_bounds.end_date)
    readings, invalid_count = read_responses(warehouse, get_responses(orders))
    readings_in_range = readings.filter(date_range.contains("observed_at"))
    batch = Batch.staged(
        get_latest_readings(readings_in_range).select(*READING_KEY, *WEATHER_MEASURES),
        READING_KEY,
    )
    report = WeatherLoadReport(date_range, invalid_count, batch.size)
    if batch.size:
        merge_into(
            warehouse.raw("weather_hours"),
            batch,
            READING_KEY,
            defaults={INGESTED_AT: run_at},
        )
        report.advanced = warehouse.marks.advance(
            WEATHER_TABLE, parse_id_mark, order_bounds.max_order_id, run_at
        )
    log.info("%s", report)
    return report
