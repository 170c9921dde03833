"""Hourly weather analytics: gap detection, interpolation and sales by weather condition."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.amounts import finite_or_null, nan_to_null
from lakemart.functions.dates import (
    CALENDAR,
    DAY,
    HOUR,
    Calendar,
    slot_start,
    time_slot,
    utc_date,
)
from lakemart.ingest.weather import get_geocoded_locations
from lakemart.operators.groups import per_key
from lakemart.operators.nearest import with_nearest_site
from lakemart.operators.timeseries import (
    asof_join,
    fill_slots,
    merge_sessions,
    find_slot_gaps,
)
from lakemart.plans.sales import Shop, line_totals
from lakemart.storage.scratch import materialize

COLD_BELOW, MILD_BELOW = 10, 20


def find_weather_gaps(weather: DataFrame) -> DataFrame:
    """Find ranges of missing hours between consecutive temperature readings for each city."""
    valid_readings = weather.filter(
        F.col("observed_at").isNotNull() & nan_to_null("temperature_2m").isNotNull()
    )
    gaps = find_slot_gaps(
        valid_readings.withColumn("hour", time_slot("observed_at", HOUR)),
        "location",
        "hour",
    )
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    return gaps.select(
        "location",
        slot_start(first_slot, HOUR).alias("gap_start"),
        slot_start(last_slot, HOUR).alias("gap_end"),
        (last_slot - first_slot + 1).alias("missing_hours"),
    )


def build_refetch_requests(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one backfill request per geocoded city and range of consecutive days with missing hours.

    The weather API returns whole days, so gaps on the same or adjacent days are merged into one request.
    """
    gaps = find_weather_gaps(weather).select(
        F.col("location").alias("city"),
        slot_start(time_slot("gap_start", DAY), DAY).alias("first_at"),
        slot_start(time_slot("gap_end", DAY), DAY).alias("last_at"),
        F.col("missing_hours").alias("events"),
    )
    requests = merge_sessions(gaps, "city", DAY).join(
        get_geocoded_locations(locations), "city"
    )
    return requests.select(
        "city",
        "latitude",
        "longitude",
        utc_date("first_at").cast("string").alias("start_date"),
        utc_date("last_at").cast("string").alias("end_date"),
        F.col("events").alias("missing_hours"),
    )


def hourly_temperatures(
    weather: DataFrame, calendar: Calendar = CALENDAR, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each city's temperature hourly between its first and last reading, interpolating short gaps."""
    valid_readings = weather.filter(
        calendar.contains("observed_at") & finite_or_null("temperature_2m").isNotNull()
    )
    by_hour = valid_readings.groupBy(
        "location", time_slot("observed_at", HOUR).alias("hour")
    )
    hourly_means = by_hour.agg(F.avg("temperature_2m").alias("temperature_2m"))
    resampled = fill_slots(
        hourly_means, "location", "hour", "temperature_2m", max_gap_hours
    )
    return resampled.select(
        "location",
        slot_start(F.col("hour"), HOUR).alias("hour_start"),
        "temperature_2m",
        "origin",
    )


def daily_weather(weather: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the temperature range and total precipitation per ``city`` and ``date_day``.

    Precipitation is averaged across readings with the same timestamp to avoid double counting.
    """
    temperature = nan_to_null("temperature_2m")
    deduplicated = (
        weather.filter(calendar.contains("observed_at"))
        .groupBy(F.col("location").alias("city"), "observed_at")
        .agg(
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
            F.avg(nan_to_null("precipitation")).alias("rain"),
        )
    )
    return deduplicated.groupBy("city", utc_date("observed_at").alias("date_day")).agg(
        F.min("low").alias("min_temperature"),
        F.max("high").alias("max_temperature"),
        F.sum("rain").alias("precipitation"),
    )


def join_weather_as_of(
    orders: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
    max_age: timedelta = 3 * HOUR,
) -> DataFrame:
    """Left as-of join each order to the latest reading for its store's city that is no older than ``max_age``."""
    readings = (
        weather.filter(
            F.col("observed_at").isNotNull()
            & finite_or_null("temperature_2m").isNotNull()
        )
        .groupBy(F.col("location").alias("city"), "observed_at")
        .agg(
            *(
                F.max(finite_or_null(measure)).alias(measure)
                for measure in ("temperature_2m", "precipitation")
            )
        )
    )
    orders_with_city = orders.join(
        stores.select("store_id", "city"), "store_id", "left"
    )
    order_events = orders_with_city.select("order_id", "city", "order_date")
    return asof_join(
        order_events, readings, "city", "order_date", "observed_at", max_age
    )


def weather_sales(shop: Shop, weather: DataFrame) -> DataFrame:
    """Return each category's sales and share of order lines per weather condition (wet/dry, cold/mild/warm)."""
    readings = weather.filter(shop.calendar.contains("observed_at")).withColumns(
        {"city": F.col("location"), "hour": time_slot("observed_at", HOUR)}
    )
    precip = F.max(finite_or_null("precipitation"))
    temp = F.max(finite_or_null("temperature_2m"))
    precip_band = F.when(precip > 0, "wet").when(precip.isNotNull(), "dry")
    temp_band = (
        F.when(temp < COLD_BELOW, "cold")
        .when(temp < MILD_BELOW, "mild")
        .when(temp.isNotNull(), "warm")
    )
    conditions = per_key(
        readings, ["city", "hour"], precip_band.alias("sky"), temp_band.alias("warmth")
    )

    orders = shop.counted_orders().withColumn("hour", time_slot("order_date", HOUR))
    enriched = orders.join(conditions, ["city", "hour"], "left").fillna(
        "unknown", ["sky", "warmth"]
    )
    totals = (
        shop.known_items()
        .join(enriched, "order_id")
        .groupBy("sky", "warmth", "category")
        .agg(*line_totals())
    )
    line_share = F.col("line_count") / F.sum("line_count").over(
        Window.partitionBy("sky", "warmth")
    )
    return totals.drop("units").withColumn("line_share", line_share)


def find_nearest_weather_city(
    locations: DataFrame, weather: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Find the nearest ``weather_city`` within ``radius_km``, if any, for each geocoded city without weather data."""
    in_bounds = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    geocoded = (
        locations.filter(F.col("city").isNotNull() & in_bounds)
        .select("city", "latitude", "longitude")
        .distinct()
    )
    weather_sites = per_key(weather.select(F.col("location").alias("site")), ["site"])
    cities = materialize(
        geocoded.join(weather_sites, F.col("city") == F.col("site"), "left")
    )
    cities_without_weather = cities.filter(F.col("site").isNull()).drop("site")
    matched = with_nearest_site(
        cities_without_weather, cities.filter(F.col("site").isNotNull()), radius_km
    )
    return matched.select(
        "city",
        "latitude",
        "longitude",
        F.col("site").alias("weather_city"),
        "distance_km",
    )
