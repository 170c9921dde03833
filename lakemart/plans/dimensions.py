"""The six dimensions of the star schema.

Other tables reference a city by name only. A duplicate city name in the location list therefore duplicates that
city's stores, campaigns and readings in joins; the uniqueness checks detect this.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import CALENDAR, Calendar, date_key, sunday_week, utc_date
from lakemart.functions.keys import KeyFunction, surrogate_key

# Days of the week are numbered from Sunday = 1. Stores are closed on Mondays.
WEEKEND_DAYS = (1, 7)
WORKING_DAYS = (1, 3, 4, 5, 6, 7)


def location_dimension(
    locations: DataFrame, key: KeyFunction = surrogate_key
) -> DataFrame:
    return locations.select(
        key("city").alias("location_key"),
        "city",
        "country",
        "population",
        "avg_income",
        "latitude",
        "longitude",
    )


def customer_dimension(
    customers: DataFrame, key: KeyFunction = surrogate_key
) -> DataFrame:
    attributes = ("first_name", "last_name", "email", "city", "country", "created_at")
    return customers.select(
        key("customer_id").alias("customer_key"), "customer_id", *attributes
    )


def product_dimension(
    products: DataFrame, key: KeyFunction = surrogate_key
) -> DataFrame:
    attributes = ("product_name", "category", "unit_price", "created_at")
    return products.select(
        key("product_id").alias("product_key"), "product_id", *attributes
    )


def store_dimension(
    stores: DataFrame, dim_location: DataFrame, key: KeyFunction = surrogate_key
) -> DataFrame:
    """Build the store dimension. Stores whose city is not in ``dim_location`` are kept with a null location."""
    return with_location(stores, "city", dim_location, "left").select(
        key("store_id").alias("store_key"),
        "store_id",
        "store_name",
        "location_key",
        "location_city",
        "opened_at",
    )


def campaign_dimension(
    campaigns: DataFrame, dim_location: DataFrame, key: KeyFunction = surrogate_key
) -> DataFrame:
    """Build the campaign dimension. Campaigns whose city is not in ``dim_location`` are dropped."""
    return with_location(campaigns, "city", dim_location).select(
        key("campaign_id").alias("campaign_key"),
        "campaign_id",
        "campaign_name",
        "channel",
        "location_key",
        "location_city",
        "start_date",
        "end_date",
        "budget",
        "spend",
    )


def date_dimension(
    spark: SparkSession,
    calendar: Calendar = CALENDAR,
    working_days: Collection[int] = WORKING_DAYS,
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    return with_calendar_attributes(
        spark.range(0, 1, 1, 1).select(F.explode(calendar.days()).alias("date_day")),
        working_days,
    )


def build_order_date_spine(orders: DataFrame) -> DataFrame:
    """Return every ``date_day`` of each year that has an order, so that all non-null order dates are covered."""
    years = orders.select(
        F.trunc(utc_date("order_date"), "year").alias("new_year")
    ).distinct()
    year_end = F.last_day(F.add_months("new_year", 11))
    return years.select(F.explode(F.sequence("new_year", year_end)).alias("date_day"))


def with_calendar_attributes(
    dates: DataFrame, working_days: Collection[int] = WORKING_DAYS
) -> DataFrame:
    """Derive the calendar attributes of each ``date_day``."""
    weekday = F.dayofweek("date_day").cast("bigint")
    return dates.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").cast("bigint").alias("year"),
        F.quarter("date_day").cast("bigint").alias("quarter"),
        F.month("date_day").cast("bigint").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        sunday_week("date_day").alias("week_of_year"),
        F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
        weekday.alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        weekday.isin(*WEEKEND_DAYS).alias("is_weekend"),
        weekday.isin(*working_days).alias("is_working_day"),
    )


def with_location(
    df: DataFrame, city_col: str, dim_location: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``location_key`` and ``location_city`` by joining to ``dim_location`` on an exact match of ``city_col``."""
    locations = dim_location.select(
        "location_key", F.col("city").alias("location_city")
    )
    return df.join(locations, F.col(city_col) == F.col("location_city"), how)
