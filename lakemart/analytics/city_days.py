"""The city-day mart: sales, campaigns and weather on a dense grid of cities and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.analytics.campaigns import get_daily_active_campaigns
from lakemart.analytics.sales import city_day_sales
from lakemart.analytics.weather import daily_weather
from lakemart.functions.amounts import money_or_zero
from lakemart.functions.dates import Calendar
from lakemart.plans.sales import Shop

CITY_DAY_KEY = ["city", "date_day"]


def build_city_day_conditions(
    stores: DataFrame, weather: DataFrame, campaigns: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one row per store city and calendar day, with ``campaign_count`` and weather where available."""
    date_spine = (
        stores.select("city")
        .dropna()
        .distinct()
        .withColumn("date_day", F.explode(calendar.days()))
    )
    campaign_counts = get_daily_active_campaigns(campaigns, calendar).select(
        *CITY_DAY_KEY, "campaign_count"
    )
    joined = date_spine.join(campaign_counts, CITY_DAY_KEY, "left").join(
        daily_weather(weather, calendar), CITY_DAY_KEY, "left"
    )
    return joined.fillna({"campaign_count": 0})


def build_city_day_table(
    shop: Shop, weather: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Join order counts and revenue to campaign and weather data, each pre-aggregated to city-day grain."""
    conditions = build_city_day_conditions(
        shop.stores, weather, campaigns, shop.calendar
    )
    return conditions.join(city_day_sales(shop), CITY_DAY_KEY, "left").select(
        *CITY_DAY_KEY,
        F.zeroifnull("order_count").alias("order_count"),
        money_or_zero("revenue").alias("revenue"),
        "campaign_count",
        "min_temperature",
        "max_temperature",
        "precipitation",
    )
