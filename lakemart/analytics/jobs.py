"""Analytics jobs that read from a data directory or a warehouse. Persisted output goes to ``Warehouse.for_results``.

Date-bounded reports use the session calendar. The others read the full history.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import (
    baskets,
    campaigns,
    customers,
    growth,
    loyalty,
    prices,
    sales,
    sketches,
    weather,
)
from lakemart.analytics.city_days import build_city_day_table
from lakemart.analytics.samples import sample_shop
from lakemart.functions.dates import (
    AS_OF_SETTING,
    get_session_calendar,
    get_session_date,
)
from lakemart.ingest.jobs import ORDERS_PULLED_AT
from lakemart.plans.history import union_extracts, get_latest_versions
from lakemart.plans.sales import Shop
from lakemart.plans.star import get_model_table
from lakemart.registry import job
from lakemart.sources.tables import Inputs, LoadedFeeds, read_table, read_tables
from lakemart.storage.scratch import materialize_with_cleanup
from lakemart.storage.warehouse import Warehouse


@job
def sales_by_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly orders, customers, units and revenue, with weekend revenue and month-over-month growth."""
    return sales.monthly_sales(Shop.read(spark, inputs))


@job
def sales_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate sales by store city, product category and quarter, with all subtotals."""
    return sales.sales_subtotals(Shop.read(spark, inputs))


@job
def net_revenue_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly revenue per category, gross and net of cancellations and returns."""
    return sales.net_revenue(Shop.read(spark, inputs))


@job
def same_store_sales(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare daily same-store sales with the same weekday a year earlier, using each order's latest version."""
    shop = Shop.read(spark, inputs)
    # Warehouse loads have already merged the later extracts.
    if not isinstance(inputs, LoadedFeeds):
        extracts = union_extracts(
            shop.orders, read_table(spark, inputs, "order_extracts")
        )
        shop = replace(shop, orders=get_latest_versions(extracts))
    return growth.same_store_growth(shop)


@job
def top_products_by_city(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top five products by revenue for each store city and month."""
    return sales.best_sellers(Shop.read(spark, inputs))


@job
def store_rolling_revenue(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report gap-filled daily revenue per store, with 7-day, 28-day and year-to-date totals."""
    return sales.rolling_store_revenue(Shop.read(spark, inputs))


@job
def daily_order_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect spikes in each store's daily order count relative to the previous four weeks."""
    return sales.detect_order_spikes(
        read_table(spark, inputs, "shop_orders"), get_session_calendar(spark)
    )


@job
def product_abc(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return sales.abc_classes(Shop.read(spark, inputs))


@job
def product_price_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconstruct each product's price history from order lines, as periods with the same modal price."""
    return prices.price_periods(Shop.read(spark, inputs))


@job
def customer_rfm(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Shop.read(spark, inputs))


@job
def cohort_retention(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that orders in each month."""
    return customers.monthly_retention(
        *_read(spark, inputs, "shop_customers", "shop_orders"),
        get_session_calendar(spark),
    )


@job
def customer_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly counts and revenue for new, retained, reactivated and lapsed buyers."""
    return loyalty.monthly_growth_accounting(
        Shop.read(spark, inputs), _get_as_of_date(spark)
    )


@job
def repurchase_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate days to repeat purchase, accounting for right-censored customers."""
    return loyalty.repeat_purchase_curve(
        Shop.read(spark, inputs), _get_as_of_date(spark)
    )


@job
def city_market_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report customers, buyers and revenue per city, with population and average income."""
    return customers.market_reach(
        Shop.read(spark, inputs), read_table(spark, inputs, "city_locations")
    )


@job
def basket_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift."""
    return baskets.product_pairs(read_table(spark, inputs, "shop_order_items"))


@job
def frequent_itemsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find sets of products frequently bought together, as candidates for bundles."""
    return materialize_with_cleanup(
        spark,
        partial(baskets.product_bundles, read_table(spark, inputs, "shop_order_items")),
    )


@job
def product_copurchase_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return materialize_with_cleanup(
        spark,
        partial(
            baskets.product_centrality, read_table(spark, inputs, "shop_order_items")
        ),
    )


@job
def campaign_performance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare city sales during each campaign with the preceding period and with campaign spend."""
    shop = Shop.read(spark, inputs)
    marketing_campaigns = read_table(spark, inputs, "marketing_campaigns")
    return campaigns.compute_campaign_performance(
        marketing_campaigns, sales.city_day_sales(shop), shop.calendar
    )


@job
def campaign_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute revenue to active campaigns by even split and by latest start, without double counting."""
    shop = Shop.read(spark, inputs)
    marketing_campaigns = read_table(spark, inputs, "marketing_campaigns")
    return campaigns.attribute_revenue(
        marketing_campaigns, sales.city_day_sales(shop), shop.calendar
    )


@job
def campaign_overlaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the other campaigns that overlap each campaign in its city."""
    return campaigns.count_overlaps(read_table(spark, inputs, "marketing_campaigns"))


@job
def channel_monthly_spend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report prorated spend and budget by channel and month, exact to the cent."""
    return campaigns.monthly_channel_spend(
        read_table(spark, inputs, "marketing_campaigns")
    )


@job
def weather_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find gaps in each city's hourly weather data so they can be backfilled."""
    return weather.find_weather_gaps(read_table(spark, inputs, "weather_hours"))


@job
def weather_refetch_plan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the weather API requests needed to backfill missing hours."""
    return weather.build_refetch_requests(
        *_read(spark, inputs, "weather_hours", "city_locations")
    )


@job
def weather_gap_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each city's temperature on a dense hourly grid, filling gaps of up to six hours."""
    return weather.hourly_temperatures(
        read_table(spark, inputs, "weather_hours"), get_session_calendar(spark)
    )


@job
def orders_with_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """As-of join each order to the latest weather reading for its store's city, with a three-hour tolerance."""
    return weather.join_weather_as_of(
        *_read(spark, inputs, "shop_orders", "shop_stores", "weather_hours")
    )


@job
def sales_by_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate sales by category and hourly weather conditions (wet or dry, cold or warm)."""
    return weather.weather_sales(
        Shop.read(spark, inputs), read_table(spark, inputs, "weather_hours")
    )


@job
def nearest_weather_city(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each city without weather data to the nearest city with data, within 100 km."""
    return weather.find_nearest_weather_city(
        *_read(spark, inputs, "city_locations", "weather_hours")
    )


@job
def city_day_mart(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return the mart of sales, campaigns and weather for every store city and day."""
    source_tables = _read(spark, inputs, "weather_hours", "marketing_campaigns")
    mart = build_city_day_table(Shop.read(spark, inputs), *source_tables)
    return get_model_table(Warehouse.for_results(spark), "city_days").overwrite(mart)


@job
def approx_distinct_buyers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each city's distinct buyers per day and over the trailing 28 days."""
    return sketches.estimate_distinct_buyers(
        *_read(spark, inputs, "shop_orders", "shop_stores"), get_session_calendar(spark)
    )


@job
def approx_campaign_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct customers who ordered in each campaign's city while it was active."""
    return sketches.estimate_campaign_reach(
        *_read(spark, inputs, "marketing_campaigns", "shop_orders", "shop_stores")
    )


@job
def approx_order_value_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per store city and month."""
    return sketches.order_value_quantiles(Shop.read(spark, inputs))


@job
def approx_heavy_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find heavy hitters: products on at least 0.5% of all order lines, with estimated counts."""
    return sketches.find_frequent_products(
        read_table(spark, inputs, "shop_order_items")
    )


@job
def sample_orders_by_store(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write a deterministic 10% sample of each store's orders to a development warehouse; return the sampled orders."""
    return sample_shop(
        Shop.read(spark, inputs),
        Warehouse(spark, Warehouse.for_results(spark).path("development")),
    )


def _get_as_of_date(spark: SparkSession) -> date:
    """Return the order cutoff date from the session config, defaulting to the data directory's extract date."""
    return get_session_date(spark, AS_OF_SETTING, ORDERS_PULLED_AT.date())


def _read(spark: SparkSession, inputs: Inputs, *table_names: str) -> list[DataFrame]:
    return list(read_tables(spark, inputs, *table_names).values())
