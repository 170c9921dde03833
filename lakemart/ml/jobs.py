"""ML jobs that read from a data folder or warehouse. Predictive models train only on data before a cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics.city_days import build_city_day_table
from lakemart.analytics.customers import buyer_totals
from lakemart.functions.dates import DAY, Calendar, utc_midnight, get_session_calendar
from lakemart.ml.customers import predict_repeat_purchases, segment_buyers
from lakemart.ml.demand import forecast_demand
from lakemart.ml.marketing_mix import estimate_channel_contributions
from lakemart.ml.pricing import estimate_category_elasticity
from lakemart.ml.recommendations import recommend_products
from lakemart.plans.sales import Shop
from lakemart.registry import job
from lakemart.sources.tables import Inputs, read_table, read_tables

# Hold out the last quarter so that predictions can be evaluated against actuals.
HOLDOUT_DURATION = 92 * DAY


def get_training_period(spark: SparkSession) -> Calendar:
    """Return the session calendar excluding the final holdout period."""
    calendar = get_session_calendar(spark)
    return Calendar(calendar.first_day, calendar.last_day - HOLDOUT_DURATION)


@job
def city_demand_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return predicted and actual daily orders per city for the four weeks after the training period."""
    tables = read_tables(
        spark,
        inputs,
        "shop_orders",
        "shop_stores",
        "weather_hours",
        "marketing_campaigns",
    )
    return forecast_demand(*tables.values(), get_training_period(spark))


@job
def repeat_purchase_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each customer's probability of ordering in the 60 days after the training period, and the outcome."""
    return predict_repeat_purchases(
        read_table(spark, inputs, "shop_orders"),
        utc_midnight(get_training_period(spark).day_after),
    )


@job
def customer_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(buyer_totals(Shop.read(spark, inputs)))


@job
def product_recommendations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought during the training period."""
    return recommend_products(
        Shop.read(spark, inputs, get_training_period(spark)).sales_lines()
    )


@job
def price_elasticity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate price elasticity by category: the percent change in order line quantity per 1% change in price."""
    return estimate_category_elasticity(
        *read_tables(spark, inputs, "shop_order_items", "shop_products").values()
    )


@job
def marketing_mix_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each marketing channel's incremental revenue and its average and marginal return on spend."""
    weather, campaigns = read_tables(
        spark, inputs, "weather_hours", "marketing_campaigns"
    ).values()
    shop = Shop.read(spark, inputs)
    return estimate_channel_contributions(
        build_city_day_table(shop, weather, campaigns), campaigns, shop.calendar
    )
