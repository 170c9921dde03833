"""Daily demand forecasting by city."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.analytics.city_days import CITY_DAY_KEY, build_city_day_conditions
from lakemart.functions.dates import DAY, Calendar, utc_date
from lakemart.ml.features import (
    feature_vector,
    linear_score,
    weather_features,
    weekday_indicators,
)
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.operators.timeseries import trailing_days_sum
from lakemart.storage.scratch import materialize

# Minimum lookback for a city's mean demand (its level). Covers a whole number of weeks.
LEVEL_DAYS = 56


def forecast_demand(
    orders: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
    campaigns: DataFrame,
    training_period: Calendar,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` daily orders per store city for the days after the training period.

    The forecast multiplies the city's recent demand level by a factor based on the weekday and on how weather
    and campaigns deviate from their trailing means. One pooled regression estimates the factor, so small cities
    benefit from the data of large ones. Rows are weighted by level because the target is derived from counts.
    """
    calendar = Calendar(
        training_period.first_day, training_period.last_day + horizon_days * DAY
    )
    city_orders = orders.filter(calendar.contains("order_date")).join(
        stores.select("store_id", "city"), "store_id"
    )
    demand = city_orders.groupBy("city", utc_date("order_date").alias("date_day")).agg(
        F.count("*").alias("actual")
    )
    panel = (
        build_city_day_conditions(stores, weather, campaigns, calendar)
        .join(demand, CITY_DAY_KEY, "left")
        .fillna({"actual": 0})
    )

    is_historical = F.col("date_day") <= training_period.last_day
    is_training_row = (
        is_historical
        & (F.col("level") > 0)
        & (F.col("date_day") >= training_period.first_day + 7 * DAY)
    )
    features_df = materialize(
        _with_features(
            repartition_for_fan_out(panel, "city"),
            is_historical,
            LEVEL_DAYS + horizon_days,
        )
    )
    train_df = features_df.filter(is_training_row)
    factor = F.lit(1.0)
    if not train_df.isEmpty():
        factor = linear_score(
            LinearRegression(weightCol="level", regParam=0.001, solver="normal").fit(
                train_df
            )
        )
    predicted = F.col("level") * F.greatest(factor, F.lit(0.0))
    return features_df.filter(~is_historical).select(
        *CITY_DAY_KEY, "actual", predicted.alias("predicted")
    )


def _with_features(
    panel: DataFrame, is_historical: Column, lookback_days: int
) -> DataFrame:
    """Compute ``level`` (trailing mean demand), ``label`` (demand / level) and ``features`` for each city-day."""

    def trailing_mean(name: str) -> Column:
        observed = F.when(is_historical, F.col(name))
        sum_and_count = (
            trailing_days_sum(value, "city", lookback_days)
            for value in (observed, observed.isNotNull().cast("int"))
        )
        return F.try_divide(*sum_and_count)

    temperature, precipitation = weather_features()
    covariates = {
        "warmth": temperature,
        "rain": precipitation,
        "advertising": F.log1p("campaign_count"),
    }
    features = [
        *weekday_indicators(),
        *(F.col(name) - trailing_mean(name) for name in covariates),
    ]
    return (
        panel.withColumns(covariates)
        .withColumns(
            {
                "level": F.zeroifnull(trailing_mean("actual")),
                "features": feature_vector(features),
            }
        )
        .select(
            *CITY_DAY_KEY,
            "actual",
            "level",
            F.try_divide("actual", "level").alias("label"),
            "features",
        )
    )
