"""Customer analytics: RFM scores, cohort retention and market reach by city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import (
    MONEY_TOTAL,
    finite_or_null,
    money_sum,
    money_or_zero,
    safe_divide,
)
from lakemart.functions.dates import CALENDAR, Calendar, month_diff, utc_month
from lakemart.operators.running import sum_before, with_running_aggregates
from lakemart.plans.sales import Shop
from lakemart.storage.scratch import materialize


def buyer_totals(shop: Shop) -> DataFrame:
    """Return ``recency_days`` as of the calendar's end, ``order_count`` and ``revenue`` per customer with sales."""
    recency = F.datediff(F.lit(shop.calendar.day_after), F.max("date_day"))
    return (
        shop.sales_orders()
        .groupBy("customer_id")
        .agg(
            recency.cast("bigint").alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def rfm_scores(shop: Shop, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_buckets`` by the exact fraction of buyers ranked lower. Ties share a score.

    Only distinct values are ranked to find the quantile thresholds. Buyers are then compared with those
    thresholds, which avoids sorting the buyers or joining them to their ranks.
    """
    buyers = materialize(buyer_totals(shop))
    buyer_count = buyers.count()
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    values = F.array(*(metric.cast(MONEY_TOTAL) for metric in metrics.values()))
    histogram = (
        buyers.select(F.posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_aggregates(
        histogram, ["measure", "value"], before=sum_before(F.col("count"))
    )
    count_below = F.col("before") - F.col("measure").cast("bigint") * buyer_count

    def compute_thresholds(metric_index: int) -> Column:
        conditions = (
            (F.col("measure") == metric_index)
            & (count_below * num_buckets >= bucket * buyer_count)
            for bucket in range(1, num_buckets)
        )
        return F.array(
            *(F.min(F.when(condition, F.col("value"))) for condition in conditions)
        )

    thresholds = ranked.agg(
        F.array(*map(compute_thresholds, range(len(metrics))))
    ).scalar()

    def compute_score(metric_index: int, metric: Column) -> Column:
        thresholds_met = F.filter(
            F.col("table")[metric_index], lambda threshold: metric >= threshold
        )
        return 1 + F.size(thresholds_met).cast("bigint")

    scores = {
        name: compute_score(metric_index, metric)
        for metric_index, (name, metric) in enumerate(metrics.items())
    }
    return buyers.withColumn("table", thresholds).withColumns(scores).drop("table")


def monthly_retention(
    customers: DataFrame, orders: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that ordered in each month from sign-up onward."""
    customer_cohorts = customers.select(
        "customer_id", utc_month("created_at").alias("cohort_month")
    ).dropna()
    activity = orders.filter(calendar.contains("order_date")).select(
        "customer_id", utc_month("order_date").alias("activity_month")
    )
    key_cols = ["cohort_month", "activity_month"]
    active_counts = (
        activity.distinct()
        .join(customer_cohorts, "customer_id")
        .groupBy(key_cols)
        .agg(F.count("*").alias("active"))
    )
    cohort_spine = (
        customer_cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("activity_month", F.explode(calendar.months()))
        .filter(F.col("activity_month") >= F.col("cohort_month"))
    )
    return cohort_spine.join(active_counts, key_cols, "left").select(
        *key_cols,
        month_diff(*key_cols).cast("bigint").alias("months_since"),
        "cohort_size",
        F.zeroifnull("active").alias("active_customers"),
        (F.zeroifnull("active") / F.col("cohort_size")).alias("retention"),
    )


def market_reach(shop: Shop, locations: DataFrame) -> DataFrame:
    """Return customer and buyer counts, revenue and buyers per 1,000 residents for each city in ``locations``."""
    city_key = ["city", "country"]
    cities = (
        locations.dropna(subset=city_key)
        .groupBy(city_key)
        .agg(
            F.max("population").alias("population"),
            F.max(finite_or_null("avg_income")).alias("avg_income"),
        )
    )
    customer_totals = shop.customers.select("customer_id", *city_key).join(
        buyer_totals(shop), "customer_id", "left"
    )
    city_totals = customer_totals.groupBy(city_key).agg(
        F.count("*").alias("customers"),
        F.count("order_count").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )
    buyer_count = F.zeroifnull("buyers")
    population = F.col("population")
    return cities.join(city_totals, city_key, "left").select(
        *cities.columns,
        F.zeroifnull("customers").alias("customer_count"),
        buyer_count.alias("buyer_count"),
        money_or_zero("revenue").alias("revenue"),
        F.when(population > 0, safe_divide(1000 * buyer_count, population)).alias(
            "buyers_per_thousand"
        ),
    )
