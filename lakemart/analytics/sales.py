"""Sales reports by period, location and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.amounts import money_sum, money_or_zero, safe_divide
from lakemart.functions.dates import CALENDAR, DAY, Calendar, utc_date
from lakemart.functions.text import tidy
from lakemart.operators.running import (
    sum_before,
    top_per_group,
    with_running_aggregates,
)
from lakemart.operators.timeseries import trailing_days_sum
from lakemart.plans.dimensions import WEEKEND_DAYS, date_dimension
from lakemart.plans.sales import Shop, line_totals
from lakemart.quality.rules import outlier_grade

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95, "C": 100}


def monthly_sales(shop: Shop) -> DataFrame:
    """Return orders, customers, units and revenue for every month, with month-over-month growth within each year."""
    orders = shop.sales_orders()
    is_weekend = F.dayofweek("date_day").isin(*WEEKEND_DAYS)
    monthly_totals = orders.groupBy(
        F.year("date_day").alias("year"), F.month("date_day").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(is_weekend, F.col("revenue"))).alias("weekend_revenue"),
    )
    months = (
        date_dimension(orders.sparkSession, shop.calendar)
        .select("year", "month", "month_name")
        .distinct()
    )
    gap_filled = months.join(monthly_totals, ["year", "month"], "left").select(
        *months.columns,
        *(
            F.zeroifnull(count_col).alias(count_col)
            for count_col in ("order_count", "customer_count", "units")
        ),
        *(
            money_or_zero(amount_col).alias(amount_col)
            for amount_col in ("revenue", "weekend_revenue")
        ),
    )
    prior_revenue = F.lag("revenue").over(Window.partitionBy("year").orderBy("month"))
    return gap_filled.withColumn(
        "growth", safe_divide(F.col("revenue") - prior_revenue, prior_revenue)
    )


def sales_subtotals(shop: Shop) -> DataFrame:
    """Build a cube of line count, distinct order count and revenue over store city, product category and quarter.

    ``rolled_up`` is a bitmask of rolled-up dimensions: 4 for city, 2 for category and 1 for quarter. An order has one
    city and one quarter, so totals are additive across those; only category must be rolled up at order level.
    """
    by_order = shop.known_items().groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    )
    order_totals = by_order.agg(
        F.grouping("category").alias("all_categories"), *line_totals()
    )
    base_totals = (
        order_totals.join(shop.counted_orders(), "order_id")
        .groupBy(
            "category",
            "all_categories",
            "city",
            F.quarter("date_day").cast("bigint").alias("quarter"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    category_cols = ["category", "all_categories"]
    grouping_sets = [
        [*category_cols, "city", "quarter"],
        [*category_cols, "city"],
        [*category_cols, "quarter"],
        category_cols,
    ]
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (4 * F.grouping("city") + F.grouping("quarter")).alias("left_out"),
        F.sum("line_count").alias("line_count"),
        F.sum("orders").alias("order_count"),
        money_sum("revenue").alias("revenue"),
    )
    grouping_id = (
        (F.col("left_out") + 2 * F.col("all_categories"))
        .cast("bigint")
        .alias("rolled_up")
    )
    return cube.select(
        grouping_id,
        "city",
        "category",
        "quarter",
        "line_count",
        "order_count",
        "revenue",
    )


def net_revenue(shop: Shop) -> DataFrame:
    """Compute monthly revenue per category, gross and net of cancelled and returned orders.

    Other reports include all order statuses. ``return_rate`` is returned revenue divided by non-cancelled revenue.
    Includes lines from all dated orders, regardless of year. Lines with unknown products have a null category.
    """
    month = F.trunc("date_day", "month").alias("month_start")
    lines = shop.order_items.join(
        shop.products.select("product_id", "category"), "product_id", "left"
    )
    status_totals = (
        lines.join(shop.dated_orders(), "order_id")
        .groupBy("category", month, "status")
        .agg(*line_totals())
    )

    def sum_revenue_for(status: str) -> Column:
        return money_sum(F.when(tidy("status") == status, F.col("revenue"))).alias(
            f"{status}_revenue"
        )

    totals = status_totals.groupBy("category", "month_start").agg(
        money_sum("revenue").alias("gross_revenue"),
        sum_revenue_for("cancelled"),
        sum_revenue_for("returned"),
    )
    non_cancelled = F.col("gross_revenue") - F.col("cancelled_revenue")
    returned = F.col("returned_revenue")
    return totals.withColumns(
        {
            "net_revenue": non_cancelled - returned,
            "return_rate": safe_divide(returned, non_cancelled),
        }
    )


def best_sellers(shop: Shop, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by revenue per store city and month, breaking ties by smallest product ID."""
    month = F.month("date_day").cast("bigint").alias("month")
    totals = shop.sales_lines().groupBy("city", month, "product_id").agg(*line_totals())
    top_products = top_per_group(
        totals, ["city", "month"], [F.desc("revenue"), "product_id"], count
    )
    with_names = top_products.join(
        shop.products.select("product_id", "product_name"), "product_id"
    )
    return with_names.select(
        "city", "month", "position", "product_id", "product_name", "units", "revenue"
    )


def rolling_store_revenue(shop: Shop) -> DataFrame:
    """Return each store's gap-filled daily revenue from its first sale to its last, with rolling and running totals."""
    daily_revenue = (
        shop.sales_orders()
        .groupBy("store_id", "date_day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy("date_day")
    dates_until_next_sale = F.sequence(
        "date_day",
        F.coalesce(F.date_sub(F.lead("date_day").over(store_window), 1), "date_day"),
    )
    gap_filled = (
        daily_revenue.withColumn("days", dates_until_next_sale)
        .select(
            "store_id", "revenue", F.posexplode("days").alias("days_since", "date_day")
        )
        .select(
            "store_id",
            "date_day",
            money_or_zero(F.when(F.col("days_since") == 0, F.col("revenue"))).alias(
                "revenue"
            ),
        )
    )
    running_totals = gap_filled.withColumn(
        "revenue_ytd", F.sum("revenue").over(store_window)
    )
    rolling_sums = (
        (
            F.col("revenue_ytd")
            - money_or_zero(F.lag("revenue_ytd", days).over(store_window))
        ).alias(f"revenue_{days}d")
        for days in (7, 28)
    )
    return running_totals.select(
        "store_id", "date_day", "revenue", *rolling_sums, "revenue_ytd"
    )


def detect_order_spikes(
    orders: DataFrame, calendar: Calendar = CALENDAR, lookback_days: int = 28
) -> DataFrame:
    """Detect spikes in each store's daily order count against a trailing window, assigning severity by z-score.

    Days without orders count as 0. Thresholds are compared using integer arithmetic, so rounding cannot
    misclassify a z-score that is exactly on a threshold.
    """
    extended_calendar = Calendar(
        calendar.first_day - lookback_days * DAY, calendar.last_day
    )
    daily_counts = (
        orders.filter(
            extended_calendar.contains("order_date") & F.col("store_id").isNotNull()
        )
        .groupBy("store_id", utc_date("order_date").alias("date_day"))
        .agg(F.count("*").alias("order_count"))
    )
    count = F.col("order_count").cast("decimal(14,0)")
    powers = {"total": count, "squares": count * count}
    trailing_sums = daily_counts.withColumns(
        {
            name: trailing_days_sum(powers[name], "store_id", lookback_days)
            for name in powers
        }
    )

    # Over n days, scaled_diff = n * (count - mean) and scaled_variance = n * (n - 1) * sample variance.
    n = lookback_days
    total = F.col("total")
    scaled_diff = F.col("excess")
    scaled_variance = F.col("spread")
    stats = trailing_sums.withColumns(
        {"excess": n * count - total, "spread": n * F.col("squares") - total * total}
    )
    stddev = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))

    def z_score_exceeds(threshold: int) -> Column:
        return (
            n - 1
        ) * scaled_diff * scaled_diff > threshold * threshold * n * scaled_variance

    scored = stats.filter(
        (F.col("date_day") >= calendar.first_day)
        & (scaled_diff > 0)
        & (scaled_variance > 0)
    ).select(
        *daily_counts.columns,
        (total.cast("double") / n).alias("mean_before"),
        stddev.alias("stddev_before"),
        safe_divide(scaled_diff, n * stddev).alias("z_score"),
        outlier_grade(z_score_exceeds).alias("severity"),
    )
    return scored.filter(F.col("severity").isNotNull())


def abc_classes(shop: Shop) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = F.col("revenue")
    product_totals = (
        shop.sales_lines().groupBy("product_id").agg(*line_totals()).filter(revenue > 0)
    )
    ranked = with_running_aggregates(
        product_totals.select("product_id", "revenue"),
        [revenue.desc(), "product_id"],
        products_before=sum_before(F.lit(1)),
        revenue_before=sum_before(revenue),
    )
    preceding_revenue = F.col("revenue_before")
    total = F.col("total")
    abc_class = F.coalesce(
        *(
            F.when(preceding_revenue * 100 < total * threshold_pct, name)
            for name, threshold_pct in ABC_CLASSES.items()
        )
    )
    return ranked.withColumn("total", ranked.agg(F.sum(revenue)).scalar()).select(
        "product_id",
        (F.col("products_before") + 1).alias("position"),
        "revenue",
        safe_divide(preceding_revenue + revenue, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def city_day_sales(shop: Shop) -> DataFrame:
    """Return ``order_count`` and ``revenue`` for each store ``city`` and ``date_day`` with sales."""
    by_day = shop.sales_orders().groupBy("city", "date_day")
    return by_day.agg(
        F.count("*").alias("order_count"), money_sum("revenue").alias("revenue")
    )
