"""Customer acquisition, retention and churn. Orders are aggregated by customer and month or day before sorting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.amounts import line_amount, money_sum
from lakemart.operators.groups import per_key
from lakemart.operators.running import top_per_group
from lakemart.plans.sales import Shop


def monthly_growth_accounting(shop: Shop, as_of: date) -> DataFrame:
    """Break down monthly buyer counts and revenue by lifecycle status (``flow``).

    A buyer is ``new`` in the month of their first order, ``retained`` if they also ordered in the previous month, and
    otherwise ``reactivated``. One who ordered last month but not this month is ``lapsed``, with last month's revenue,
    unless this month starts after ``as_of``. Includes all orders with a date and a customer ID.
    """
    month = F.col("month_start")
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    order_totals = per_key(
        shop.order_items, ["order_id"], money_sum(line_amount()).alias("revenue")
    )
    orders = _customer_orders(shop).join(order_totals, "order_id", "left")
    by_month = orders.groupBy(
        "customer_id", F.trunc("date_day", "month").alias("month_start")
    )
    prev_active_month = F.lag(month).over(customer_window)
    next_month = F.add_months(month, 1)
    flow = (
        F.when(prev_active_month.isNull(), "new")
        .when(F.add_months(prev_active_month, 1) == month, "retained")
        .otherwise("reactivated")
    )
    lapses_next_month = ~F.lead(month).over(customer_window).eqNullSafe(next_month) & (
        next_month <= as_of
    )
    active_months = by_month.agg(F.sum("revenue").alias("revenue")).withColumns(
        {"flow": flow, "lapsed_in": F.when(lapses_next_month, next_month)}
    )
    stacked_flows = F.stack(
        F.lit(2), month, F.col("flow"), F.col("lapsed_in"), F.lit("lapsed")
    ).alias("month_start", "flow")
    by_flow = (
        active_months.select(stacked_flows, "revenue")
        .filter(month.isNotNull())
        .groupBy("month_start", "flow")
    )
    return by_flow.agg(
        F.count("*").alias("customer_count"), money_sum("revenue").alias("revenue")
    )


def repeat_purchase_curve(shop: Shop, as_of: date) -> DataFrame:
    """Estimate the fraction of customers who have repurchased within ``days`` days of their first order.

    Uses the Kaplan-Meier estimator, with cohorts by quarter of first order. Customers who haven't repurchased are
    right-censored at ``as_of`` to avoid bias against recent cohorts; ``waiting`` is the number at risk.
    Orders dated after ``as_of`` are ignored.
    """
    order_days = (
        _customer_orders(shop)
        .filter(F.col("date_day") <= as_of)
        .select("customer_id", "date_day")
        .distinct()
    )
    first_order_date = F.min("date_day")
    has_repurchased = F.count("*") > 1
    observation_end = F.when(has_repurchased, F.max("date_day")).otherwise(as_of)
    customers = (
        top_per_group(order_days, ["customer_id"], ["date_day"], 2)
        .groupBy("customer_id")
        .agg(
            F.trunc(first_order_date, "quarter").alias("cohort_quarter"),
            F.datediff(observation_end, first_order_date).cast("bigint").alias("days"),
            has_repurchased.alias("has_returned"),
        )
    )
    event_table = customers.groupBy("cohort_quarter", "days").agg(
        F.count("*").alias("customers"), F.count_if("has_returned").alias("returned")
    )
    cohort_window = Window.partitionBy("cohort_quarter")
    risk_table = event_table.withColumn(
        "waiting", F.sum("customers").over(cohort_window.orderBy(F.desc("days")))
    )
    survival_prob = F.product(1 - F.col("returned") / F.col("waiting")).over(
        cohort_window.orderBy("days")
    )
    return risk_table.filter(F.col("returned") > 0).select(
        "cohort_quarter",
        "days",
        "waiting",
        "returned",
        (1 - survival_prob).alias("returned_share"),
    )


def _customer_orders(shop: Shop) -> DataFrame:
    return shop.dated_orders().filter(F.isnotnull("customer_id"))
