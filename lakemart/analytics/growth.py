"""Same-store sales growth, which excludes newly opened stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import line_amount, money_sum, safe_divide
from lakemart.functions.dates import utc_date
from lakemart.operators.running import sum_before, with_running_aggregates
from lakemart.plans.sales import Shop
from lakemart.storage.scratch import materialize

# 52 weeks, so year-over-year comparisons use the same weekday.
PRIOR_YEAR_OFFSET_DAYS = 364


def same_store_growth(shop: Shop) -> DataFrame:
    """Compute daily revenue for all years, and year-over-year ``growth`` for stores opened before the prior-year date.

    Includes lines whose order has a date and a known store. Sales are aggregated to one row per day and shifted
    forward to the comparison date, which avoids a store-level self-join.
    """
    stores = shop.stores.select("store_id", utc_date("opened_at").alias("opened_on"))
    order_totals = shop.order_items.groupBy("order_id").agg(
        money_sum(line_amount()).alias("amount")
    )
    sales = order_totals.join(shop.dated_orders().join(stores, "store_id"), "order_id")

    def sum_revenue_after(days_open: int) -> Column:
        return money_sum(
            F.when(F.datediff("date_day", "opened_on") > days_open, F.col("amount"))
        )

    revenue_aggs = money_sum("amount").alias("revenue"), sum_revenue_after(
        PRIOR_YEAR_OFFSET_DAYS
    ).alias("same_store_revenue")
    by_day = sales.groupBy(F.col("date_day").alias("sales_day"))
    daily_sales = materialize(
        by_day.agg(*revenue_aggs, sum_revenue_after(0).alias("prior_revenue"))
    )
    prior_year_sales = daily_sales.select(
        F.date_add("sales_day", PRIOR_YEAR_OFFSET_DAYS).alias("sales_day"),
        "prior_revenue",
    )
    newly_comparable_stores = stores.select(
        F.date_add("opened_on", PRIOR_YEAR_OFFSET_DAYS + 1).alias("sales_day"),
        "store_id",
    ).dropna()
    daily_totals = (
        daily_sales.drop("prior_revenue")
        .unionByName(prior_year_sales, allowMissingColumns=True)
        .unionByName(newly_comparable_stores, allowMissingColumns=True)
        .groupBy("sales_day")
        .agg(
            F.max("revenue").alias("revenue"),
            F.count("store_id").alias("joining"),
            *(
                money_sum(name).alias(name)
                for name in ("same_store_revenue", "prior_revenue")
            ),
        )
    )
    with_store_counts = with_running_aggregates(
        daily_totals, ["sales_day"], joined=sum_before(F.col("joining"))
    ).filter(F.isnotnull("revenue"))
    current_revenue = F.col("same_store_revenue")
    prior_revenue = F.col("prior_revenue")
    comparable_store_count = (F.col("joined") + F.col("joining")).alias(
        "comparable_stores"
    )
    growth = F.when(
        prior_revenue > 0, safe_divide(current_revenue - prior_revenue, prior_revenue)
    ).alias("growth")
    return with_store_counts.select(
        "sales_day",
        "revenue",
        comparable_store_count,
        current_revenue,
        prior_revenue,
        growth,
    )
