"""Campaign spend, performance and revenue attribution.

A campaign is active from ``start_date`` to ``end_date`` inclusive and is matched on exact city. To avoid skew on busy
cities, sales are pre-aggregated by city and day before being joined to campaigns, and campaigns are never self-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.amounts import money_sum, safe_divide
from lakemart.functions.dates import CALENDAR, Calendar, month_starts
from lakemart.operators.spans import (
    SpanAggregate,
    aggregate_over_spans,
    with_cumulative_totals,
)
from lakemart.storage.scratch import materialize


def filter_valid_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return campaigns with a non-null city and a valid date range."""
    return campaigns.filter(
        F.col("city").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )


def duration_days() -> Column:
    return F.datediff("end_date", "start_date") + 1


def explode_calendar_days(calendar: Calendar) -> Column:
    """Explode a date range into one ``date_day`` row per day, clipped to the calendar."""
    start = F.greatest("start_date", F.lit(calendar.first_day))
    end = F.least("end_date", F.lit(calendar.last_day))
    return F.explode(F.when(start <= end, F.sequence(start, end))).alias("date_day")


def get_daily_active_campaigns(
    campaigns: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return ``campaign_count`` and ``latest_id`` (most recently started) per city and day with active campaigns."""
    by_span = filter_valid_campaigns(campaigns).groupBy(
        "city", "start_date", "end_date"
    )
    span_counts = by_span.agg(
        F.count("*").alias("campaigns"), F.max("campaign_id").alias("campaign_id")
    )
    return (
        span_counts.select("*", explode_calendar_days(calendar))
        .groupBy("city", "date_day")
        .agg(
            F.sum("campaigns").alias("campaign_count"),
            F.max(F.struct("start_date", "campaign_id"))["campaign_id"].alias(
                "latest_id"
            ),
        )
    )


def compute_campaign_performance(
    campaigns: DataFrame, daily_sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare city sales during each campaign with the preceding period of equal length and with campaign spend."""
    baseline_end = F.date_sub("start_date", 1)
    boundary_dates = F.array(
        F.date_sub(baseline_end, duration_days()), baseline_end, F.col("end_date")
    )
    boundaries = filter_valid_campaigns(campaigns).select(
        "campaign_id",
        "channel",
        "spend",
        "city",
        F.posexplode(boundary_dates).alias("edge", "date_day"),
    )

    def sum_over_period(measure: str, start_index: int) -> Column:
        sign = F.when(F.col("edge") == start_index, -1).when(
            F.col("edge") == start_index + 1, 1
        )
        return F.sum(sign * F.col(measure))

    totals = (
        with_cumulative_totals(
            boundaries, daily_sales, "city", ["order_count", "revenue"], calendar
        )
        .groupBy("campaign_id", "channel", "spend")
        .agg(
            sum_over_period("order_count", 1).alias("order_count"),
            sum_over_period("revenue", 1).alias("revenue"),
            sum_over_period("revenue", 0).alias("revenue_before"),
        )
    )
    revenue = F.col("revenue")
    baseline = F.col("revenue_before")
    spend = F.col("spend")
    return totals.withColumns(
        {
            "uplift": F.when(baseline > 0, safe_divide(revenue - baseline, baseline)),
            "revenue_per_spend": F.when(spend > 0, safe_divide(revenue, spend)),
        }
    )


def attribute_revenue(
    campaigns: DataFrame, daily_sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Attribute daily city revenue to active campaigns in two ways: split evenly, and in full to the latest started.

    Unattributed revenue goes to a row with a null ``campaign_id``, so each revenue column sums to total revenue.
    """
    city_days = materialize(
        daily_sales.join(
            get_daily_active_campaigns(campaigns, calendar),
            ["city", "date_day"],
            "left",
        )
    )
    # Sum shares as decimals to avoid precision loss when subtracting running totals.
    share = safe_divide(F.col("revenue"), F.col("campaign_count")).cast(
        "decimal(38,12)"
    )
    boundary_dates = F.array(F.date_sub("start_date", 1), F.col("end_date"))
    boundaries = filter_valid_campaigns(campaigns).select(
        "campaign_id", "city", F.posexplode(boundary_dates).alias("edge", "date_day")
    )
    even_split = with_cumulative_totals(
        boundaries, city_days.withColumn("even", share), "city", ["even"], calendar
    ).select(
        "campaign_id",
        F.when(F.col("edge") == 0, -F.col("even"))
        .otherwise(F.col("even"))
        .alias("even"),
    )
    latest_started = city_days.select(
        F.col("latest_id").alias("campaign_id"), "revenue"
    )
    unattributed = city_days.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("bigint").alias("campaign_id")
    )

    attributions = even_split.unionByName(
        latest_started, allowMissingColumns=True
    ).unionByName(unattributed, allowMissingColumns=True)
    even_revenue = F.coalesce(
        F.sum("even").cast("double"), money_sum("revenue").cast("double")
    )
    return attributions.groupBy("campaign_id").agg(
        even_revenue.alias("even_revenue"), money_sum("revenue").alias("latest_revenue")
    )


def count_overlaps(campaigns: DataFrame) -> DataFrame:
    """For each campaign, compute the number of overlapping campaigns in its city and the peak concurrency.

    The overlap count is the number of other campaigns started by its end date, minus those ended before its start date.
    """
    valid_campaigns = filter_valid_campaigns(campaigns).select(
        "campaign_id", "channel", "city", "start_date", "end_date"
    )
    city_counts = materialize(_cumulative_campaign_counts(valid_campaigns, ["city"]))
    active_counts = city_counts.filter(F.col("starts") > 0).select(
        "city", "date_day", (F.col("started") - F.col("ended_before")).alias("running")
    )
    overlaps = aggregate_over_spans(
        valid_campaigns,
        active_counts,
        "city",
        peak_running=SpanAggregate("running", F.greatest),
    )
    overlaps = _with_overlap_count(overlaps, city_counts, ["city"], "overlapping")
    overlaps = _with_overlap_count(
        overlaps,
        _cumulative_campaign_counts(valid_campaigns, ["city", "channel"]),
        ["city", "channel"],
        "same_channel",
    )
    return overlaps.select("campaign_id", "overlapping", "same_channel", "peak_running")


def monthly_channel_spend(campaigns: DataFrame) -> DataFrame:
    """Prorate campaign spend and budget by active days, and aggregate by channel and month.

    Each month's amount is the difference between rounded cumulative totals, so a campaign's monthly
    amounts sum to its total to the cent.
    """
    valid_campaigns = campaigns.dropna(subset=["budget", "spend"]).filter(
        F.col("start_date") <= F.col("end_date")
    )
    campaign_months = valid_campaigns.withColumn(
        "month_start", F.explode(month_starts(F.col("start_date"), F.col("end_date")))
    )
    days_before = F.greatest(F.datediff("month_start", "start_date"), F.lit(0))
    days_through = F.least(
        F.datediff(F.last_day("month_start"), "start_date") + 1, duration_days()
    )

    def sum_prorated(amount_col: str) -> Column:
        end_total, start_total = (
            F.round(F.col(amount_col) * days / duration_days(), 2)
            for days in (days_through, days_before)
        )
        return money_sum(end_total - start_total).alias(amount_col)

    by_month = campaign_months.groupBy("channel", "month_start")
    return by_month.agg(
        F.count("*").alias("campaign_count"),
        sum_prorated("spend"),
        sum_prorated("budget"),
    )


def _cumulative_campaign_counts(
    campaigns: DataFrame, group_cols: list[str]
) -> DataFrame:
    """For each start or end date in a group, count the campaigns started by that date and those ended before it."""
    events = campaigns.select(
        *group_cols,
        F.posexplode(F.array("start_date", "end_date")).alias("is_end", "date_day"),
    )
    daily_counts = events.groupBy(*group_cols, "date_day").agg(
        F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    window = Window.partitionBy(*group_cols).orderBy("date_day")
    return daily_counts.withColumns(
        {
            "started": F.sum("starts").over(window),
            "ended_before": F.sum("ends").over(window) - F.col("ends"),
        }
    )


def _with_overlap_count(
    campaigns: DataFrame,
    cumulative_counts: DataFrame,
    group_cols: list[str],
    output_col: str,
) -> DataFrame:
    for date_col, count_col in (
        ("end_date", "started"),
        ("start_date", "ended_before"),
    ):
        campaigns = campaigns.join(
            cumulative_counts.select(
                *group_cols, F.col("date_day").alias(date_col), count_col
            ),
            [*group_cols, date_col],
            "left",
        )
    overlap_count = F.zeroifnull(F.col("started") - F.col("ended_before") - 1)
    return campaigns.withColumn(output_col, overlap_count).drop(
        "started", "ended_before"
    )
