"""Range joins between date spans and daily rows. A span runs from ``start_date`` to ``end_date``, inclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import Calendar
from lakemart.operators.groups import per_key
from lakemart.operators.partitioning import repartition_for_fan_out

BUCKET_DAYS = 16


@dataclass(frozen=True)
class SpanAggregate:
    """An aggregate of a daily ``column``: ``combine`` merges values in any order, ``finish`` finalizes the result."""

    column: str
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] | None = None

    def of(self, daily_rows: Column) -> Column:
        """Aggregate an array of daily rows, ignoring nulls."""
        values = F.array_compact(daily_rows[self.column])
        rest = F.slice(values, 2, F.size(daily_rows))
        return F.reduce(
            rest,
            F.get(values, 0),
            lambda acc, value: self.combine(acc, value),
            self.finish,
        )


def aggregate_over_spans(
    spans: DataFrame, daily: DataFrame, key: str, **aggregates: SpanAggregate
) -> DataFrame:
    """For each span, add aggregates of the ``daily`` rows with the same ``key`` and a ``date_day`` within the span.

    Spans with no matching rows get nulls. Duplicate spans are computed once. A key's spans that start in the same
    date bucket share one array of the daily rows they cover, and each filters and reduces that array locally.
    The daily values, which may be large, are therefore never shuffled or sorted once per span, and an open-ended
    span costs no more than the days that have data. ``daily`` should have about one row per key and day.
    """
    span_keys = [key, "start_date", "end_date"]
    bucket_keys = [key, "_bucket"]
    bucketed = spans.select(*span_keys, _bucket(F.col("start_date")).alias("_bucket"))
    bucket_bounds = per_key(
        bucketed,
        bucket_keys,
        F.min("start_date").alias("_first"),
        F.max("end_date").alias("_last"),
    )
    daily_in_range = daily.join(bucket_bounds, key).filter(
        F.col("date_day").between(F.col("_first"), F.col("_last"))
    )
    daily_rows = F.collect_list(F.struct(*daily.drop(key).columns)).alias("_days")
    bucket_arrays = (
        repartition_for_fan_out(daily_in_range.drop("_first", "_last"), *bucket_keys)
        .groupBy(*bucket_keys)
        .agg(daily_rows)
    )
    days_in_span = F.filter(
        "_days",
        lambda day: day["date_day"].between(F.col("start_date"), F.col("end_date")),
    )
    joined = (
        repartition_for_fan_out(bucketed.distinct(), *bucket_keys)
        .join(bucket_arrays.hint("merge"), bucket_keys)
        .withColumn("_days", days_in_span)
    )
    aggregated = joined.select(
        *span_keys,
        *(agg.of(F.col("_days")).alias(name) for name, agg in aggregates.items()),
    )
    return spans.join(aggregated, span_keys, "left")


def with_cumulative_totals(
    df: DataFrame,
    daily: DataFrame,
    key: str,
    measures: Sequence[str],
    calendar: Calendar,
) -> DataFrame:
    """For each ``(key, date_day)`` row, add the cumulative sums of the daily ``measures`` as of that day.

    The sum over a span of any length is the difference of two such lookups. ``daily`` has at most one
    row per key and calendar day; dates in ``df`` may fall outside the calendar.
    """
    window = Window.partitionBy(key).orderBy("date_day")
    valid_to = F.coalesce(
        F.date_sub(F.lead("date_day").over(window), 1), F.lit(calendar.last_day)
    )
    running_totals = daily.select(
        key,
        F.sequence("date_day", valid_to).alias("_days"),
        *(F.sum(measure).over(window).alias(measure) for measure in measures),
    ).select(key, F.explode("_days").alias("_day"), *measures)
    joined = df.withColumn("_day", F.least("date_day", F.lit(calendar.last_day))).join(
        running_totals, [key, "_day"], "left"
    )
    return joined.withColumns(
        {measure: F.zeroifnull(measure) for measure in measures}
    ).drop("_day")


def _bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BUCKET_DAYS)
