"""Time series operators.

Each aggregates a key's events into fixed time slots, or partitions them into time blocks, before sorting.
The number of rows that one task sorts is therefore bounded by the time range, not by the key's event count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import to_micros, time_slot
from lakemart.operators.batch import Batch
from lakemart.operators.bitmaps import find_consecutive_runs

_SLOTS_PER_BLOCK = 64


def trailing_days_sum(value: Column, key: str, days: int) -> Column:
    """Sum a key's daily ``value`` over the ``days`` days before each ``date_day``. Missing days count as 0.

    Computed as the difference of two running sums, because Spark would recompute a sliding frame for every row.
    """
    window = Window.partitionBy(key).orderBy(F.unix_date("date_day"))
    sum_before_day, sum_before_period = (
        F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -offset)),
            F.lit(0),
        )
        for offset in (1, days + 1)
    )
    return sum_before_day - sum_before_period


def events_to_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into spans ``(key, first_at, last_at, events)`` that never cross a session boundary."""
    slots = events.groupBy(key, time_slot(time_col, gap).alias("_slot"))
    spans = slots.agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("events"),
    )
    return spans.drop("_slot")


def merge_sessions(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap`` apart into sessions, which have the same schema."""
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max(F.unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", F.unix_micros("first_at") > max_previous_end + to_micros(gap)
    )
    sessions = flagged.withColumn(
        "_session", F.count_if("_opens").over(window)
    ).groupBy(key, "_session")
    return sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
    ).drop("_session")


def find_nearby_sessions(
    sessions: DataFrame, spans: Batch, key: str, gap: timedelta
) -> DataFrame:
    """Return the sessions that new ``spans`` from :func:`events_to_spans` may extend. All others are unaffected.

    A session is near a span with the same key if it is within ``gap`` of the span's time block. The batch must
    have min/max statistics for ``first_at`` and ``last_at``, whose range is pushed down to the sessions scan.
    """
    earliest = F.timestamp_micros(
        F.unix_micros(spans.bound("least", "first_at")) - to_micros(gap)
    )
    latest = F.timestamp_micros(
        F.unix_micros(spans.bound("greatest", "last_at")) + to_micros(gap)
    )
    candidates = sessions.filter(
        (F.col("last_at") >= earliest) & (F.col("first_at") <= latest)
    )
    block_duration = gap * _SLOTS_PER_BLOCK
    nearby_blocks = _explode_time_buckets(
        F.unix_micros("first_at") - to_micros(gap),
        F.unix_micros("last_at") + to_micros(gap),
        to_micros(block_duration),
    )
    span_blocks = spans.rows.select(
        key, time_slot("first_at", block_duration).alias("_block")
    )
    return (
        candidates.withColumn("_block", nearby_blocks)
        .join(span_blocks, [key, "_block"], "left_semi")
        .drop("_block")
        .distinct()
    )


def find_slot_gaps(df: DataFrame, key: str, slot_col: str) -> DataFrame:
    """Return the gaps between each key's observed slots as inclusive ``first_slot`` to ``last_slot`` ranges.

    Only the runs of consecutive slots are sorted, not the individual slots.
    """
    next_run_start = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    runs = find_consecutive_runs(df, slot_col, key)
    gaps = runs.select(
        key,
        (F.col("last") + 1).alias("first_slot"),
        (next_run_start - 1).alias("last_slot"),
    )
    return gaps.filter(F.col("first_slot") <= F.col("last_slot"))


def fill_slots(
    series: DataFrame, key: str, slot_col: str, value_col: str, max_gap_slots: int
) -> DataFrame:
    """Fill gaps in a series so that it has one row per key and slot, from each key's first slot through its last.

    ``origin`` is ``observed``, ``interpolated`` (linearly, in gaps of at most ``max_gap_slots`` slots) or
    ``missing``, with a null value.
    """
    window = Window.partitionBy(key).orderBy(slot_col)
    distance = F.col("_distance")
    step = F.col("_step")
    segments = series.withColumns(
        {
            "_distance": F.coalesce(
                F.lead(slot_col).over(window) - F.col(slot_col), F.lit(1)
            ),
            "_rise": F.lead(value_col).over(window) - F.col(value_col),
        }
    ).withColumn("_step", F.explode(F.sequence(F.lit(0), distance - 1)))
    is_observed = step == 0
    can_interpolate = distance - 1 <= max_gap_slots
    interpolated_value = F.col(value_col) + F.col("_rise") * step / distance
    return segments.select(
        key,
        (F.col(slot_col) + step).alias(slot_col),
        F.when(is_observed, F.col(value_col))
        .when(can_interpolate, interpolated_value)
        .alias(value_col),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time_col: str,
    reading_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each event to its key's latest reading at or before the event time, within ``tolerance``.

    Readings must be unique by key and time. Each gets a validity interval in which it is the latest, and events
    are matched to intervals by an equi-join on a time slot, so the events themselves are never sorted or grouped.
    """
    slot_micros = to_micros(tolerance)
    block_micros = slot_micros * _SLOTS_PER_BLOCK
    reading_micros = F.unix_micros(reading_time_col)
    event_micros = F.unix_micros(event_time_col)

    readings_by_block = readings.withColumn(
        "_block",
        _explode_time_buckets(
            reading_micros, reading_micros + slot_micros, block_micros
        ),
    )
    next_reading_micros = F.lead(reading_micros).over(
        Window.partitionBy(key, "_block").orderBy(reading_time_col)
    )
    intervals = readings_by_block.withColumns(
        {
            "_from": F.greatest(reading_micros, F.col("_block") * block_micros),
            "_until": F.least(
                reading_micros + slot_micros,
                next_reading_micros - 1,
                (F.col("_block") + 1) * block_micros - 1,
            ),
        }
    ).filter(F.col("_from") <= F.col("_until"))
    intervals_by_slot = intervals.withColumn(
        "_slot", _explode_time_buckets(F.col("_from"), F.col("_until"), slot_micros)
    )

    join_condition = (
        (F.col(key) == F.col("_key"))
        & (_time_bucket(event_micros, slot_micros) == F.col("_slot"))
        & event_micros.between(F.col("_from"), F.col("_until"))
    )
    joined = events.join(
        intervals_by_slot.withColumnRenamed(key, "_key"), join_condition, "left"
    )
    return joined.drop("_key", "_block", "_slot", "_from", "_until")


def _time_bucket(epoch_micros: Column, bucket_micros: int) -> Column:
    """Return the bucket index by integer floor division, as a double can't represent every microsecond timestamp."""
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)),
        F.lit(bucket_micros),
    )


def _explode_time_buckets(
    start_micros: Column, end_micros: Column, bucket_micros: int
) -> Column:
    return F.explode(
        F.sequence(
            _time_bucket(start_micros, bucket_micros),
            _time_bucket(end_micros, bucket_micros),
        )
    )
