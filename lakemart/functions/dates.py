"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert a Spark ``unix_micros`` value to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=epoch_micros)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @classmethod
    def of_year(cls, year: int) -> Calendar:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def day_after(self) -> date:
        return self.last_day + DAY

    def contains(self, timestamp_col: str) -> Column:
        """Build a simple timestamp range predicate that can be pushed down to the Parquet scan."""
        return F.col(timestamp_col).between(
            utc_midnight(self.first_day), datetime.combine(self.last_day, time.max, UTC)
        )

    def days(self) -> Column:
        """Return an array of all dates in the calendar."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))

    def months(self) -> Column:
        """Return an array with the first day of each month that overlaps the calendar."""
        return month_starts(F.lit(self.first_day), F.lit(self.last_day))


# Default date range for the star schema and reports.
CALENDAR = Calendar.of_year(2026)

FIRST_DAY_SETTING = "spark.lakemart.firstDay"
LAST_DAY_SETTING = "spark.lakemart.lastDay"
AS_OF_SETTING = "spark.lakemart.asOf"


def get_session_date(spark: SparkSession, config_key: str, default: date) -> date:
    return date.fromisoformat(spark.conf.get(config_key, default.isoformat()))


def get_session_calendar(spark: SparkSession) -> Calendar:
    """Return the calendar configured for the session's jobs."""
    first_day = get_session_date(spark, FIRST_DAY_SETTING, CALENDAR.first_day)
    return Calendar(
        first_day, get_session_date(spark, LAST_DAY_SETTING, CALENDAR.last_day)
    )


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole ``duration`` intervals between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / int(duration.total_seconds()))


def slot_start(slot: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a :func:`time_slot`."""
    return F.timestamp_seconds(slot * int(duration.total_seconds()))


def utc_hour(timestamp: Column | str) -> Column:
    return slot_start(time_slot(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_diff(earlier: Column | str, later: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def month_starts(first_day: Column, last_day: Column) -> Column:
    """Return an array of month start dates, from the month of ``first_day`` through that of ``last_day``."""
    offsets = F.sequence(F.lit(0), month_diff(first_day, last_day))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(first_day, "month"), offset)
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def sunday_week(day: Column | str) -> Column:
    """Return the week of the year, with weeks starting on Sunday. Days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def wall_time_to_instant(wall_time: Column, time_zone: str = "UTC") -> Column:
    """Interpret a naive timestamp as local time in ``time_zone``.

    Nonexistent or ambiguous times, such as at a DST transition, use the offset in effect before the transition.
    """
    parts = (
        extract(wall_time)
        for extract in (F.year, F.month, F.dayofmonth, F.hour, F.minute)
    )
    return F.make_timestamp(
        *parts, F.extract(F.lit("SECOND"), wall_time), F.lit(time_zone)
    )


def matches_date_format(text: Column, pattern: str) -> Column:
    """Check that the entire string matches a numeric date pattern, including zero padding."""
    regex_template = re.escape(pattern.replace("'", "")).replace("yyyy", "(?!0000)yyyy")
    return text.rlike(r"\A" + re.sub("[yMdHms]", "[0-9]", regex_template) + r"\z")


def parse_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a date in exactly this pattern, or return null. Invalid dates such as February 30 do not roll over."""
    return F.when(matches_date_format(text, pattern), F.try_to_date(text, pattern))
