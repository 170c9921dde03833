"""Source freshness checks that detect feeds that have silently gone stale."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import DAY, HOUR, to_micros
from lakemart.quality.checks import Tables


@dataclass(frozen=True)
class FreshnessThresholds:
    """The timestamp column that measures a table's freshness, and the ages that trigger a warning and an error."""

    table: str
    column: str
    warn_after: timedelta
    error_after: timedelta


# Orders are extracted every three days. Accounts, files and weather arrive daily, new products less often.
FEED_FRESHNESS = (
    FreshnessThresholds("order_extracts", "extracted_at", 4 * DAY, 7 * DAY),
    FreshnessThresholds("shop_customers", "created_at", 2 * DAY, 7 * DAY),
    FreshnessThresholds("shop_products", "created_at", 14 * DAY, 60 * DAY),
    FreshnessThresholds("campaign_files", "landed_at", 3 * DAY, 14 * DAY),
    FreshnessThresholds("weather_responses", "fetched_at", 2 * DAY, 7 * DAY),
    FreshnessThresholds("marketing_campaigns", "ingested_at", 7 * DAY, 30 * DAY),
    FreshnessThresholds("weather_hours", "ingested_at", 3 * DAY, 14 * DAY),
)


def check_freshness(
    configs: Iterable[FreshnessThresholds],
    tables: Tables,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each table's ``newest`` timestamp up to ``as_of`` (default: now), its age and a ``status``.

    Later rows are counted as ``future_rows`` and otherwise ignored, since one wrong year would mask a stale feed.
    A table with no timestamp at or before ``as_of`` is reported as an error.
    """
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    age = F.unix_micros(now) - F.unix_micros("newest")

    def check_table(config: FreshnessThresholds) -> DataFrame:
        timestamp = F.col(config.column)
        status = F.when(age <= to_micros(config.warn_after), "pass").when(
            age <= to_micros(config.error_after), "warn"
        )
        stats = tables[config.table].agg(
            F.lit(config.table).alias("table_name"),
            F.max(F.when(timestamp <= now, timestamp)).alias("newest"),
            F.count_if(timestamp > now).alias("future_rows"),
        )
        return stats.withColumns(
            {"age_hours": age / to_micros(HOUR), "status": status.otherwise("error")}
        )

    return reduce(DataFrame.unionByName, map(check_table, configs))
