"""Weather data quality reports: duplicate hourly readings and values revised by the weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import finite_or_null
from lakemart.ingest.weather import READING_KEY
from lakemart.sources.tables import WEATHER_MEASURES


def repeated_hours(weather_df: DataFrame) -> DataFrame:
    """Find duplicate (location, timestamp) keys, which would cause join fan-out.

    ``conflicts`` lists the measures that differ between the duplicate rows. It is empty if all measures match.
    """

    def has_conflict(measure: str) -> Column:
        is_partially_null = F.count(measure).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(measure) != F.max(measure))

    conflicts = F.concat_ws(
        ",", *(F.when(has_conflict(measure), measure) for measure in WEATHER_MEASURES)
    )
    grouped = weather_df.filter(F.isnotnull("observed_at")).groupBy(*READING_KEY)
    return grouped.agg(
        F.count("*").alias("row_count"), conflicts.alias("conflicts")
    ).filter(F.col("row_count") > 1)


def summarize_revisions(readings_df: DataFrame) -> DataFrame:
    """Count the hours received more than once and summarize their revision sizes, per city and measure.

    Use this to decide whether refetching a day justifies the extra API calls.
    """
    revision_map = F.create_map(
        *(
            expr
            for name in WEATHER_MEASURES
            for expr in (F.lit(name), _revision_range(name))
        )
    )
    hourly_df = readings_df.groupBy(*READING_KEY).agg(revision_map.alias("revisions"))
    revisions_df = hourly_df.select(
        "location", F.explode("revisions").alias("measure", "revision")
    ).dropna()
    return revisions_df.groupBy("location", "measure").agg(
        F.count("*").alias("repeated_hours"),
        F.count_if(F.col("revision") > 0).alias("revised_hours"),
        F.avg("revision").alias("mean_revision"),
        F.max("revision").alias("max_revision"),
    )


def _revision_range(measure: str) -> Column:
    """Return the range (max - min) of an hour's finite values, or null if there are fewer than two."""
    value = finite_or_null(measure)
    return F.when(F.count(value) > 1, F.max(value) - F.min(value))
