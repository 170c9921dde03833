"""Fetch and parse weather API responses: JSON documents whose ``hourly`` object holds parallel arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakemart.functions.amounts import parse_id
from lakemart.functions.dates import matches_date_format
from lakemart.sources.tables import REAL, TEXT, WEATHER_MEASURES, build_schema
from lakemart.storage.scratch import materialize

TIME_PATTERN = "yyyy-MM-dd'T'HH:mm"

_HOURLY_SCHEMA = build_schema(
    time=ArrayType(TEXT), **dict.fromkeys(WEATHER_MEASURES, ArrayType(REAL))
)
RESPONSE_SCHEMA = build_schema(utc_offset_seconds=TEXT, hourly=_HOURLY_SCHEMA)

_ENVELOPE_SCHEMA = build_schema(
    parts=ArrayType(StructType([*RESPONSE_SCHEMA, *build_schema(seal=TEXT)])),
    malformed=TEXT,
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response ``body`` into the ``times`` and measure arrays, a UTC offset and a ``problem`` code.

    ``problem`` is null for a valid body, otherwise ``no_body``, ``malformed``, ``no_times`` or ``unequal_arrays``.
    """
    # Spark ignores anything after the first JSON value, so wrap the body in two hash sentinels that it cannot forge.
    # The body is exactly one JSON value if both sentinels are parsed in their expected positions.
    sentinel = F.xxhash64("body").cast("string")
    envelope = F.format_string(
        '{"parts":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}', sentinel, "body"
    )
    parsed_df = responses_df.withColumn(
        "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    arrays_df = parsed_df.withColumn("answer", F.get("parsed.parts", 1)).select(
        "*", "answer.hourly.*"
    )
    is_well_formed = F.isnull("parsed.malformed") & F.col(
        "parsed.parts.seal"
    ).eqNullSafe(F.array(sentinel, F.lit(None), sentinel))
    lengths = [F.array_size(name) for name in _HOURLY_SCHEMA.names]
    error_code = (
        F.when(F.isnull("body"), "no_body")
        .when(~is_well_formed, "malformed")
        .when(F.isnull("time"), "no_times")
        .when(F.least(*lengths) != F.greatest(*lengths), "unequal_arrays")
    )
    return arrays_df.select(
        "response_id",
        "location",
        "fetched_at",
        parse_id(F.col("answer.utc_offset_seconds"))
        .try_cast("int")
        .alias("utc_offset_seconds"),
        F.transform("time", _parse_as_utc).alias("times"),
        *WEATHER_MEASURES,
        error_code.alias("problem"),
    )


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation, with the reason."""
    return parsed_df.where(F.isnotnull("problem")).select(
        "response_id", "location", "fetched_at", "problem"
    )


def explode_hourly_readings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per 1-based array ``position``, dropping invalid timestamps.

    The API returns local wall-clock times. ``observed_at`` is that time labelled as UTC, following the warehouse
    convention; ``true_utc`` is the actual UTC timestamp, if the response includes its offset.
    """
    measure_arrays = (
        F.coalesce(name, F.array()).alias(name) for name in WEATHER_MEASURES
    )
    exploded = F.posexplode(
        F.arrays_zip(F.col("times").alias("observed_at"), *measure_arrays)
    ).alias("index", "hour")
    hourly_df = (
        parsed_df.where(F.isnull("problem"))
        .select("*", exploded)
        .where(F.isnotnull("hour.observed_at"))
    )
    return hourly_df.select(
        "response_id",
        (F.col("index") + 1).cast("bigint").alias("position"),
        "location",
        "fetched_at",
        "hour.observed_at",
        F.timestamp_seconds(
            F.unix_seconds("hour.observed_at") - F.col("utc_offset_seconds")
        ).alias("true_utc"),
        *(f"hour.{name}" for name in WEATHER_MEASURES),
    )


def fetch_responses(
    plan_df: DataFrame,
    service_url: str,
    max_connections: int = 4,
    download: Callable[[str], str] | None = None,
) -> DataFrame:
    """Call the API for each ``city, latitude, longitude, start_date, end_date`` row and materialize the responses.

    At most ``max_connections`` tasks send requests concurrently. A failed request fails its task, which Spark retries.
    The result has the columns of ``weather_responses``.
    """

    def http_get(url: str) -> str:
        with urlopen(url, timeout=60) as response:
            return response.read().decode()

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common_params = {"hourly": WEATHER_MEASURES, "timezone": "auto"}
        for batch in batches:
            for request in batch.to_dict("records"):
                city = request.pop("city")
                body = (download or http_get)(
                    f"{service_url}?{urlencode(request | common_params, doseq=True)}"
                )
                yield pd.DataFrame({"location": [city], "body": [body]})

    requests_df = plan_df.select(
        "city", "latitude", "longitude", "start_date", "end_date"
    ).repartition(max_connections)
    responses_df = requests_df.mapInPandas(
        fetch_partition, "location string, body string"
    )
    fetched_at = F.current_timestamp()
    response_id = F.xxhash64(fetched_at, F.monotonically_increasing_id()).alias(
        "response_id"
    )
    return materialize(
        responses_df.select(
            response_id, "location", fetched_at.alias("fetched_at"), "body"
        )
    )


def _parse_as_utc(wall_time: Column) -> Column:
    return F.when(
        matches_date_format(wall_time, TIME_PATTERN),
        F.concat(wall_time, F.lit(":00Z")).try_cast("timestamp"),
    )
