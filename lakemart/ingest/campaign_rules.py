"""File naming, parsing, validation and repair rules for campaign data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import is_plain_decimal, parse_id, parse_money
from lakemart.functions.dates import parse_date
from lakemart.operators.groups import keep_first, per_key

CAMPAIGN_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "city",
    "start_date",
    "end_date",
    "budget",
    "spend",
)
DATE_COLUMNS = ("start_date", "end_date")
RECORD_ORDER = ("file_name", "record_no")

# Known city misspellings in the marketing teams' files, mapped to the correct names.
CITY_CORRECTIONS = {"Belgrad": "Belgrade"}
# Alternative date formats used by the marketing teams, tried in order.
FALLBACK_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
)


def file_date() -> Column:
    """Extract the date digits from a ``file_name`` ending in ``_yyyyMMdd.csv``. Return null for a misnamed file."""
    return F.nullif(F.regexp_extract("file_name", r"_([0-9]{8})\.csv\z", 1), F.lit(""))


def has_invalid_budget() -> Column:
    """Check whether a raw budget is non-null but not a plain decimal, which suggests a malformed file."""
    return F.col("budget").isNotNull() & ~is_plain_decimal(F.col("budget"))


def parse_campaign_records(records: DataFrame) -> DataFrame:
    """Parse raw string fields into typed columns and correct city names. Unparseable values become null."""
    parsed = records.withColumns(
        {
            "campaign_id": parse_id(F.col("campaign_id")),
            "start_date": parse_date(F.col("start_date")),
            "end_date": parse_date(F.col("end_date")),
            "budget": parse_money(F.col("budget")),
            "spend": parse_money(F.col("spend")),
        }
    )
    return parsed.replace(CITY_CORRECTIONS, subset=["city"])


def first_validation_error() -> Column:
    """Return the first validation error for a parsed record with an ID, or null if the record is valid."""
    has_valid_dates = F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    has_missing_value = reduce(
        or_,
        (
            F.col(name).isNull()
            for name in ("campaign_name", "channel", "city", "budget")
        ),
    )
    return (
        F.when(F.col("spend").isNull(), "no_spend")
        .when(F.col("spend") < 0, "negative_spend")
        .when(~has_valid_dates, "bad_dates")
        .when(has_missing_value, "missing_value")
    )


def clean_campaigns(records: DataFrame, *, each_file_alone: bool = False) -> DataFrame:
    """Parse records and keep each campaign's first by file name and line, if valid. Lineage columns are preserved.

    Deduplication runs before validation, so a later duplicate never replaces an invalid first record.
    """
    parsed = parse_campaign_records(records).filter(F.col("campaign_id").isNotNull())
    if each_file_alone:
        deduplicated = keep_first(parsed, ["campaign_id", "file_name"], ["record_no"])
    else:
        deduplicated = keep_first(parsed, ["campaign_id"], RECORD_ORDER)
    return deduplicated.filter(first_validation_error().isNull())


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records dropped by :func:`clean_campaigns`, with the first ``reason`` and ``original`` raw values."""
    parsed = parse_campaign_records(
        records.withColumn("original", F.struct(*CAMPAIGN_COLUMNS))
    )
    position = F.struct(*RECORD_ORDER)
    first_positions = per_key(
        parsed, ["campaign_id"], F.min(position).alias("first_place")
    )
    reason = (
        F.when(F.col("campaign_id").isNull(), "bad_id")
        .when(position > F.col("first_place"), "duplicate")
        .otherwise(first_validation_error())
    )
    validated = parsed.join(first_positions, "campaign_id", "left").withColumn(
        "reason", reason
    )
    return validated.filter(F.col("reason").isNotNull()).select(
        *RECORD_ORDER, "campaign_id", "reason", "original"
    )


def repair_dates(
    records: DataFrame, formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Return each date field that fails ISO parsing, with the first match in ``formats`` and the parsed date."""
    raw_text = F.col("raw_text")
    date_map = F.create_map(
        *(part for name in DATE_COLUMNS for part in (F.lit(name), name))
    )
    fields = records.select(
        *RECORD_ORDER, F.explode(date_map).alias("column_name", "raw_text")
    )
    parsed_dates = {pattern: parse_date(raw_text, pattern) for pattern in formats}
    matched_format = F.coalesce(
        *(
            F.when(parsed.isNotNull(), pattern)
            for pattern, parsed in parsed_dates.items()
        )
    )
    unparsed = fields.filter(raw_text.isNotNull() & parse_date(raw_text).isNull())
    return unparsed.withColumns(
        {
            "matched_format": matched_format,
            "parsed_date": F.coalesce(*parsed_dates.values()),
        }
    )
