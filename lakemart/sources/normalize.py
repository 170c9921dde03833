"""Normalize extracts to the warehouse types: time zone-aware timestamps and exact decimals for money."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from lakemart.functions.amounts import MONEY, to_money
from lakemart.functions.dates import wall_time_to_instant


def get_timestamp_ntz_columns(df: DataFrame) -> list[str]:
    """Return the names of the ``timestamp_ntz`` columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]


def localize_timestamps(
    df: DataFrame, time_zone: str = "UTC", suffix: str = ""
) -> DataFrame:
    """Localize every ``timestamp_ntz`` column to ``time_zone``, in place or as a new ``<column><suffix>`` column."""
    return df.withColumns(
        {
            name + suffix: wall_time_to_instant(F.col(name), time_zone)
            for name in get_timestamp_ntz_columns(df)
        }
    )


def cast_money_columns(df: DataFrame, money_columns: Collection[str]) -> DataFrame:
    """Cast floating-point ``money_columns`` to decimals with cent precision."""
    return df.withColumns({name: to_money(F.col(name)) for name in money_columns})


def conform_to_schema(
    df: DataFrame, schema: StructType, time_zone: str = "UTC"
) -> DataFrame:
    """Select and cast columns to match ``schema``. Dates become midnight where a timestamp is expected."""
    df = df.select(schema.names)
    column_types = [
        (field.name, field.dataType, df.schema[field.name].dataType) for field in schema
    ]
    date_columns = [
        name
        for name, expected, actual in column_types
        if (expected, actual) == (TimestampType(), DateType())
    ]
    money_columns = [
        name for name, expected, actual in column_types if expected == MONEY != actual
    ]
    localized_df = localize_timestamps(
        df.withColumns(
            {name: F.col(name).cast("timestamp_ntz") for name in date_columns}
        ),
        time_zone,
    )
    return cast_money_columns(localized_df, money_columns).select(
        *(F.col(name).cast(expected) for name, expected, _ in column_types)
    )
