"""Schemas and readers for the input tables.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakemart.functions.amounts import MONEY

WHOLE = LongType()
REAL = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()

WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMN_TYPES = dict(
    order_id=WHOLE,
    customer_id=WHOLE,
    store_id=WHOLE,
    order_date=INSTANT,
    status=TEXT,
    updated_at=INSTANT,
)
ORDER_COLUMNS = tuple(_ORDER_COLUMN_TYPES)

SCHEMAS = {
    "shop_orders": build_schema(**_ORDER_COLUMN_TYPES),
    "order_extracts": build_schema(**_ORDER_COLUMN_TYPES, extracted_at=INSTANT),
    "shop_order_items": build_schema(
        order_item_id=WHOLE,
        order_id=WHOLE,
        product_id=WHOLE,
        quantity=WHOLE,
        unit_price=MONEY,
    ),
    "shop_customers": build_schema(
        customer_id=WHOLE,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        city=TEXT,
        country=TEXT,
        created_at=INSTANT,
    ),
    "shop_products": build_schema(
        product_id=WHOLE,
        product_name=TEXT,
        category=TEXT,
        unit_price=MONEY,
        created_at=INSTANT,
    ),
    "shop_stores": build_schema(
        store_id=WHOLE, store_name=TEXT, city=TEXT, country=TEXT, opened_at=INSTANT
    ),
    "city_locations": build_schema(
        city=TEXT,
        country=TEXT,
        population=WHOLE,
        avg_income=REAL,
        latitude=REAL,
        longitude=REAL,
    ),
    "campaign_files": build_schema(file_name=TEXT, landed_at=INSTANT, content=TEXT),
    "marketing_campaigns": build_schema(
        campaign_id=WHOLE,
        campaign_name=TEXT,
        channel=TEXT,
        city=TEXT,
        start_date=DATE,
        end_date=DATE,
        budget=MONEY,
        spend=MONEY,
        ingested_at=INSTANT,
    ),
    "weather_responses": build_schema(
        response_id=WHOLE, location=TEXT, fetched_at=INSTANT, body=TEXT
    ),
    "weather_hours": build_schema(
        location=TEXT,
        observed_at=INSTANT,
        **dict.fromkeys(WEATHER_MEASURES, REAL),
        ingested_at=INSTANT,
    ),
    "load_marks": build_schema(
        table_name=TEXT, watermark_value=TEXT, completed_at=INSTANT
    ),
    "events": build_schema(event_id=WHOLE, ts=TimestampNTZType(), value=REAL),
}

# Maps each master data table to the table that holds its later full snapshots.
SNAPSHOT_TABLES = {
    "shop_customers": "customer_snapshots",
    "shop_products": "product_snapshots",
    "shop_stores": "store_snapshots",
}
SCHEMAS |= {
    snapshot_table: StructType([*SCHEMAS[feed], *build_schema(extracted_at=INSTANT)])
    for feed, snapshot_table in SNAPSHOT_TABLES.items()
}

SHOP_TABLES = (
    "shop_orders",
    "shop_order_items",
    "shop_customers",
    "shop_products",
    "shop_stores",
)


@runtime_checkable
class LoadedFeeds(Protocol):
    """A source of input tables, such as a warehouse, that can be used instead of a data directory."""

    def read_feed(self, feed: str) -> DataFrame: ...


# A data directory path or a warehouse.
Inputs = str | LoadedFeeds


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def get_id_column(name: str) -> str:
    """Return the primary key column of a shop or campaign table."""
    return SCHEMAS[name].names[0]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a table with its declared schema. No data file is opened until an action runs."""
    if isinstance(inputs, LoadedFeeds):
        return inputs.read_feed(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(inputs, name))


def read_tables(
    spark: SparkSession, inputs: Inputs, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, inputs, name) for name in names}


def require_columns(df: DataFrame, name: str) -> None:
    missing = [column for column in SCHEMAS[name].names if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"source {name} lacks the declared column(s) {', '.join(missing)}"
        )


def bind_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but fail fast on a missing column, which would otherwise be read as null."""
    require_columns(spark.read.parquet(table_path(data_dir, name)), name)
    return read_table(spark, data_dir, name)
