"""Backfill jobs: each streams a data directory into a new warehouse until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.registry import job
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming.streams import STREAMS


@job
def stream_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert the campaign files as they land; return each campaign from its latest file."""
    return STREAMS["campaigns"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weather responses as they land; return the latest reading for each city and hour."""
    return STREAMS["weather"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later order extracts as a change stream; return each order's current version."""
    return STREAMS["orders"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping extracts so each order version is emitted once; return all emitted rows."""
    return STREAMS["order_versions"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track orders across extracts; return the open orders unchanged for a week as of the latest extract."""
    return STREAMS["stalled_orders"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize orders as they arrive; return the sessions in which a customer ordered more than once."""
    return STREAMS["order_sessions"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on extracts as they arrive; return the violation counts per extract."""
    return STREAMS["pull_counts"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts as order lines arrive and quarantine unmatched lines; return the fact table."""
    return STREAMS["line_facts"].backfill(data_dir, Warehouse.fresh(spark))


@job
def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and order line streams; return hourly sales per store."""
    return STREAMS["hourly_store_sales"].backfill(data_dir, Warehouse.fresh(spark))
