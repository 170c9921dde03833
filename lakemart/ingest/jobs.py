"""Ingestion jobs that read from a data directory.

Loads start from a fresh warehouse for reproducibility. Quarantined records are written to ``Warehouse.for_results``.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import DAY
from lakemart.ingest.campaign_audits import (
    audit_files,
    summarize_header_layouts,
    preview_pending_changes,
)
from lakemart.ingest.campaign_rules import (
    CAMPAIGN_COLUMNS,
    DATE_COLUMNS,
    clean_campaigns,
    file_date,
    get_rejected_records,
    repair_dates,
)
from lakemart.ingest.campaigns import CAMPAIGN_TABLE, load_campaign_files
from lakemart.ingest.master_data import sync_tables
from lakemart.ingest.orders import get_latest_orders, load_order_pulls
from lakemart.ingest.reconciliation import find_differences, read_database_snapshot
from lakemart.ingest.tables import (
    ORDER_ITEMS_FROM_ZERO,
    land_snapshot,
    load_database,
    load_full,
    summarize_loads,
)
from lakemart.ingest.tasks import Feeds, adopt, ingest
from lakemart.ingest.weather import (
    WEATHER_TABLE,
    build_weather_requests,
    load_weather,
    read_orders_since,
    read_responses,
)
from lakemart.operators.batch import Batch
from lakemart.operators.merge import MergeConflict, merge_into, find_duplicate_keys
from lakemart.plans.history import union_extracts, get_latest_versions
from lakemart.registry import job
from lakemart.session import collect_concurrent_results
from lakemart.sources.csv_files import (
    parse_file_contents,
    scan_folder,
    parse_scanned_lines,
)
from lakemart.sources.normalize import cast_money_columns, localize_timestamps
from lakemart.sources.tables import SHOP_TABLES, SNAPSHOT_TABLES, read_table
from lakemart.storage.scratch import materialize
from lakemart.storage.warehouse import INGESTED_AT, Warehouse

log = logging.getLogger(__name__)

# Extraction time of the initial orders and the jobs' run timestamp, both fixed for reproducible output.
ORDERS_PULLED_AT = datetime(2026, 12, 20, tzinfo=UTC)
RUN_AT = datetime(2027, 1, 5, tzinfo=UTC)
SHOP_TIME_ZONE = "Europe/Belgrade"


@job
def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial order extract, then each later extract incrementally; return the orders table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    load_order_pulls(
        warehouse,
        feeds.table("shop_orders"),
        ORDERS_PULLED_AT,
        feeds.table("order_extracts"),
    )
    return warehouse.raw("shop_orders").read()


@job
def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines incrementally from the stored ID watermark; return the order lines table."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(Warehouse.fresh(spark), feeds, only=["shop_order_items"])
    load_database(warehouse, feeds.shop(), RUN_AT, [ORDER_ITEMS_FROM_ZERO])
    return warehouse.raw("shop_order_items").read()


@job
def ingest_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five database tables from their stored watermarks; return one summary row per load."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(Warehouse.fresh(spark), feeds, only=SHOP_TABLES)
    return summarize_loads(warehouse, load_database(warehouse, feeds.shop(), RUN_AT))


@job
def ingest_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load campaign files dated on or after the stored watermark; return the campaigns table."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(Warehouse.fresh(spark), feeds, only=["marketing_campaigns"])
    load_campaign_files(warehouse, feeds.campaign_folder(), RUN_AT)
    return warehouse.raw("marketing_campaigns").read()


@job
def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed weather responses for the dates of new orders; return the hourly weather table."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(Warehouse.fresh(spark), feeds, only=["weather_hours"])
    load_weather(warehouse, feeds.shop(), feeds.weather_responses, RUN_AT)
    return warehouse.raw("weather_hours").read()


@job
def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the database, campaign and weather tasks concurrently; return their shared watermark control table."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(Warehouse.fresh(spark), feeds)
    ingest(
        warehouse, feeds, RUN_AT, ["database", "campaigns", "weather"]
    ).raise_errors()
    return warehouse.marks.read()


@job
def extract_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a snapshot of the five database tables starting at their watermarks; return a per-table summary.

    Reads the live database if one is configured in the session, otherwise the export in the data directory.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.marks.table.overwrite(feeds.table("load_marks"))
    return land_snapshot(warehouse, feeds.shop())


@job
def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the database once; return the differences between the warehouse and the source after later extracts."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    load_database(warehouse, feeds.shop(), RUN_AT)
    tables = read_database_snapshot(feeds.shop())
    orders = get_latest_versions(
        union_extracts(tables["shop_orders"], feeds.table("order_extracts"))
    ).drop("extracted_at")
    return find_differences(warehouse, tables | {"shop_orders": orders})


@job
def sync_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync customers, products and stores with their full snapshots; return change counts per snapshot."""
    warehouse = Warehouse.fresh(spark)
    for feed in SNAPSHOT_TABLES:
        load_full(warehouse.raw(feed), read_table(spark, data_dir, feed), RUN_AT)
    return sync_tables(
        warehouse,
        {
            feed: read_table(spark, data_dir, table)
            for feed, table in SNAPSHOT_TABLES.items()
        },
    )


@job
def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily full order loads (append, overwrite, append) without keys or watermarks; return the table."""
    extract = read_table(spark, data_dir, "shop_orders").filter(
        F.col("updated_at").isNotNull()
    )
    table = Warehouse.fresh(spark).raw("shop_orders")
    load_full(table, extract, RUN_AT - 2 * DAY)
    load_full(table, extract, RUN_AT - DAY, replace=True)
    load_full(table, extract, RUN_AT)
    return table.read()


@job
def merge_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each order's latest extracted status and update timestamp, leaving other columns unchanged."""
    table = Warehouse.fresh(spark).table("raw.orders")
    extracts = read_table(spark, data_dir, "order_extracts")
    statuses = get_latest_orders(
        extracts.select("order_id", "status", "updated_at", "extracted_at")
    )
    write_orders = partial(table.overwrite, read_table(spark, data_dir, "shop_orders"))
    _, batch = collect_concurrent_results(
        spark, [write_orders, partial(Batch.staged, statuses, ["order_id"])]
    )
    merge_into(table, batch, ["order_id"])
    return table.read()


@job
def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customer-store pairs into a link table in two daily runs. Pairs with a null key never match."""
    merge_keys = ["customer_id", "store_id"]
    table = Warehouse.fresh(spark).table("raw.customer_stores")
    existing_pairs = (
        read_table(spark, data_dir, "shop_orders").select(merge_keys).distinct()
    )
    table.overwrite(existing_pairs.withColumn(INGESTED_AT, F.lit(ORDERS_PULLED_AT)))
    batch = Batch.staged(
        read_table(spark, data_dir, "order_extracts").select(merge_keys).distinct(),
        merge_keys,
    )
    for run_at in (RUN_AT - DAY, RUN_AT):
        merge_into(table, batch, merge_keys, defaults={INGESTED_AT: run_at})
    return table.read()


@job
def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge all order extracts as one batch; return the duplicate keys that cause a merge conflict."""
    table = Warehouse.fresh(spark).table("raw.orders")
    orders = table.overwrite(read_table(spark, data_dir, "shop_orders"))
    batch = read_table(spark, data_dir, "order_extracts").drop("extracted_at")
    try:
        merge_into(table, Batch.in_place(batch, ["order_id"]), ["order_id"])
    except MergeConflict as conflict:
        log.warning("Refused the merge: %s", conflict)
    return find_duplicate_keys(orders, batch, ["order_id"])


@job
def campaign_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the drop folder as strings aligned by header name, with lineage columns."""
    folder = Feeds(spark, data_dir).campaign_folder()
    return parse_scanned_lines(scan_folder(spark, folder), CAMPAIGN_COLUMNS)


@job
def campaign_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign file's eligibility for the next load, late arrival and data quality issues."""
    feeds = Feeds(spark, data_dir)
    return audit_files(feeds.table("campaign_files"), feeds.mark(CAMPAIGN_TABLE))


@job
def campaign_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct campaign file headers with their missing and unknown columns and landing times."""
    return summarize_header_layouts(read_table(spark, data_dir, "campaign_files"))


@job
def campaign_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load and return the campaigns it would insert or update."""
    feeds = Feeds(spark, data_dir)
    files = feeds.table("campaign_files")
    target = feeds.table("marketing_campaigns")
    return preview_pending_changes(files, target, feeds.mark(CAMPAIGN_TABLE))


@job
def campaign_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parsed row per campaign whose first record in the full file history is valid."""
    return clean_campaigns(_read_dated_records(spark, data_dir)).select(
        *CAMPAIGN_COLUMNS
    )


@job
def campaign_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with their raw values; return each record's position and rejection reason."""
    rejected = get_rejected_records(materialize(_read_dated_records(spark, data_dir)))
    return (
        Warehouse.for_results(spark)
        .table("quarantine.campaign_records")
        .overwrite(rejected)
        .drop("original")
    )


@job
def campaign_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign dates that fail to parse as yyyy-MM-dd, with the result of trying the fallback formats."""
    return repair_dates(
        parse_file_contents(read_table(spark, data_dir, "campaign_files"), DATE_COLUMNS)
    )


@job
def weather_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather requests for orders at or after the watermark, with one date range per city."""
    feeds = Feeds(spark, data_dir)
    return build_weather_requests(
        read_orders_since(feeds.shop(), feeds.mark(WEATHER_TABLE)),
        feeds.table("city_locations"),
    )


@job
def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten weather responses to hourly rows with labelled and true UTC times; quarantine malformed responses."""
    readings, _ = read_responses(
        Warehouse.for_results(spark), read_table(spark, data_dir, "weather_responses")
    )
    return readings.drop("fetched_at")


@job
def normalize_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the event extract to warehouse types, interpreting naive timestamps as both UTC and shop local time."""
    events = read_table(spark, data_dir, "events").withColumnRenamed("value", "amount")
    localized = localize_timestamps(
        localize_timestamps(events, "UTC", "_utc"), SHOP_TIME_ZONE, "_from_zone"
    )
    return cast_money_columns(localized, ["amount"]).select(
        "event_id", "ts_utc", "ts_from_zone", "amount"
    )


def _read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "campaign_files").filter(
        file_date().isNotNull()
    )
    return parse_file_contents(files, CAMPAIGN_COLUMNS)
