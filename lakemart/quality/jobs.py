"""Data quality jobs over a data directory. The suites write their results to ``Warehouse.for_results``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.ingest.jobs import ORDERS_PULLED_AT, RUN_AT
from lakemart.ingest.weather import read_responses
from lakemart.plans.staging import SOURCES
from lakemart.plans.star import MODELS, StarSchema
from lakemart.quality import listings, rules, suites
from lakemart.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Tables,
    run_checks,
)
from lakemart.quality.freshness import FEED_FRESHNESS, check_freshness
from lakemart.quality.matching import identity_clusters, propose_city_names
from lakemart.quality.missed_changes import find_missed_changes
from lakemart.quality.profile import profile_tables
from lakemart.quality.weather import repeated_hours, summarize_revisions
from lakemart.registry import job
from lakemart.sources.tables import SHOP_TABLES, read_table, read_tables
from lakemart.storage.scratch import materialize, materialize_with_cleanup
from lakemart.storage.warehouse import Warehouse

# Orders dated after the extraction time count as future-dated.
CHECKED_AT = ORDERS_PULLED_AT


@job
def quality_suite_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each check on the eight source tables."""
    return _run_suite(
        Warehouse.for_results(spark), "staging", _read_sources(spark, data_dir)
    )


@job
def quality_suite_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each check on the six dimension tables."""
    models = _derive_models(
        spark, data_dir, *{check.table for check in suites.DIMENSION_CHECKS}
    )
    return _run_suite(
        Warehouse.for_results(spark), "dimensions", models
    ).withColumnRenamed("table_name", "model")


@job
def quality_suite_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each check on the two fact tables."""
    models = _derive_models(
        spark, data_dir, *(name for name in MODELS if name != "dim_campaigns")
    )
    # The order facts are scanned six times, so materialize just the checked columns to run the joins once.
    checked_columns = dict.fromkeys(
        check.column for check in suites.FACT_CHECKS if check.table == "fct_orders"
    )
    models = {
        **models,
        "fct_orders": materialize(models["fct_orders"].select(*checked_columns)),
    }
    return _run_suite(Warehouse.for_results(spark), "facts", models).withColumnRenamed(
        "table_name", "model"
    )


@job
def quality_suite_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status (pass, warn or error) of each of the six business rules."""
    models = _derive_models(
        spark, data_dir, "dim_campaigns", "dim_customers", "dim_products", "fct_orders"
    )
    return _run_suite(Warehouse.for_results(spark), "business_rules", models).select(
        "check_name", "failures", "status"
    )


@job
def dq_campaign_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns in known cities that end before they start, exceed their budget or run over 90 days."""
    return rules.find_campaign_rule_violations(
        *_derive_models(spark, data_dir, "dim_campaigns").values()
    )


@job
def dq_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products priced over three standard deviations above the mean, highest z-score first."""
    return rules.price_outliers(read_table(spark, data_dir, "shop_products"))


@job
def dq_order_before_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose order predates the customer's account."""
    return rules.find_orders_before_signup(
        *_derive_models(spark, data_dir, "fct_orders", "dim_customers").values()
    )


@job
def dq_orders_in_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose order is dated after the extraction time."""
    return rules.orders_in_future(
        *_derive_models(spark, data_dir, "fct_orders").values(), CHECKED_AT
    )


@job
def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null in a required column, for the tables that have a row ID."""
    tables_with_ids = (*SHOP_TABLES, "marketing_campaigns")
    checks = [
        check
        for check in _get_staging_checks(NotNull)
        if check.table in tables_with_ids
    ]
    return listings.list_failing_cells(checks, _read_sources(spark, data_dir)).select(
        "table_name", "row_id", "column_name"
    )


@job
def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate emails, names and IDs."""
    return listings.list_failing_values(
        suites.SOURCE_UNIQUENESS_CHECKS, _read_sources(spark, data_dir)
    )


@job
def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders and order lines that reference a missing customer, store, order or product."""
    return listings.list_orphan_rows(
        _get_staging_checks(Relationships), _read_sources(spark, data_dir)
    )


@job
def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cities and channels outside their accepted values, with the row count of each."""
    return listings.list_failing_values(
        _get_staging_checks(AcceptedValues), _read_sources(spark, data_dir)
    )


@job
def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose quantity, budget, spend or humidity is out of range."""
    weather_key = ("location", "observed_at")
    cells = listings.list_failing_cells(
        suites.SOURCE_RANGE_CHECKS,
        _read_sources(spark, data_dir),
        {"weather_hours": weather_key},
    )
    return cells.select("table_name", "column_name", "row_id", *weather_key, "value")


@job
def dq_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines duplicated under a new ID, with the revenue they double-count."""
    return rules.find_duplicate_lines(read_table(spark, data_dir, "shop_order_items"))


@job
def dq_orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no order lines."""
    return rules.find_orders_without_lines(
        *read_tables(spark, data_dir, "shop_orders", "shop_order_items").values()
    )


@job
def dq_repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate weather readings by city and hour, with the measures that conflict."""
    return repeated_hours(read_table(spark, data_dir, "weather_hours"))


@job
def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by city and measure, how much the weather service revises an hour when it is refetched."""
    readings, _ = read_responses(
        Warehouse.for_results(spark), read_table(spark, data_dir, "weather_responses")
    )
    return summarize_revisions(readings)


@job
def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's latest timestamp and freshness status (pass, warn or error)."""
    tables = read_tables(spark, data_dir, *(config.table for config in FEED_FRESHNESS))
    return check_freshness(FEED_FRESHNESS, tables, RUN_AT)


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and length for every column of the five database tables."""
    return profile_tables(read_tables(spark, data_dir, *SHOP_TABLES))


@job
def orders_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and undated order changes that the high-water mark load skips."""
    return find_missed_changes(
        *read_tables(spark, data_dir, "shop_orders", "order_extracts").values()
    )


@job
def city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a correction for each city spelling that has no match in the locations table."""
    tables = read_tables(
        spark, data_dir, "shop_customers", "shop_stores", "marketing_campaigns"
    )
    return propose_city_names(
        tables.values(), read_table(spark, data_dir, "city_locations")
    )


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster of accounts that appear to belong to the same person."""
    return materialize_with_cleanup(
        spark, partial(identity_clusters, read_table(spark, data_dir, "shop_customers"))
    )


def _read_sources(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir, *SOURCES)


def _derive_models(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    return StarSchema(spark).derive(names, partial(read_table, spark, data_dir))


def _get_staging_checks(check_type: type[Check]) -> list[Check]:
    return [check for check in suites.STAGING_CHECKS if isinstance(check, check_type)]


def _run_suite(warehouse: Warehouse, suite: str, tables: Tables) -> DataFrame:
    report = run_checks(
        warehouse.spark, suites.get_suite_checks(suite, CHECKED_AT), tables
    )
    return warehouse.table(f"checks.{suite}").overwrite(report.to_frame())
