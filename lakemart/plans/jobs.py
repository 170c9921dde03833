"""Modelling jobs that read from a data directory.

Models overwrite their tables in ``Warehouse.for_results``. Jobs that replay extracts start from a fresh warehouse.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import Calendar, get_session_calendar
from lakemart.functions.keys import fingerprint_key
from lakemart.ingest.jobs import ORDERS_PULLED_AT, RUN_AT
from lakemart.ingest.tasks import Feeds, adopt
from lakemart.operators.versions import apply_scd2_extract, initialize_history
from lakemart.plans.dimensions import (
    customer_dimension,
    build_order_date_spine,
    with_calendar_attributes,
)
from lakemart.plans.history import build_state_history, summarize_status_transitions
from lakemart.plans.refresh import refresh_warehouse
from lakemart.plans.replay import LineQuarantine
from lakemart.plans.sales import Shop
from lakemart.plans.staging import (
    describe_views,
    read_folder_sources,
    preview,
    register_staging_views,
)
from lakemart.plans.star import (
    MODELS,
    StarSchema,
    count_models,
    get_model_table,
    register_marts,
)
from lakemart.plans.upkeep import reconcile, refresh_line_facts, store_line_facts
from lakemart.registry import job
from lakemart.session import create_local_dataframe
from lakemart.sources.pulls import split_pulls
from lakemart.sources.tables import get_id_column, read_table
from lakemart.storage.scratch import scratch_scope
from lakemart.storage.warehouse import Warehouse

# Maps each entity that has a surrogate key to the table whose first column is its natural key.
KEYED_ENTITIES = {
    "customer": "shop_customers",
    "product": "shop_products",
    "store": "shop_stores",
    "campaign": "marketing_campaigns",
    "location": "city_locations",
}


@job
def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight staging views and return their columns with non-null counts."""
    register_staging_views(read_folder_sources(spark, data_dir))
    return describe_views(spark)


@job
def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension, keyed by a hash of the city name."""
    return _store_model(spark, data_dir, "dim_location")


@job
def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension."""
    return _store_model(spark, data_dir, "dim_customers")


@job
def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension."""
    return _store_model(spark, data_dir, "dim_products")


@job
def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the store dimension, including stores with no matching location."""
    return _store_model(spark, data_dir, "dim_stores")


@job
def dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the campaign dimension, excluding campaigns with no matching location."""
    return _store_model(spark, data_dir, "dim_campaigns")


@job
def dim_date_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for every year that has an order, so that joining to it drops no dated order."""
    return with_calendar_attributes(
        build_order_date_spine(read_table(spark, data_dir, "shop_orders"))
    )


@job
def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order-line facts with their customer, product, store and date keys."""
    return _store_model(spark, data_dir, "fct_orders")


@job
def fct_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly weather facts for the cities in the location dimension."""
    return _store_model(spark, data_dir, "fct_weather")


@job
def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dimensions and two fact tables, and return their row and distinct entity counts."""
    build_report = StarSchema(spark).build(
        Warehouse.for_results(spark), read_folder_sources(spark, data_dir)
    )
    return count_models(build_report.raise_errors().tables)


@job
def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts as named views, then republish with the calendar extended by a year at each end.

    Return each stage's row and non-null counts per column, as read from a separate session.
    """
    warehouse = Warehouse.for_results(spark)
    sources = read_folder_sources(spark, data_dir)
    initial_calendar = get_session_calendar(spark)
    widened_calendar = Calendar(
        date(initial_calendar.first_day.year - 1, 1, 1),
        date(initial_calendar.last_day.year + 1, 12, 31),
    )
    profile_rows = []
    for stage, calendar, models in (
        ("first", initial_calendar, MODELS),
        ("widened", widened_calendar, ["fct_orders"]),
    ):
        StarSchema(spark, calendar).build(warehouse, sources, models).raise_errors()
        reader_session = spark.newSession()
        column_stats = describe_views(
            reader_session, register_marts(Warehouse(reader_session, warehouse.root))
        ).drop("position")
        profile_rows += [(stage, *row) for row in column_stats.collect()]
    return create_local_dataframe(
        spark,
        profile_rows,
        "stage string, model string, column_name string, row_count long, filled_count long",
    )


@job
def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, build and validate the star schema, and return row and failed check counts per model."""
    feeds = Feeds(spark, data_dir)
    warehouse = adopt(
        Warehouse.fresh(spark), feeds, only=["marketing_campaigns", "weather_hours"]
    )
    return refresh_warehouse(
        warehouse, feeds, RUN_AT, orders_pulled_at=ORDERS_PULLED_AT
    ).by_model()


@job
def fct_orders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line facts, refresh only the orders in the incremental extracts, and return the table."""
    shop = Shop.read(spark, data_dir)
    table = get_model_table(Warehouse.fresh(spark), "fct_order_lines")
    store_line_facts(table, shop)
    refresh_line_facts(table, shop, read_table(spark, data_dir, "order_extracts"))
    return table.read()


@job
def fct_orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total by month the lines and amounts that the fact table keeps, duplicates or drops; quarantine dropped lines."""
    quarantine = Warehouse.for_results(spark).table("quarantine.order_lines")
    return reconcile(
        Shop.read(spark, data_dir),
        read_table(spark, data_dir, "city_locations"),
        quarantine,
    )


@job
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unmatched order lines after each extract, release those that match, and return each line's outcome."""
    quarantine = LineQuarantine.of(Warehouse.fresh(spark))
    quarantine.replay(
        Shop.read(spark, data_dir), read_table(spark, data_dir, "order_extracts")
    )
    return quarantine.fates()


@job
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full customer snapshots in order and return the SCD Type 2 history."""
    history = get_model_table(Warehouse.fresh(spark), "customer_history")
    initialize_history(
        history, customer_dimension(read_table(spark, data_dir, "shop_customers"))
    )
    with scratch_scope(spark):
        for extracted_at, snapshot in split_pulls(
            read_table(spark, data_dir, "customer_snapshots")
        ):
            apply_scd2_extract(
                history, customer_dimension(snapshot), "customer_id", extracted_at
            )
    versions = history.read()
    leading_columns = ["customer_key", "customer_id", "version_no"]
    return versions.select(*leading_columns, *versions.drop(*leading_columns).columns)


@job
def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of every order."""
    history = build_state_history(*_read_order_extracts(spark, data_dir))
    return get_model_table(Warehouse.for_results(spark), "order_history").overwrite(
        history
    )


@job
def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and durations for each status transition."""
    return summarize_status_transitions(*_read_order_extracts(spark, data_dir))


@job
def surrogate_key_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map natural keys to FarmHash fingerprints, for joining to exports from a warehouse that used those keys."""
    key_dfs = (
        read_table(spark, data_dir, table).select(
            F.lit(entity).alias("entity"),
            F.col(get_id_column(table)).cast("string").alias("natural_key"),
        )
        for entity, table in KEYED_ENTITIES.items()
    )
    distinct_keys = reduce(DataFrame.unionByName, key_dfs).dropna().distinct()
    return distinct_keys.withColumn("fingerprint", fingerprint_key("natural_key"))


@job
def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten customers by ID."""
    return preview(read_table(spark, data_dir, "shop_customers"), "customer_id")


def _store_model(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    star = StarSchema(spark)
    inputs = star.derive(
        star.models[model_name].inputs, partial(read_table, spark, data_dir)
    )
    return star.store(Warehouse.for_results(spark), model_name, inputs)


def _read_order_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_orders"), read_table(
        spark, data_dir, "order_extracts"
    )
