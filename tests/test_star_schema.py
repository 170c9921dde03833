"""Tests for building the star schema and for refreshing and reconciling its order-line facts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakemart.functions.dates import Calendar
from lakemart.functions.keys import KEY_FUNCTIONS
from lakemart.ingest.jobs import RUN_AT
from lakemart.ingest.tasks import Feeds
from lakemart.plans.refresh import refresh_warehouse
from lakemart.plans.sales import Shop
from lakemart.plans.staging import (
    STAGING_VIEWS,
    read_folder_sources,
    register_staging_views,
)
from lakemart.plans.star import (
    MODELS,
    StarSchema,
    get_model_table,
    register_marts,
    read_stored_models,
)
from lakemart.plans.upkeep import reconcile, refresh_line_facts, store_line_facts
from lakemart.sources.tables import MissingColumnsError, bind_table, read_table
from lakemart.storage.warehouse import Warehouse
from tests.compare import to_sorted_rows, physical_plan, settings
from tests.folders import at, make_dataframe


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return read_folder_sources(spark, awkward_dir)


def collect_table_contents(tables) -> dict[str, list[str]]:
    return {name: list(map(repr, to_sorted_rows(df))) for name, df in tables.items()}


@pytest.mark.parametrize("keys", KEY_FUNCTIONS)
def test_surrogate_keys_match_dimension_natural_keys(spark, warehouse, sources, keys):
    tables = (
        StarSchema(spark, key=KEY_FUNCTIONS[keys])
        .build(warehouse, sources)
        .raise_errors()
        .tables
    )
    foreign_keys = [
        ("fct_orders", "dim_customers", "customer_key", "customer_id", "customer_id"),
        ("fct_orders", "dim_products", "product_key", "product_id", "product_id"),
        ("fct_orders", "dim_stores", "store_key", "store_id", "store_id"),
        ("fct_weather", "dim_location", "location_key", "location_city", "city"),
        ("dim_stores", "dim_location", "location_key", "location_city", "city"),
        ("dim_campaigns", "dim_location", "location_key", "location_city", "city"),
        (
            "dim_campaigns",
            "dim_campaigns",
            "campaign_key",
            "campaign_id",
            "campaign_id",
        ),
    ]
    for child, parent, key_col, child_natural_col, parent_natural_col in foreign_keys:
        key_pairs = set(
            to_sorted_rows(tables[parent].select(key_col, parent_natural_col))
        )
        assert (
            set(to_sorted_rows(tables[child].select(key_col, child_natural_col)))
            <= key_pairs
        )
        assert (
            len(key_pairs)
            == len({key for key, _ in key_pairs})
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            (key is None) == (natural_key is None) for key, natural_key in key_pairs
        )
    assert set(to_sorted_rows(tables["fct_orders"].select("date_key"))) <= set(
        to_sorted_rows(tables["dim_date"].select("date_key"))
    )


def test_rebuild_is_idempotent_and_registers_staging_views(spark, warehouse, sources):
    initial_contents = collect_table_contents(
        StarSchema(spark).build(warehouse, sources).tables
    )
    StarSchema(spark).build(warehouse, sources)
    assert collect_table_contents(read_stored_models(warehouse)) == initial_contents
    assert set(initial_contents) == set(MODELS)
    assert all(spark.catalog.getTable(view).isTemporary for view in STAGING_VIEWS)


def test_failed_model_preserves_its_table_and_skips_only_downstream_models(
    spark, warehouse, sources
):
    star = StarSchema(spark)
    initial_contents = collect_table_contents(star.build(warehouse, sources).tables)
    failing_df = sources["shop_stores"].withColumn(
        "store_name", F.raise_error("broken on purpose").cast("string")
    )
    report = star.build(warehouse, sources | {"shop_stores": failing_df})
    assert (list(report.errors), report.skipped) == (["dim_stores"], ["fct_orders"])
    assert collect_table_contents(read_stored_models(warehouse)) == initial_contents
    assert [
        get_model_table(warehouse, name).current().number
        for name in ("fct_orders", "fct_weather")
    ] == [1, 2]


def test_builds_only_selected_model_and_its_dependencies(spark, warehouse, sources):
    StarSchema(spark).build(warehouse, sources, only=["fct_weather"])
    assert list(read_stored_models(warehouse)) == ["dim_location", "fct_weather"]


def test_facts_are_limited_to_calendar_range(spark, sources):
    star = StarSchema(spark, Calendar(date(2025, 12, 31), date(2026, 1, 1)))
    facts_df = star.derive(["fct_orders"], sources.get)["fct_orders"]
    assert to_sorted_rows(facts_df.select("date_key").distinct()) == [
        (20251231,),
        (20260101,),
    ]


def test_missing_columns_error_names_source_and_column(spark, sources, tmp_path):
    incomplete_df = sources["shop_stores"].drop("city")
    incomplete_df.write.parquet(str(tmp_path / "shop_stores.parquet"))
    with pytest.raises(MissingColumnsError, match="shop_stores lacks .* city"):
        bind_table(spark, str(tmp_path), "shop_stores")
    with pytest.raises(MissingColumnsError, match="shop_stores lacks .* city"):
        register_staging_views({"shop_stores": incomplete_df})


def test_failed_load_aborts_refresh_before_build(
    spark, warehouse, awkward_dir, tmp_path
):
    with pytest.raises(ExceptionGroup, match="campaigns"):
        refresh_warehouse(
            warehouse,
            Feeds(spark, awkward_dir, drop_folder=str(tmp_path / "missing")),
            RUN_AT,
        )
    assert read_stored_models(warehouse) == {}


def test_incremental_refresh_rewrites_only_affected_file_and_matches_full_rebuild(
    spark, warehouse, awkward_dir
):
    shop = Shop.read(spark, awkward_dir)
    table = warehouse.table("marts.lines")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store_line_facts(table, shop)
    files_before = set(table.read().inputFiles())
    order = table.read().first()
    updated_order = (
        order.order_id,
        order.customer_id,
        order.store_id,
        at("2026-07-01 00:00"),
        "moved",
        RUN_AT,
    )
    changes_df = make_dataframe(spark, "order_extracts", [(*updated_order, RUN_AT)])

    refresh_line_facts(table, shop, changes_df)
    orders_df = shop.orders.filter(F.col("order_id") != order.order_id).unionByName(
        changes_df.drop("extracted_at")
    )
    assert to_sorted_rows(table.read()) == to_sorted_rows(
        replace(shop, orders=orders_df).line_facts()
    )
    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)


def test_reconciliation_accounts_for_all_lines_and_quarantines_dropped_lines(
    spark, warehouse, awkward_dir, sources
):
    shop = Shop.read(spark, awkward_dir)
    quarantine_table = warehouse.table("quarantine.lines")
    reconciliation_df = reconcile(
        shop, read_table(spark, awkward_dir, "city_locations"), quarantine_table
    )
    source_count, fact_count = reconciliation_df.agg(
        F.sum("source_lines"), F.sum("fact_rows")
    ).first()
    facts_df = StarSchema(spark).derive(["fct_orders"], sources.get)["fct_orders"]
    assert (source_count, fact_count) == (shop.order_items.count(), facts_df.count())
    dropped_df = shop.order_items.join(facts_df, "order_item_id", "left_anti")
    assert to_sorted_rows(quarantine_table.read().drop("verdict")) == to_sorted_rows(
        dropped_df
    )


def test_facts_stay_clustered_by_date_after_append_and_compaction(
    spark, warehouse, sources
):
    def count_files_per_day() -> set[tuple]:
        grouped_by_day = read_stored_models(warehouse)["fct_orders"].groupBy("date_key")
        return set(
            to_sorted_rows(
                grouped_by_day.agg(F.count_distinct("_metadata.file_path")).drop(
                    "date_key"
                )
            )
        )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        facts_df = (
            StarSchema(spark)
            .build(warehouse, sources, only=["fct_orders"])
            .raise_errors()
            .tables["fct_orders"]
        )
        assert len(facts_df.inputFiles()) == 3 and count_files_per_day() == {(1,)}
        get_model_table(warehouse, "fct_orders").append(facts_df)
        warehouse.table("marts.fct_orders").compact()
    compacted_df = read_stored_models(warehouse)["fct_orders"]
    assert (
        len(compacted_df.inputFiles()) == 3
        and count_files_per_day() == {(1,)}
        and compacted_df.count() == 2 * facts_df.count()
    )
    assert "EqualTo(date_key,20260328)" in physical_plan(
        compacted_df.filter("date_key = 20260328")
    )


def test_new_session_can_query_marts_by_name_after_failed_rebuild(
    spark, warehouse, sources
):
    facts_df = StarSchema(spark).build(warehouse, sources).tables["fct_orders"]
    failing_df = sources["shop_orders"].withColumn(
        "status", F.raise_error("broken on purpose").cast("string")
    )
    assert list(
        StarSchema(spark).build(warehouse, sources | {"shop_orders": failing_df}).errors
    ) == ["fct_orders"]
    reader_session = spark.newSession()
    assert register_marts(Warehouse(reader_session, warehouse.root)) == list(MODELS)
    assert (
        to_sorted_rows(reader_session.sql("SELECT * FROM fct_orders"))
        == to_sorted_rows(spark.table("fct_orders"))
        == to_sorted_rows(facts_df)
    )
