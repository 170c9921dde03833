"""Tests for full-history reports and tables maintained from extracts, with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import DEFAULT, Mock

import pytest

from lakemart.analytics import jobs
from lakemart.ingest.master_data import DELETED_AT, sync_pull, sync_tables
from lakemart.operators.versions import apply_scd2_extract, initialize_history
from lakemart.plans.replay import LineQuarantine
from lakemart.plans.sales import Shop
from lakemart.plans.sql import QUARANTINE_OUTCOMES_SQL
from lakemart.session import create_local_dataframe
from lakemart.sources.pulls import split_pulls
from lakemart.sources.tables import read_table
from tests.compare import to_sorted_rows, run_sql
from tests.folders import at, make_dataframe, write_data_folder

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
PULLS = [at("2027-01-11 00:00"), at("2027-01-18 00:00"), at("2027-01-25 00:00")]


@pytest.fixture(scope="module")
def new_year_dir(tmp_path_factory) -> str:
    """Customer 1 buys in December 2025 and January 2026, customer 2 only in January. Neither has a customer record."""
    sales = [(1, "2025-12-15", 10), (1, "2026-01-05", 12), (2, "2026-01-06", 12)]
    return write_data_folder(
        tmp_path_factory.mktemp("new_year"),
        shop_orders=[
            (n, customer_id, 9, at(day), "paid", None)
            for n, (customer_id, day, _) in enumerate(sales)
        ],
        shop_order_items=[
            (n, n, 5, 1, Decimal(price)) for n, (*_, price) in enumerate(sales)
        ],
        shop_products=[(5, "Tea", "Food", None, None)],
    )


def test_customer_is_retained_across_year_boundary(spark, new_year_dir):
    assert to_sorted_rows(jobs.customer_flows(spark, new_year_dir)) == [
        (DECEMBER, "new", 1, 10),
        (JANUARY, "new", 1, 12),
        (JANUARY, "retained", 1, 12),
        (FEBRUARY, "lapsed", 2, 24),
    ]


def test_december_buyer_belongs_to_prior_year_cohort(spark, new_year_dir):
    assert to_sorted_rows(jobs.repurchase_curve(spark, new_year_dir)) == [
        (date(2025, 10, 1), 21, 1, 1, 1.0)
    ]


def test_price_history_and_revenue_include_prior_year(spark, new_year_dir):
    assert to_sorted_rows(jobs.product_price_history(spark, new_year_dir)) == [
        (5, 1, 10, date(2025, 12, 15), date(2025, 12, 15), 1),
        (5, 2, 12, date(2026, 1, 5), date(2026, 1, 5), 2),
    ]
    revenue = jobs.net_revenue_by_category(spark, new_year_dir).select(
        "category", "month_start", "net_revenue"
    )
    assert to_sorted_rows(revenue) == [("Food", DECEMBER, 10), ("Food", JANUARY, 24)]


def test_same_store_sales_include_only_stores_opened_before_comparison_day(
    spark, tmp_path
):
    sales = [
        (1, "2025-12-31", 10),
        (2, "2025-12-31", 100),
        (1, "2026-12-30", 15),
        (2, "2026-12-30", 1000),
    ]
    opened_at_by_store = {
        1: at("2025-12-30 23:59"),
        2: at("2025-12-31 00:00"),
        3: at("2020-01-01"),
        4: None,
    }
    data_dir = write_data_folder(
        tmp_path,
        shop_orders=[
            (n, None, store_id, at(day), None, None)
            for n, (store_id, day, _) in enumerate(sales)
        ],
        shop_order_items=[
            (n, n, None, 1, Decimal(price)) for n, (*_, price) in enumerate(sales)
        ],
        shop_stores=[
            (store_id, None, None, None, opened_at)
            for store_id, opened_at in opened_at_by_store.items()
        ],
    )
    assert to_sorted_rows(jobs.same_store_sales(spark, data_dir)) == [
        (date(2025, 12, 31), 110, 1, 0, 0, None),
        (date(2026, 12, 30), 1015, 2, 15, 10, 0.5),
    ]


def test_each_extract_is_read_from_separate_files(spark, awkward_dir):
    extracts_df = read_table(spark, awkward_dir, "order_extracts")
    extracts = dict(split_pulls(extracts_df))
    files = [file for extract in extracts.values() for file in extract.inputFiles()]
    assert list(extracts) == sorted(extracts) and len(files) == len(set(files))
    assert {
        (*row, extracted_at)
        for extracted_at, extract in extracts.items()
        for row in to_sorted_rows(extract)
    } == set(to_sorted_rows(extracts_df))


def test_scd2_versions_reverted_and_reinserted_rows_and_is_idempotent(spark, warehouse):
    history = warehouse.table("marts.history")
    initial_rows, *extracts = (
        [(1, "a"), (2, None)],
        [(1, "A"), (2, None)],
        [(1, "a")],
        [(1, "a"), (2, None)],
    )
    initialize_history(
        history, create_local_dataframe(spark, initial_rows, "k long, v string")
    )
    for extract_index in (0, 1, 2, 2, 0):
        apply_scd2_extract(
            history,
            create_local_dataframe(spark, extracts[extract_index], "k long, v string"),
            "k",
            PULLS[extract_index],
        )
    assert to_sorted_rows(history.read()) == [
        (1, "A", 2, PULLS[0], PULLS[1], False, "changed"),
        (1, "a", 1, None, PULLS[0], False, "changed"),
        (1, "a", 3, PULLS[1], None, True, None),
        (2, None, 1, None, PULLS[1], False, "deleted"),
        (2, None, 2, PULLS[2], None, True, None),
    ]


def test_sync_soft_deletes_missing_rows_and_is_idempotent(spark, warehouse):
    def make_store_row(store_id: int, name: str | None, extract_index: int) -> tuple:
        return store_id, name, None, None, None, PULLS[extract_index]

    snapshots = make_dataframe(
        spark,
        "store_snapshots",
        [
            make_store_row(1, "Old", 0),
            make_store_row(2, "Closed", 0),
            make_store_row(1, None, 1),
        ],
    )
    assert [
        sync_tables(warehouse, {"shop_stores": snapshots}).count() for _ in range(2)
    ] == [2, 0]
    stored_df = warehouse.raw("shop_stores").read()
    assert to_sorted_rows(stored_df.select("store_id", "store_name", DELETED_AT)) == [
        (1, None, None),
        (2, "Closed", PULLS[1]),
    ]
    rerun_result = sync_pull(
        warehouse, "shop_stores", dict(split_pulls(snapshots))[PULLS[1]], PULLS[1]
    )
    assert (
        rerun_result[2:] == (0, 0, 0, 1, 0, 2)
        and warehouse.raw("shop_stores").read().inputFiles() == stored_df.inputFiles()
    )


def test_replay_is_exactly_once_after_failure_between_fact_and_quarantine_writes(
    spark, warehouse, awkward_dir
):
    shop = Shop.read(spark, awkward_dir)
    extracts = read_table(spark, awkward_dir, "order_extracts")
    for successful_writes in (0, 2):
        failing_quarantine = LineQuarantine.of(warehouse)
        failing_quarantine.held.replace = Mock(
            wraps=failing_quarantine.held.replace,
            side_effect=[DEFAULT] * successful_writes + [OSError],
        )
        with pytest.raises(OSError):
            failing_quarantine.replay(shop, extracts)
    quarantine = LineQuarantine.of(warehouse)
    quarantine.replay(shop, extracts)
    line_ids = (
        quarantine.held.read()
        .select("order_item_id")
        .union(quarantine.facts.read().select("order_item_id"))
    )
    assert to_sorted_rows(line_ids) == to_sorted_rows(
        shop.order_items.select("order_item_id")
    )
    assert to_sorted_rows(quarantine.fates()) == to_sorted_rows(
        run_sql(awkward_dir, QUARANTINE_OUTCOMES_SQL)
    )
