"""Tests for the source data audits, using small synthetic inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from lakemart.functions.dates import DAY
from lakemart.ingest.jobs import RUN_AT
from lakemart.registry import get_jobs
from tests.compare import to_sorted_rows
from tests.folders import CAMPAIGN_HEADER, at, make_weather_body, write_data_folder

NOON = at("2026-08-01 12:00")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""
    return lambda job_name, **tables: get_jobs()[job_name](
        spark, write_data_folder(tmp_path, **tables)
    )


def make_reading(
    time: str, temperature: float | None = 1.0, precipitation: float | None = 0.0
) -> tuple:
    return "Niš", at(time), temperature, 50.0, precipitation, 3.0, NOON


def test_repeated_lines_report_excess_count_and_amount(run):
    price = Decimal("2.50")
    lines = [
        (7, 1, 5, 2, price),
        (3, 1, 5, 2, price),
        (9, 1, 5, 2, price),
        (4, 1, 5, 1, price),
        (5, 2, 5, 2, price),
    ]
    assert to_sorted_rows(run("dq_repeated_lines", shop_order_items=lines)) == [
        (1, 5, 2, price, 3, 2, 10)
    ]


def test_orders_without_lines_are_detected_despite_null_join_key(run):
    orders = [(order_id, 1, 1, NOON, "paid", NOON) for order_id in (1, 2)]
    lines = [(1, 1, 1, 1, None), (2, None, 1, 1, None)]
    assert to_sorted_rows(
        run("dq_orders_without_lines", shop_orders=orders, shop_order_items=lines)
    ) == [orders[1][:5]]


def test_future_timestamp_does_not_mask_stale_source(run):
    responses = [(1, "Niš", RUN_AT - 3 * DAY, None), (2, "Niš", at("2062-01-01"), None)]
    freshness = {
        name: rest
        for name, *rest in to_sorted_rows(
            run("source_freshness", weather_responses=responses)
        )
    }
    assert freshness["weather_responses"] == [RUN_AT - 3 * DAY, 1, 72, "warn"]
    assert freshness["campaign_files"] == [None, 0, None, "error"]


def test_repeated_hours_list_only_conflicting_measures(run):
    readings = [
        make_reading("2026-10-25 02:00"),
        make_reading("2026-10-25 02:00", 2.0, None),
        *[make_reading("2026-10-25 03:00")] * 3,
    ]
    assert to_sorted_rows(
        run(
            "dq_repeated_hours",
            weather_hours=[*readings, make_reading("2026-10-25 04:00")],
        )
    ) == [
        ("Niš", at("2026-10-25 02:00"), 2, "temperature_2m,precipitation"),
        ("Niš", at("2026-10-25 03:00"), 3, ""),
    ]


def test_gaps_on_adjacent_days_are_merged_into_one_request(run):
    readings = [
        make_reading(time)
        for time in ("2026-08-01 20:00", "2026-08-01 23:00", "2026-08-02 04:00")
    ]
    plan = run(
        "weather_refetch_plan",
        weather_hours=readings,
        city_locations=[("Niš", None, None, None, 43.3, 21.9)],
    )
    assert to_sorted_rows(plan) == [("Niš", 43.3, 21.9, "2026-08-01", "2026-08-02", 6)]


def test_weather_revisions_compare_only_refetched_hours(run):
    times = [f"2026-08-01T0{hour}:00" for hour in range(3)]
    bodies = make_weather_body(times, temperature_2m=[10, 11, 12]), make_weather_body(
        times[:2], temperature_2m=[10, 14]
    )
    responses = [
        (response_id, "Niš", NOON, body) for response_id, body in enumerate(bodies)
    ]
    assert to_sorted_rows(run("weather_revisions", weather_responses=responses)) == [
        ("Niš", "temperature_2m", 2, 1, 1.5, 3)
    ]


def test_header_drift_reports_renamed_column_as_missing_and_unknown(run):
    renamed_header = CAMPAIGN_HEADER.replace("spend", "cost")
    files = [
        ("a.csv", NOON, renamed_header),
        ("b.csv", NOON + DAY, f"\N{BYTE ORDER MARK}{renamed_header}\r\n1"),
    ]
    drift = run("campaign_header_drift", campaign_files=files)
    assert to_sorted_rows(drift) == [
        (renamed_header, 2, NOON, NOON + DAY, "spend", "cost")
    ]


def test_load_preview_lists_only_inserts_and_updates(run):
    date_range = (date(2026, 11, 1), date(2026, 11, 2))
    existing = [
        (campaign_id, "Sale", "TV", "Niš", *date_range, Decimal(9), Decimal(1), NOON)
        for campaign_id in (1, 2, 4)
    ]
    records = (
        f"{campaign_id},Sale,TV,Niš,2026-11-01,2026-11-02,9,{campaign_id}"
        for campaign_id in (1, 2, 3)
    )
    files = [("a_20261201.csv", NOON, "\n".join([CAMPAIGN_HEADER, *records]))]
    preview = run(
        "campaign_load_preview", campaign_files=files, marketing_campaigns=existing
    )
    assert to_sorted_rows(preview) == [(2, "update", "spend"), (3, "insert", None)]


def test_reconciliation_detects_undated_changed_and_new_orders(run):
    orders = [
        (1, 1, 1, NOON, "paid", NOON),
        (2, 1, 1, NOON, "paid", None),
        (3, 1, 1, NOON, "paid", NOON),
    ]
    extracts = [(order_id, 1, 1, NOON, "shipped", NOON, RUN_AT) for order_id in (3, 4)]
    differences = run(
        "load_reconciliation", shop_orders=orders, order_extracts=extracts
    ).drop("table_name")
    assert to_sorted_rows(differences) == [
        (2, "missing", None),
        (3, "changed", "status"),
        (4, "missing", None),
    ]


def test_date_dimension_covers_full_years_and_skips_years_without_orders(run):
    times = [at("2024-12-31 23:59"), at("2026-01-01 00:00"), None]
    dim_date = run(
        "dim_date_for_orders",
        shop_orders=[(n, 1, 1, time, None, None) for n, time in enumerate(times)],
    )
    assert to_sorted_rows(dim_date.groupBy("year").count()) == [
        (2024, 366),
        (2026, 365),
    ]
