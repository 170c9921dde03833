"""Tests for parsing, fetching and loading weather data. All API responses, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

from lakemart.ingest.weather import (
    WEATHER_QUARANTINE_TABLE,
    WEATHER_TABLE,
    build_weather_requests,
    load_weather,
)
from lakemart.sources.database import ExportedShopSource
from lakemart.sources.tables import WEATHER_MEASURES
from lakemart.sources.weather_answers import (
    fetch_responses,
    explode_hourly_readings,
    parse_responses,
)
from lakemart.storage.marks import parse_id_mark
from tests.compare import to_sorted_rows, settings
from tests.folders import at, make_dataframe, make_weather_body, write_data_folder

EARLIER = at("2026-12-01 00:00")
RUN_AT = at("2027-01-05 00:00")
ORDERS = [
    (7, 1, 1, at("2026-08-01 23:59"), "paid", EARLIER),
    (8, 1, 1, None, "paid", EARLIER),
]


def responses(spark, *bodies: str | None):
    return make_dataframe(
        spark,
        "weather_responses",
        [
            (response_id, "Niš", EARLIER, body)
            for response_id, body in enumerate(bodies)
        ],
    )


def test_parse_responses_classifies_invalid_bodies(spark):
    times = ["2026-08-01T00:00"]
    expected_errors = {
        make_weather_body(times): None,
        make_weather_body([]): None,
        None: "no_body",
        make_weather_body(times)[:-1]: "malformed",
        make_weather_body(times) + " and more": "malformed",
        make_weather_body(times) + "}": "malformed",
        make_weather_body(times) + "} junk": "malformed",
        make_weather_body(times) + ',"x":1': "malformed",
        make_weather_body(times) + "]}": "malformed",
        make_weather_body(times) + '],"x":[1': "malformed",
        make_weather_body(times) + "," + make_weather_body(times): "malformed",
        "": "malformed",
        '{"error": true}': "no_times",
        make_weather_body(times, precipitation=[1, 2]): "unequal_arrays",
    }
    parsed_df = parse_responses(responses(spark, *expected_errors))
    assert to_sorted_rows(parsed_df.select("response_id", "problem")) == list(
        enumerate(expected_errors.values())
    )


def test_explode_hourly_readings_preserves_positions_and_nulls(spark):
    times = ["2026-08-01T00:00", "2026-08-01T24:00", "2026-08-01T01:00"]
    readings_df = explode_hourly_readings(
        parse_responses(
            responses(spark, make_weather_body(times, temperature_2m=[1.5, 2, None]))
        )
    )
    assert to_sorted_rows(
        readings_df.select(
            "position", "observed_at", "true_utc", "temperature_2m", "precipitation"
        )
    ) == [
        (1, at("2026-08-01 00:00"), at("2026-07-31 23:00"), 1.5, None),
        (3, at("2026-08-01 01:00"), at("2026-08-01 00:00"), None, None),
    ]


def test_requests_cover_order_date_range_for_each_geocoded_city(spark):
    locations = [
        ("Niš", "Serbia", 1, 1.0, 43.3, 21.9),
        ("Unlocated", "Serbia", 1, 1.0, None, 20.0),
    ]
    requests_df = build_weather_requests(
        make_dataframe(spark, "shop_orders", ORDERS),
        make_dataframe(spark, "city_locations", locations),
    )
    responses_df = fetch_responses(
        requests_df, "http://weather.example", download=lambda url: json.dumps(url)
    )
    ((city, echoed_url_json),) = to_sorted_rows(responses_df.select("location", "body"))
    assert (city, parse_qs(urlparse(json.loads(echoed_url_json)).query)) == (
        "Niš",
        {
            "latitude": ["43.3"],
            "longitude": ["21.9"],
            "start_date": ["2026-08-01"],
            "end_date": ["2026-08-01"],
            "hourly": list(WEATHER_MEASURES),
            "timezone": ["auto"],
        },
    )


def test_load_updates_duplicate_rows_inserts_new_hours_and_quarantines_once(
    spark, warehouse, tmp_path
):
    source = ExportedShopSource(
        spark, write_data_folder(tmp_path / "in", shop_orders=ORDERS)
    )
    table = warehouse.raw("weather_hours")
    table.overwrite(
        make_dataframe(
            spark,
            "weather_hours",
            [("Niš", at("2026-08-01 00:00"), 0.0, 0.0, 0.0, 0.0, EARLIER)] * 2,
        )
    )
    times = ["2026-08-01T00:00", "2026-08-01T23:00", "2026-08-02T00:00"]
    responses_df = responses(
        spark,
        *(make_weather_body(times, temperature_2m=[value] * 3) for value in (1, 2)),
        "cut {",
    )

    report = load_weather(warehouse, source, lambda _: responses_df, RUN_AT)
    assert (report.readings_merged, report.responses_unreadable, report.advanced) == (
        2,
        1,
        True,
    )
    assert warehouse.marks.get(WEATHER_TABLE, parse_id_mark) == 8
    assert to_sorted_rows(
        table.read().select(
            "observed_at", "temperature_2m", "precipitation", "ingested_at"
        )
    ) == [
        (at("2026-08-01 00:00"), 2.0, None, EARLIER),
        (at("2026-08-01 00:00"), 2.0, None, EARLIER),
        (at("2026-08-01 23:00"), 2.0, None, RUN_AT),
    ]
    assert to_sorted_rows(warehouse.table(WEATHER_QUARANTINE_TABLE).read()) == [
        (2, "Niš", EARLIER, "malformed")
    ]

    version = table.current().number
    assert load_weather(warehouse, source, lambda _: responses_df, RUN_AT).days is None
    assert table.current().number == version


def test_upserting_one_day_for_all_cities_rewrites_only_affected_file(
    spark, warehouse, tmp_path
):
    table = warehouse.raw("weather_hours")

    def load_days(days: range) -> set[str]:
        orders = [
            (day - len(days) + 50, 1, 1, at(f"2026-08-{day:02} 12:00"), "paid", EARLIER)
            for day in days
        ]
        body = make_weather_body(
            [f"2026-08-{day:02}T{hour:02}:00" for day in days for hour in range(24)]
        )
        responses_df = make_dataframe(
            spark,
            "weather_responses",
            [(i, f"City {i}", EARLIER, body) for i in range(6)],
        )
        source = ExportedShopSource(
            spark, write_data_folder(tmp_path / str(len(days)), shop_orders=orders)
        )
        assert load_weather(
            warehouse, source, lambda _: responses_df, RUN_AT
        ).readings_merged == 6 * 24 * len(days)
        return set(table.read().inputFiles())

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files_before = load_days(range(1, 31))
        files_after = load_days(range(15, 16))
    assert (len(files_before), len(files_before - files_after)) == (3, 1)
