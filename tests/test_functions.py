"""Tests for column expressions on amounts, dates, text and keys."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
import xxhash
from pyspark.sql import functions as F

from lakemart.functions.amounts import to_money, parse_id, parse_money
from lakemart.functions.dates import (
    Calendar,
    parse_date,
    utc_date,
    wall_time_to_instant,
)
from lakemart.functions.keys import fingerprint_key, surrogate_key
from lakemart.plans.dimensions import date_dimension
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.folders import at


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression on column ``x`` maps each input to its expected output."""

    def assert_maps(expression, data_type: str, expected: dict) -> None:
        df = create_local_dataframe(
            spark, enumerate(expected), f"number int, x {data_type}"
        )
        assert to_sorted_rows(df.select("number", expression)) == list(
            enumerate(expected.values())
        )

    return assert_maps


def test_parse_money_accepts_only_plain_decimals_and_rounds_half_up(check):
    valid = {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "007": Decimal("7.00"),
    }
    invalid = dict.fromkeys(
        ["1e3", " 1", "1,200", ".5", "5.", "+1", "1\n", "NaN", "1" + "0" * 16, "", None]
    )
    check(parse_money(F.col("x")), "string", valid | invalid)


def test_parse_id_accepts_integers_with_optional_zero_fraction(check):
    check(
        parse_id(F.col("x")),
        "string",
        {"17": 17, "17.00": 17, "-4": -4, "17.5": None, "9" * 19: None, None: None},
    )


def test_to_money_rounds_floats_by_decimal_representation(check):
    valid = {
        0.1: Decimal("0.10"),
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        1e-7: Decimal("0.00"),
    }
    check(
        to_money(F.col("x")),
        "double",
        valid | dict.fromkeys([math.nan, math.inf, 1e16, None]),
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = dict.fromkeys(
        ["2026-02-30", "2026-1-05", "2026-01-05 ", "0000-01-01", "٢٠٢٦-01-05", None]
    )
    check(parse_date(F.col("x")), "string", {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_utc_date_handles_timestamps_before_and_after_epoch(check):
    expected = {
        at("2026-01-01 00:00"): date(2026, 1, 1),
        at("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
    }
    check(utc_date("x"), "timestamp", expected)


def test_dst_gap_and_overlap_use_offset_before_transition(check):
    expected = {
        datetime(2026, 3, 29, 2, 30): at("2026-03-29 01:30"),
        datetime(2026, 10, 25, 2): at("2026-10-25 00:00"),
    }
    check(
        wall_time_to_instant(F.col("x"), "Europe/Belgrade"), "timestamp_ntz", expected
    )


def test_date_dimension_matches_python_datetime(spark):
    rows = to_sorted_rows(
        date_dimension(spark, Calendar(date(2000, 1, 1), date(2030, 12, 31)))
    )
    assert len(rows) == 11_323
    for (
        date_key,
        day,
        year,
        quarter,
        month,
        _,
        week,
        day_of_month,
        weekday,
        _,
        is_weekend,
        is_working_day,
    ) in rows:
        assert (date_key, week, weekday) == (
            int(f"{day:%Y%m%d}"),
            int(f"{day:%U}"),
            day.isoweekday() % 7 + 1,
        )
        assert (year, quarter, month, day_of_month) == (
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.day,
        )
        assert (is_weekend, is_working_day) == (
            day.isoweekday() >= 6,
            day.isoweekday() != 1,
        )


def test_surrogate_key_matches_xxh64_of_string_value(check):
    def compute_key(value) -> int:
        return int.from_bytes(
            xxhash.xxh64(str(value).encode(), seed=42).digest(), signed=True
        )

    check(
        surrogate_key("x"),
        "long",
        {number: compute_key(number) for number in (1, -1, 3141000007)} | {None: None},
    )
    check(
        surrogate_key("x"),
        "string",
        {text: compute_key(text) for text in ("Niš", "Nis\u030c", "niš ", "")},
    )


def test_fingerprint_key_matches_guava_across_input_lengths(spark, check):
    guava_hash = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    choices = random.Random(0).choices
    texts = [
        "".join(choices("abc 019", k=length))
        for length in [*range(200), 256, 257, 5000]
    ] + ["Niš", "😀" * 20]
    fingerprints = {
        text: guava_hash.hashBytes(text.encode()).asLong() for text in texts
    }
    check(fingerprint_key("x"), "string", fingerprints | {None: None})
    check(
        fingerprint_key("x"),
        "long",
        {1: -9142586270102516767, 3141000007: 1835566486138197884},
    )
