"""Tests for data quality check execution and severity levels."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from lakemart.functions.dates import DAY
from lakemart.quality import rules
from lakemart.quality.checks import (
    WARNING,
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationships,
    Rule,
    Severity,
    Unique,
    run_checks,
)
from lakemart.quality.freshness import FreshnessThresholds, check_freshness
from lakemart.quality.suites import SUITES, get_suite_checks
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.folders import make_dataframe


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "a", 0.0),
        (1, "a", 100.0),
        (2, "A", 100.5),
        (9, "", math.nan),
        (9, "", -math.inf),
        (None, None, None),
    ]
    return {
        "child": create_local_dataframe(
            spark,
            [*rows, (None, None, None)],
            "parent_id long, text string, amount double",
        ),
        "parent": create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "id long"),
    }


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (NotNull("child", "text"), 2),
        (Unique("child", "text"), 2),
        (AcceptedValues("child", "text", ("a",)), 2),
        (AcceptedRange("child", "amount", 0, 100), 2),
        (AcceptedRange("child", "amount", greatest=100), 1),
        (Relationships("child", "parent_id", "parent", "id"), 2),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_failure_count_matches_violation_rows(tables, check, failures):
    assert check.count(tables) == check.violations(tables).count() == failures


@pytest.mark.parametrize(
    ("severity", "statuses"),
    [
        (Severity(), ["pass", "error", "error"]),
        (Severity(error_above=50), ["pass", "warn", "error"]),
        (WARNING, ["pass", "warn", "warn"]),
    ],
)
def test_severity_maps_failure_count_to_status(severity, statuses):
    assert [severity.status(failures) for failures in (0, 50, 51)] == statuses


def test_missing_table_or_column_reports_error_without_stopping_other_checks(
    spark, tables
):
    checks = [
        NotNull("child", "lost"),
        NotNull("child", "text"),
        NotNull("lost", "text"),
        Unique("child", "amount"),
    ]
    report = run_checks(spark, checks, tables)
    outcomes = [(result.failures, result.status) for result in report.results]
    assert outcomes == [(None, "error"), (2, "error"), (None, "error"), (0, "pass")]
    assert report.has_errors


def test_runtime_error_does_not_affect_other_checks_in_same_scan(spark, tables):
    report = run_checks(
        spark,
        [AcceptedRange("child", "text", least=0), NotNull("child", "text")],
        tables,
    )
    assert [result.failures for result in report.results] == [None, 2]


def test_warning_does_not_fail_the_run(spark, tables):
    rule = Rule(
        "child", None, "all_rows", lambda inputs: inputs["child"], severity=WARNING
    )
    report = run_checks(spark, [rule], tables)
    assert to_sorted_rows(report.to_frame()) == [("child", None, "all_rows", 7, "warn")]
    assert not report.has_errors


def test_suites_have_no_duplicate_checks():
    check_keys = [
        [(check.table, check.column, check.name) for check in get_suite_checks(suite)]
        for suite in SUITES
    ]
    assert (
        [len(set(keys)) for keys in check_keys]
        == [len(keys) for keys in check_keys]
        == [57, 52, 22, 6]
    )


def test_price_outliers_are_classified_by_severity_and_sorted_descending(spark):
    prices = ["10.00"] * 400 + ["0.00", "-900.00", "50.00", "200.00", "80.00"]
    products = [
        (product_id, None, None, Decimal(price), None)
        for product_id, price in enumerate(prices)
    ]
    outliers = rules.price_outliers(
        make_dataframe(spark, "shop_products", products)
    ).select("product_id", "severity")
    assert outliers.collect() == [(403, "EXTREME"), (404, "SEVERE"), (402, "MODERATE")]
    assert rules.price_outliers(
        make_dataframe(spark, "shop_products", products[:402])
    ).isEmpty()


def test_future_order_and_freshness_checks_default_to_current_time(spark):
    now = datetime.now(UTC)
    facts = create_local_dataframe(
        spark,
        [(1, 1, now - 2 * DAY), (2, 2, now + DAY)],
        "order_item_id long, order_id long, order_date timestamp",
    )
    assert to_sorted_rows(rules.orders_in_future(facts).select("order_id")) == [(2,)]
    assert rules.orders_in_future(facts, now + DAY).isEmpty()
    freshness = check_freshness(
        [FreshnessThresholds("facts", "order_date", DAY, 3 * DAY)], {"facts": facts}
    )
    assert to_sorted_rows(freshness.select("newest", "future_rows", "status")) == [
        (now - 2 * DAY, 1, "warn")
    ]
