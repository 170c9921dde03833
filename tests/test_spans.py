"""Tests for date range aggregations."""

from __future__ import annotations

import operator
from datetime import date, timedelta

import pytest

from lakemart.analytics.sketches import estimate_campaign_reach
from lakemart.operators.spans import SpanAggregate, aggregate_over_spans
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows, assert_same_rows, settings, stage_metric


def test_aggregates_only_values_within_span_for_any_span_length(spark):
    days = [date(1969, 12, 20) + timedelta(i) for i in range(60)]
    daily_values = [
        ("a", day, 2**i if i % 7 else None) for i, day in enumerate(days) if i % 5
    ]
    boundaries = [date(1900, 1, 1), *days[::7], date(9999, 12, 31)]
    spans = [
        (key, start, end)
        for key in ("a", "a", "b", None)
        for start in boundaries
        for end in boundaries
    ]
    expected_totals = [
        sum(v or 0 for k, day, v in daily_values if k == key and start <= day <= end)
        for key, start, end in spans
    ]
    result_df = aggregate_over_spans(
        create_local_dataframe(
            spark, spans, "k string, start_date date, end_date date"
        ),
        create_local_dataframe(spark, daily_values, "k string, date_day date, v long"),
        "k",
        total=SpanAggregate("v", operator.add),
    )
    assert_same_rows(
        to_sorted_rows(result_df),
        [
            (*span, total or None)
            for span, total in zip(spans, expected_totals, strict=True)
        ],
    )


def test_campaign_reach_reuses_city_sketches_instead_of_shuffling_one_per_campaign(
    spark,
):
    stores_df = spark.sql("SELECT 1L AS store_id, 'Niš' AS city")
    orders_df = spark.range(40_000).selectExpr(
        "id AS customer_id",
        "1L AS store_id",
        "timestamp_seconds((20000 + id % 40) * 86400) AS order_date",
    )
    campaigns_df = spark.range(400).selectExpr(
        "id AS campaign_id",
        "'Niš' AS city",
        "date_from_unix_date(int(20000 + id % 20)) AS start_date",
        "date_from_unix_date(int(20020 + id DIV 20)) AS end_date",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes:
            _, counts, estimated_buyers = zip(
                *to_sorted_rows(
                    estimate_campaign_reach(campaigns_df, orders_df, stores_df)
                ),
                strict=True,
            )
    assert list(counts) == [
        1000 * (21 + campaign_id // 20 - campaign_id % 20) for campaign_id in range(400)
    ]
    assert estimated_buyers == pytest.approx(counts, rel=0.05)
    assert 0 < sum(shuffle_bytes) < 400 * 3000
