"""Test that the ML models beat their baselines on a holdout period that does not leak into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakemart.analytics.sql import BUYER_TOTALS_SQL
from lakemart.functions.dates import CALENDAR
from lakemart.ml import jobs, sql
from lakemart.ml.customers import predict_repeat_purchases
from lakemart.ml.demand import forecast_demand
from lakemart.ml.marketing_mix import estimate_channel_contributions
from lakemart.session import create_local_dataframe
from lakemart.sources.tables import read_tables
from tests.compare import to_sorted_rows, assert_same_rows, run_sql
from tests.folders import at, make_dataframe

CUTOFF = at("2026-10-01 00:00")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast = to_sorted_rows(jobs.city_demand_forecast(spark, sample_dir))
    baseline = to_sorted_rows(run_sql(sample_dir, sql.WEEKLY_REPEAT_FORECAST_SQL))
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]
    assert all(0 <= predicted < np.inf for *_, predicted in forecast)
    squared_errors = [
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        for rows in (forecast, baseline)
    ]
    assert squared_errors[0] < squared_errors[1]


def test_repeat_purchase_model_matches_recency_auc_and_beats_constant_baseline(
    spark, sample_dir
):
    tables = (
        jobs.repeat_purchase_model(spark, sample_dir).toArrow(),
        run_sql(sample_dir, sql.REPEAT_OUTCOMES_SQL),
    )
    predicted, actual = (
        table.to_pandas().set_index("customer_id").sort_index() for table in tables
    )
    assert predicted.ordered_again.equals(actual.ordered_again)
    labels = actual.ordered_again
    probability = predicted.probability
    assert probability.between(0, 1).all()
    assert roc_auc(probability, labels) >= roc_auc(actual.last_order, labels) - 0.02
    assert ((probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_orders_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir):
    tables = read_tables(
        spark,
        awkward_dir,
        "shop_orders",
        "shop_stores",
        "weather_hours",
        "marketing_campaigns",
    )
    orders_df, *other_dfs = tables.values()

    def predict(input_orders_df) -> list[tuple]:
        forecast_df = forecast_demand(
            input_orders_df, *other_dfs, jobs.get_training_period(spark)
        ).drop("actual")
        return [
            to_sorted_rows(forecast_df),
            to_sorted_rows(
                predict_repeat_purchases(input_orders_df, CUTOFF).drop("ordered_again")
            ),
        ]

    pre_cutoff_df = orders_df.where(F.col("order_date") < CUTOFF)
    for with_holdout, without_holdout in zip(
        predict(orders_df), predict(pre_cutoff_df), strict=True
    ):
        assert_same_rows(with_holdout, without_holdout)


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, sample_dir):
    segments_df = jobs.customer_segments(spark, sample_dir)
    assert to_sorted_rows(segments_df.drop("segment")) == to_sorted_rows(
        run_sql(sample_dir, BUYER_TOTALS_SQL)
    )
    buyers = (
        segments_df.toArrow()
        .to_pandas()
        .sort_values(["revenue", "customer_id"], ignore_index=True)
    )
    log_features = np.log1p(
        buyers[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(buyers.segment).mean()
    nearest_centroid = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == list(range(5))
    assert (nearest_centroid == buyers.segment).mean() >= 0.95
    assert compute_inertia(buyers.segment) <= 0.8 * compute_inertia(
        buyers.index * 5 // len(buyers)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    history = defaultdict(set)
    holdout = set()
    recommendations = defaultdict(list)
    for customer, product, is_history in to_sorted_rows(
        run_sql(data_dir, sql.PURCHASES_SQL)
    ):
        if is_history:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *entry in to_sorted_rows(
        jobs.product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(entry)

    hits = baseline_hits = 0
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        eligible = [product for product in by_popularity if product not in purchased]
        ranks, products, scores = (
            [entry[i] for entry in recommendations[customer]] for i in range(3)
        )
        assert ranks == list(range(1, min(len(eligible), 10) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(products) & set(eligible)) == len(products)
        hits += sum((customer, product) in holdout for product in products)
        baseline_hits += sum(
            (customer, product) in holdout for product in eligible[:10]
        )
    assert hits > baseline_hits or len(history) < 500


@pytest.mark.parametrize("spike", [0, 3], ids=["plain", "with wholesale days"])
def test_marketing_mix_recovers_simulated_channel_effects_and_carry_over(spark, spike):
    rng = np.random.default_rng(0)
    days = [CALENDAR.first_day + timedelta(days=n) for n in range(365)]
    # Per channel: (maximum lift, adstock carry-over rate, days between campaign starts).
    channels = {
        "Email": (0.5, 0.17, 45),
        "Facebook": (0.8, 0.81, 70),
        "TV": (0.0, 0.5, 32),
    }
    true_contributions = Counter()
    city_days, campaigns = [], []
    for city, base_revenue in enumerate([1_000, 5_000, 20_000, 100_000]):
        temperatures = rng.normal(15, 5, len(days))
        is_saturday = np.array([day.weekday() == 5 for day in days])
        multiplier = (
            1 + 0.2 * is_saturday + 0.01 * temperatures + rng.normal(0, 0.02, len(days))
        )
        multiplier[rng.integers(len(days))] += spike
        for channel, (lift, carry_over, interval_days) in channels.items():
            spend = np.zeros(len(days))
            for start in range(int(rng.integers(20)), 340, interval_days):
                spend[start : start + 10] = (spend_level := int(rng.integers(1, 6))) / 3
                date_range = (days[start], days[start + 9])
                campaigns.append(
                    (
                        len(campaigns),
                        None,
                        channel,
                        str(city),
                        *date_range,
                        None,
                        Decimal(base_revenue * spend_level),
                        None,
                    )
                )
            adstock = np.convolve(
                spend, (1 - carry_over) * carry_over ** np.arange(len(days))
            )[: len(days)]
            multiplier = multiplier + lift * adstock / (adstock + 1)
            true_contributions[channel] += (
                base_revenue * (lift * adstock / (adstock + 1)).sum()
            )
        for day, temperature, revenue in zip(
            days, temperatures, base_revenue * multiplier, strict=True
        ):
            city_days.append(
                (str(city), day, 1, revenue, temperature, temperature, None)
            )

    schema = (
        "city string, date_day date, order_count long, revenue double,"
        " min_temperature double, max_temperature double, precipitation double"
    )
    mart_df = create_local_dataframe(spark, city_days, schema)
    *effective_channels, tv = sorted(
        estimate_channel_contributions(
            mart_df, make_dataframe(spark, "marketing_campaigns", campaigns)
        ).collect()
    )
    assert [estimate.carry_over for estimate in effective_channels] == pytest.approx(
        [0.17, 0.81], abs=0.03
    )
    for estimate in effective_channels:
        assert estimate.added_revenue == pytest.approx(
            true_contributions[estimate.channel], rel=0.05
        )
        assert 0 < estimate.marginal_revenue_per_spend < estimate.revenue_per_spend
        assert abs(tv.added_revenue) < 0.05 * estimate.added_revenue
