"""Repeat-purchase prediction and customer segmentation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import DAY, to_micros
from lakemart.ml.features import feature_vector, linear_score
from lakemart.storage.scratch import materialize

# Each half-life produces one exponentially decayed order count feature.
HALF_LIVES_DAYS = (15, 45, 135)
# L2 regularisation strength as an equivalent number of customers, so it matters only for small training sets.
PRIOR_CUSTOMERS = 10


def predict_repeat_purchases(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = 60 * DAY
) -> DataFrame:
    """Predict the ``probability`` of an order within the horizon for each customer who ordered before the cutoff.

    Trains a logistic regression on a snapshot from one horizon earlier, whose labels are known at the cutoff.
    The returned ``ordered_again`` column is the actual outcome and is not used in training.
    """
    examples = materialize(
        _build_customer_features(
            orders, {"past": cutoff - horizon, "now": cutoff}, horizon
        )
    )
    train_df, scoring_df = (
        examples.filter(F.col("asked") == snapshot) for snapshot in ("past", "now")
    )
    customer_count, repeat_count = train_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if 0 < repeat_count < customer_count:
        labelled_df = train_df.withColumn(
            "label", F.col("ordered_again").cast("double")
        )
        reg_param = max(PRIOR_CUSTOMERS / customer_count, 0.001)
        model = LogisticRegression(regParam=reg_param, maxIter=25, tol=1e-4).fit(
            labelled_df
        )
        probability = 1 / (1 + F.exp(-linear_score(model)))
    else:
        probability = F.lit((repeat_count + 1) / (customer_count + 2))
    return scoring_df.select(
        "customer_id", "ordered_again", probability.alias("probability")
    )


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on log-transformed, standardised recency, order count and revenue."""
    rfm_features = (
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "order_count", "revenue")
    )
    features_df = materialize(buyers).withColumn(
        "measures", feature_vector(rfm_features)
    )
    if features_df.isEmpty():
        return buyers.withColumn("segment", F.lit(0).cast("bigint"))
    scaled_df = (
        StandardScaler(withMean=True, inputCol="measures", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    clustered_df = (
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=2e-3)
        .fit(scaled_df)
        .transform(scaled_df)
    )
    return clustered_df.select(
        *buyers.columns, F.col("prediction").cast("bigint").alias("segment")
    )


def _build_customer_features(
    orders: DataFrame, cutoffs: dict[str, datetime], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and labels for each customer and cutoff in a single scan of the orders."""
    snapshots = F.explode(
        F.create_map(*(F.lit(item) for entry in cutoffs.items() for item in entry))
    )
    snapshot_orders = (
        orders.select("customer_id", "order_date")
        .dropna()
        .select("*", snapshots.alias("asked", "moment"))
    )
    is_before_cutoff = F.col("order_date") < F.col("moment")
    age_days = F.when(
        is_before_cutoff,
        (F.unix_seconds("moment") - F.unix_seconds("order_date")) / DAY.total_seconds(),
    )
    decayed_counts = (
        F.sum(F.pow(0.5, age_days / half_life)) for half_life in HALF_LIVES_DAYS
    )
    features = [
        F.log1p(value)
        for value in (
            F.min(age_days),
            F.max(age_days),
            F.count(age_days),
            *decayed_counts,
        )
    ]
    return (
        snapshot_orders.filter(
            F.unix_micros("order_date") < F.unix_micros("moment") + to_micros(horizon)
        )
        .groupBy("customer_id", "asked")
        .agg(
            F.bool_or(is_before_cutoff).alias("is_customer"),
            F.bool_or(~is_before_cutoff).alias("ordered_again"),
            feature_vector(features).alias("features"),
        )
        .filter("is_customer")
    )
