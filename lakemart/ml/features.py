"""Feature expressions shared across models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.amounts import finite_or_null


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble features into an MLlib vector. Nulls are imputed as 0, since features are centred values or counts."""
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and ``features``.

    Unlike ``transform``, this avoids serializing the model to executors, which fails in Spark 4.1 if the session
    has observed metrics.
    """
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with(
        vector_to_array(F.col("features")),
        weights,
        lambda value, weight: value * weight,
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def weekday_indicators() -> list[Column]:
    """One-hot encode the weekday of ``date_day``, dropping Sunday as the reference category."""
    return [
        F.expr(f"double(dayofweek(date_day) = {weekday})") for weekday in range(2, 8)
    ]


def month_indicators() -> list[Column]:
    """One-hot encode the month of ``date_day``, dropping January as the reference category."""
    return [F.expr(f"double(month(date_day) = {month})") for month in range(2, 13)]


def weather_features() -> list[Column]:
    """Return a city-day's mean temperature in tens of degrees and its log-transformed precipitation."""
    return [
        (finite_or_null("min_temperature") + finite_or_null("max_temperature")) / 20,
        F.log1p(finite_or_null("precipitation")),
    ]
