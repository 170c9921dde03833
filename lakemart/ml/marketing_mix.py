"""Marketing mix model that estimates the incremental revenue of each channel.

The model uses the standard specification (see Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover
and Shape Effects", 2017), fitted on a city-day panel:

    revenue = the city's mean revenue * (base + weekday + month + weather + sum of effect * response)

A channel's response is its spend after adstock (carry-over) and saturation (diminishing returns) are applied. Each
channel has its own response curve. Every term is demeaned within its city, so the fit is not confounded by large
cities having both high revenue and high spend. Revenue is not filtered for outliers; Huber loss limits the influence
of wholesale orders and incorrect prices.

In each pass, tasks reduce their cities' data (one row per calendar day) to cross products. The size of their sum
depends only on the model, and the sum is sufficient to grid search every channel's response curve. The next pass
reweights the days by their residuals and refines the grid around each channel's best curve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.analytics.campaigns import (
    explode_calendar_days,
    duration_days,
    filter_valid_campaigns,
)
from lakemart.analytics.city_days import CITY_DAY_KEY
from lakemart.functions.dates import CALENDAR, Calendar
from lakemart.functions.text import tidy
from lakemart.ml.features import month_indicators, weather_features, weekday_indicators
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.quality.suites import CHANNELS
from lakemart.session import create_local_dataframe
from lakemart.storage.scratch import materialize, scratch_scope

OTHER_CHANNELS = "Other"
# Maximum fraction of a day's adstock that carries over to the next day.
MAX_CARRY_OVER = 0.95
# Bounds on a channel's half-saturation point, as log2 multiples of its typical spend. The response is
# nearly a step function at the lower bound and nearly linear at the upper bound.
HALF_SATURATION_POWERS = (-5, 7)
# Fraction of those ranges searched in each pass. The first pass has no residuals yet, so the second reuses its grid.
GRID_SPANS = (1, 1, 1 / 2, 1 / 4, 1 / 10, 1 / 25)
# Residuals above this multiple of a city's mean absolute residual incur linear rather than squared loss.
HUBER_THRESHOLD = 3

_GRID_STEPS = np.linspace(-0.5, 0.5, 5)
_CONTRIBUTIONS_SCHEMA = (
    "channel string, spend double, added_revenue double, standard_error double, revenue_per_spend double,"
    " marginal_revenue_per_spend double, carry_over double, half_saturation double"
)


@dataclass(frozen=True)
class ResponseCurves:
    """Adstock and saturation parameters, with one row of candidate curves per channel."""

    carry_over: np.ndarray
    saturation_power: np.ndarray

    @classmethod
    def middle(cls, channel_count: int) -> ResponseCurves:
        ones = np.ones((channel_count, 1))
        return cls(ones * MAX_CARRY_OVER / 2, ones * np.mean(HALF_SATURATION_POWERS))

    def grid(self, span: float) -> ResponseCurves:
        """Build a grid of candidates centred on each channel's single curve."""
        carry_steps, power_steps = (
            span * np.array(list(product(_GRID_STEPS, repeat=2))).T
        )
        return ResponseCurves(
            np.clip(self.carry_over + carry_steps * MAX_CARRY_OVER, 0, MAX_CARRY_OVER),
            np.clip(
                self.saturation_power + power_steps * np.ptp(HALF_SATURATION_POWERS),
                *HALF_SATURATION_POWERS,
            ),
        )

    def chosen(self, indices: np.ndarray) -> ResponseCurves:
        return ResponseCurves(
            self.carry_over.ravel()[indices, None],
            self.saturation_power.ravel()[indices, None],
        )

    def responses(self, spend: np.ndarray) -> np.ndarray:
        """Return the response (0 to 1) per day and candidate. ``spend`` is relative to the channel's typical spend."""
        adstock = (1 - self.carry_over) * spend[:, :, None]
        for day in range(1, len(spend)):
            adstock[day] += self.carry_over * adstock[day - 1]
        return (adstock / (adstock + 2**self.saturation_power)).reshape(len(spend), -1)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics summed over trading city-days, as flat arrays. Cities are weighted by mean revenue.

    Cross-product terms are ordered as candidate responses, controls, then revenue. Multiplying an effect by its
    response's ``exposure`` gives the incremental revenue. Multiplying it by ``marginal_exposure`` gives the
    additional revenue from doubling spend, extrapolated at the current slope.
    """

    cross_products: np.ndarray
    exposure: np.ndarray
    marginal_exposure: np.ndarray
    spend: np.ndarray
    degrees_of_freedom: np.ndarray


@dataclass(frozen=True)
class FitResult:
    """One curve per channel, indexed in the moments by ``terms``. ``coefficients`` lists channels, then controls."""

    shapes: ResponseCurves
    terms: np.ndarray
    coefficients: np.ndarray
    standard_errors: np.ndarray
    unexplained: float


def estimate_channel_contributions(
    city_days: DataFrame,
    campaigns: DataFrame,
    calendar: Calendar = CALENDAR,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Estimate the incremental revenue and marginal return on spend of each channel with spend.

    ``city_days`` is the city-day mart. ``carry_over`` and ``half_saturation`` describe the channel's best-fitting
    curve. ``standard_error`` treats that curve as fixed, so it understates the uncertainty for weak channels.
    """
    spark = city_days.sparkSession
    names = [*channels, OTHER_CHANNELS]
    with scratch_scope(spark):
        result = _fit_in_passes(
            materialize(
                _build_panel(
                    city_days, _compute_daily_spend(campaigns, calendar, channels)
                )
            ),
            len(names),
        )
    if result is None:
        return create_local_dataframe(spark, [], _CONTRIBUTIONS_SCHEMA)
    moments, fit = result

    effects = fit.coefficients[: len(names)]
    exposure = moments.exposure[fit.terms]
    incremental = effects * exposure
    std_errors = fit.standard_errors[: len(names)] * exposure
    marginal = effects * moments.marginal_exposure[fit.terms]
    curve_params = np.hstack([fit.shapes.carry_over, 2**fit.shapes.saturation_power])
    rows = (
        (
            names[i],
            spend,
            incremental[i],
            std_errors[i],
            incremental[i] / spend,
            marginal[i] / spend,
            *curve_params[i],
        )
        for i, spend in enumerate(moments.spend)
        if spend > 0
    )
    return create_local_dataframe(spark, rows, _CONTRIBUTIONS_SCHEMA)


def _compute_daily_spend(
    campaigns: DataFrame, calendar: Calendar, channels: Sequence[str]
) -> DataFrame:
    """Return ``spend`` per city-day as an array by channel, spreading each campaign's spend evenly over its days."""
    position = F.array_position(
        F.lit([name.lower() for name in channels]), tidy("channel")
    )
    channel = (
        F.when(position > 0, position - 1).otherwise(len(channels)).alias("channel_no")
    )
    funded = filter_valid_campaigns(campaigns).filter(F.col("spend") > 0)
    spans = funded.groupBy("city", "start_date", "end_date", channel).agg(
        F.sum("spend").cast("double").alias("spend")
    )
    daily_spend = spans.withColumn("spend", F.col("spend") / duration_days()).select(
        "*", explode_calendar_days(calendar)
    )
    channel_sums = (
        F.expr(f"sum(if(channel_no = {i}, spend, 0))") for i in range(len(channels) + 1)
    )
    return daily_spend.groupBy(CITY_DAY_KEY).agg(F.array(*channel_sums).alias("spend"))


def _build_panel(city_days: DataFrame, spend: DataFrame) -> DataFrame:
    """Build the panel for cities with revenue. ``sales`` is null before a city's first sale and after its last."""
    city_window = Window.partitionBy("city")
    day = F.col("date_day")
    sale_day = F.when(F.col("order_count") > 0, day)
    is_trading = day.between(
        F.min(sale_day).over(city_window), F.max(sale_day).over(city_window)
    )
    controls = F.array(*weekday_indicators(), *month_indicators(), *weather_features())
    sales = F.when(is_trading, F.col("revenue").cast("double"))
    return (
        repartition_for_fan_out(city_days.join(spend, CITY_DAY_KEY, "left"), "city")
        .select(
            *CITY_DAY_KEY, "spend", controls.alias("controls"), sales.alias("sales")
        )
        .withColumn("mean_revenue", F.avg("sales").over(city_window))
        .filter(F.col("mean_revenue") > 0)
    )


def _fit_in_passes(
    panel: DataFrame, channel_count: int
) -> tuple[Moments, FitResult] | None:
    # Typical spend is a channel's spend relative to mean city revenue, over the city-days on which it was active.
    ratio_exprs = (
        f"try_divide(sum(spend[{i}]), sum(if(spend[{i}] > 0, mean_revenue, 0)))"
        for i in range(channel_count)
    )
    day_count, *spend_ratios = panel.selectExpr("count(*)", *ratio_exprs).first()
    if not day_count:
        return None
    usual_spend = np.array([ratio or 1.0 for ratio in spend_ratios])

    spend = F.coalesce("spend", F.array_repeat(F.lit(0.0), channel_count))
    day_struct = F.struct(
        "date_day", F.concat(spend, "controls", F.array("sales")).alias("numbers")
    )
    by_city = repartition_for_fan_out(panel, "city").groupBy("city")
    city_series = materialize(
        by_city.agg(F.array_sort(F.collect_list(day_struct))["numbers"].alias("days"))
    )

    field_names = [field.name for field in fields(Moments)]
    fit = None
    for span in GRID_SPANS:
        grid = (ResponseCurves.middle(channel_count) if span == 1 else fit.shapes).grid(
            span
        )
        sum_partition = partial(
            _sum_moments, usual_spend=usual_spend, grid=grid, earlier=fit
        )
        partial_sums = city_series.mapInArrow(
            sum_partition, ", ".join(f"{name} array<double>" for name in field_names)
        )
        totals = partial_sums.agg(
            *(Summarizer.sum(array_to_vector(F.col(name))) for name in field_names)
        ).first()
        moments = Moments(*(total.toArray() for total in totals))
        fit = _find_best_fit(moments, grid)
    return moments, fit


def _sum_moments(
    batches: Iterator[pa.RecordBatch], **model
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for days in (city.values for batch in batches for city in batch["days"]):
        moments = _compute_city_moments(
            days.flatten().to_numpy(zero_copy_only=False).reshape(len(days), -1),
            **model,
        )
        totals = {
            name: totals.get(name, 0) + value for name, value in vars(moments).items()
        }
    if totals:
        yield pa.RecordBatch.from_pylist([totals])


def _compute_city_moments(
    days: np.ndarray,
    usual_spend: np.ndarray,
    grid: ResponseCurves,
    earlier: FitResult | None,
) -> Moments:
    """Compute one city's moments. Each row of ``days`` holds spend by channel, controls and sales (NaN if missing)."""
    spend, controls, sales = np.split(days, [len(usual_spend), -1], axis=1)
    is_trading = ~np.isnan(sales[:, 0])
    mean_revenue = np.nanmean(sales)

    def compute_responses(curves: ResponseCurves) -> np.ndarray:
        return curves.responses(spend / mean_revenue / usual_spend)[is_trading]

    def demean_terms(responses: np.ndarray, weights: np.ndarray) -> np.ndarray:
        terms = np.ma.masked_invalid(
            np.hstack(
                [responses, controls[is_trading], sales[is_trading] / mean_revenue]
            )
        )
        return (terms - np.ma.average(terms, axis=0, weights=weights)).filled(0.0)

    weights = np.ones(is_trading.sum())
    if earlier:
        resid = demean_terms(compute_responses(earlier.shapes), weights) @ np.append(
            -earlier.coefficients, 1
        )
        resid = np.abs(resid - np.median(resid))
        np.divide(
            HUBER_THRESHOLD * resid.mean(),
            resid,
            out=weights,
            where=resid > HUBER_THRESHOLD * resid.mean(),
        )
    candidate_responses = compute_responses(grid)
    terms = demean_terms(candidate_responses, weights)
    return Moments(
        cross_products=mean_revenue * (terms.T * weights @ terms).ravel(),
        exposure=mean_revenue * candidate_responses.sum(axis=0),
        marginal_exposure=mean_revenue
        * (candidate_responses * (1 - candidate_responses)).sum(axis=0),
        spend=spend[is_trading].sum(axis=0),
        degrees_of_freedom=np.array([is_trading.sum() - 1.0]),
    )


def _find_best_fit(moments: Moments, grid: ResponseCurves) -> FitResult:
    """Select curves by coordinate descent: optimize one channel at a time until the fit stops improving."""
    candidates = np.arange(grid.carry_over.size).reshape(grid.carry_over.shape)
    best_fit, previous_fit = (
        _fit(moments, grid, candidates[:, candidates.shape[1] // 2]),
        None,
    )
    while best_fit is not previous_fit:
        previous_fit = best_fit
        for channel, channel_terms in enumerate(candidates):
            channel_mask = np.arange(len(candidates)) == channel
            trial_fits = [
                _fit(moments, grid, np.where(channel_mask, term, best_fit.terms))
                for term in channel_terms
            ]
            best_fit = min(best_fit, *trial_fits, key=lambda fit: fit.unexplained)
    return best_fit


def _fit(moments: Moments, grid: ResponseCurves, terms: np.ndarray) -> FitResult:
    size = round(len(moments.cross_products) ** 0.5)
    gram_matrix = moments.cross_products.reshape(size, size)
    regressors = [*terms, *range(len(moments.exposure), size - 1)]
    inverse = np.linalg.pinv(
        gram_matrix[np.ix_(regressors, regressors)], rcond=1e-12, hermitian=True
    )
    coefficients = inverse @ gram_matrix[regressors, -1]
    rss = max(gram_matrix[-1, -1] - coefficients @ gram_matrix[regressors, -1], 0.0)
    std_errors = np.sqrt(
        np.abs(np.diag(inverse))
        * rss
        / max(moments.degrees_of_freedom[0] - len(regressors), 1)
    )
    return FitResult(grid.chosen(terms), terms, coefficients, std_errors, rss)
