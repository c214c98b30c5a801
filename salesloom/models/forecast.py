"""Forecast the next quarter's sales per territory.

Each territory's full history is modelled with a level, a step change between the last year and earlier years, and one
annual harmonic, fitted by least squares with time-decayed weights. Small territories are noisy, so the step and
harmonic coefficients are shrunk toward the company mean according to their sampling variance (empirical Bayes). All
territories share one design matrix, so fitting needs only per-territory sums, a row per month and one pooled row.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import has_valid_period, period_index
from salesloom.functions.money import AMOUNT_SUM_TYPE, total
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import checkpoint, materialize

SEASONAL_TERMS = ("step", "cosine", "sine")
MODEL_TERMS = ("level", *SEASONAL_TERMS)
HALF_LIFE_MONTHS = 24
MIN_SPREAD = 1e-4


class RegressionDesign(NamedTuple):
    """Weighted least-squares design over the historical months ``t``, indexed relative to the first forecast month.

    Each term's coefficient is the dot product of the monthly amounts and that term's column of ``factors``.
    """

    factors: pa.Table
    moments: np.ndarray
    variance_factors: dict[str, float]
    residual_scale: float
    step_months: float


def forecast_hq_sales(
    sales: DataFrame, year: int, month: int, horizon: int = 3
) -> DataFrame:
    """Forecast the months after a fiscal period from the history up to it, alongside ``actual`` and ``last_year``."""
    start_period = year * 12 + month
    valid_sales = sales.filter(has_valid_period() & F.isnotnull("hq_code")).withColumn(
        "t", period_index() - start_period
    )
    monthly_sales = materialize(
        summarize(valid_sales, ["hq_code", "t"], amount=total("amount")),
        "territory-months",
    )
    design = _build_regression_design(monthly_sales)
    fits = checkpoint(_fit_territories(monthly_sales, design, horizon))

    sampling_variance = {
        name: F.col("noise") * design.variance_factors[name] for name in SEASONAL_TERMS
    }
    priors = _estimate_seasonal_priors(fits, sampling_variance)
    step, cosine, sine = (
        mean + (F.col(name) - mean) * variance / (variance + sampling_variance[name])
        for name, (mean, variance) in priors.items()
    )
    t = F.col("t")
    # Keep the territory's own step change, then extrapolate from the middle of last year at the company growth rate.
    trend = F.greatest(
        1 + step + 2 * priors["step"][0] * (t + 6.5) / design.step_months, F.lit(0)
    )
    seasonality = F.greatest(
        1 + cosine * F.cos(t * math.pi / 6) + sine * F.sin(t * math.pi / 6), F.lit(0)
    )
    # Monthly sales are right-skewed; convert the mean to a log-normal median, which minimizes absolute error.
    forecast = F.col("weight") * trend * seasonality / F.sqrt(1 + F.col("noise"))
    return project(
        fits.select(
            "*", F.posexplode(F.arrays_zip("actual", "last_year")).alias("t", "known")
        ),
        "hq_code",
        period_year=F.floor((t + start_period) / 12).cast("int"),
        period_month=(t + start_period) % 12 + 1,
        actual="known.actual",
        last_year="known.last_year",
        forecast=F.round(forecast, 2),
    )


def _build_regression_design(monthly_sales: DataFrame) -> RegressionDesign:
    """Build the design, weighting months by recency and territory count to discount those with only a few misdated rows."""
    history = monthly_sales.filter("t < 0").groupBy("t").count().toArrow().sort_by("t")
    t = history["t"].to_numpy()
    weights = history["count"].to_numpy() * 0.5 ** ((t[-1:] - t) / HALF_LIFE_MONTHS)
    weights /= weights.sum()
    is_earlier = t < -12
    has_step = weights[is_earlier].any() and weights[~is_earlier].any()
    has_seasonality = len(set(t % 12)) == 12
    harmonics = [
        trig_fn(t * math.pi / 6) * has_seasonality for trig_fn in (np.cos, np.sin)
    ]
    design_matrix = np.array(
        [np.ones(len(t)), np.where(is_earlier, -1, 1) * has_step, *harmonics]
    )
    moments = design_matrix * weights @ design_matrix.T
    factors = np.linalg.pinv(moments) @ (design_matrix * weights)
    mean_leverage = (factors * design_matrix).sum(axis=0) @ weights
    return RegressionDesign(
        factors=pa.table(
            {
                "t": t,
                "month_weight": weights,
                **dict(zip(MODEL_TERMS, factors, strict=True)),
            }
        ),
        moments=moments,
        variance_factors=dict(
            zip(MODEL_TERMS, (factors**2).sum(axis=1).tolist(), strict=True)
        ),
        residual_scale=1 / max(1 - float(mean_leverage), 0.1),
        step_months=(
            -6.5 - float(np.average(t[is_earlier], weights=weights[is_earlier]))
            if has_step
            else 12
        ),
    )


def _fit_territories(
    monthly_sales: DataFrame, design: RegressionDesign, horizon: int
) -> DataFrame:
    """Fit each territory's level (``weight``), plus seasonal terms and residual variance (``noise``) relative to it."""

    def monthly_amounts(start_month: int) -> Column:
        return F.array(
            *[
                total("amount", F.col("t") == start_month + offset).cast(
                    AMOUNT_SUM_TYPE
                )
                for offset in range(horizon)
            ]
        )

    sums = summarize(
        monthly_sales.join(
            monthly_sales.sparkSession.createDataFrame(design.factors), "t", "left"
        ),
        ["hq_code"],
        has_history=F.min("t") < 0,
        power=F.expr("sum(pow(amount, 2) * month_weight)"),
        actual=monthly_amounts(0),
        last_year=monthly_amounts(-12),
        **{
            name: F.expr(f"double(sum(amount * CAST({name} AS decimal(16,10))))")
            for name in MODEL_TERMS
        },
    )
    explained_sql = " + ".join(
        f"{moment:e} * {MODEL_TERMS[i]} * {MODEL_TERMS[j]}"
        for (i, j), moment in np.ndenumerate(design.moments)
    )
    return sums.filter("has_history").selectExpr(
        *("hq_code", "actual", "last_year", "greatest(level, 0) AS weight"),
        f"if(level > 0, greatest(power - ({explained_sql}), 0) * {design.residual_scale} / (level * level), 0) AS noise",
        *[f"if(level > 0, {name} / level, 0) AS {name}" for name in SEASONAL_TERMS],
    )


def _estimate_seasonal_priors(
    fits: DataFrame, sampling_variance: dict[str, Column]
) -> dict[str, tuple[float, float]]:
    """Estimate each seasonal term's sales-weighted mean and variance across territories, net of sampling variance."""

    def weighted_mean(value: Column) -> Column:
        return F.coalesce(
            F.round(F.try_divide(F.sum(value * F.col("weight")), F.sum("weight")), 6),
            F.lit(0.0),
        )

    moments = {
        name: F.array(
            weighted_mean(F.col(name)),
            weighted_mean(F.pow(name, 2) - sampling_variance[name]),
        )
        for name in SEASONAL_TERMS
    }
    pooled = summarize(fits, [], **moments).first().asDict()
    return {
        name: (mean, max(second_moment - mean**2, MIN_SPREAD))
        for name, (mean, second_moment) in pooled.items()
    }
