"""Per-region ordinary least squares (OLS) regression of price on forecast load, wind and solar.

One aggregation computes each region's means and covariances, and the normal equations are solved
with column expressions, so any number of regions of any size are fitted in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, when

from gridtide.analysis import hours
from gridtide.market import PRICE

FACTORS = ("load", "wind", "solar")
_VARIABLES = (*FACTORS, "price")
_MWH_PER_GWH = 1000
# Factors whose correlation matrix has a smaller determinant are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_price_factors(forecast_hours: DataFrame, min_hours: int = 30) -> DataFrame:
    """Fit an OLS price model for each region with at least `min_hours` hours of data.

    Coefficients are per GWh of each factor. The intercept, the coefficients and `r_squared` are
    null if the fit is not unique or the price is constant.
    """
    cov_xx = [[_covariance(a, b) for b in FACTORS] for a in FACTORS]
    cov_xy = [_covariance(factor, "price") for factor in FACTORS]
    determinant = _determinant(cov_xx)
    price_variance = _covariance("price", "price")
    variance_product = cov_xx[0][0] * cov_xx[1][1] * cov_xx[2][2]
    is_solvable = (price_variance > 0) & (
        determinant > variance_product * _COLLINEARITY_TOLERANCE
    )
    # Cramer's rule; the matrix is symmetric, so we can replace a row instead of a column.
    solution = {
        f"{factor}_coefficient": try_divide(
            _determinant([*cov_xx[:i], cov_xy, *cov_xx[i + 1 :]]),
            when(is_solvable, determinant),
        )
        for i, factor in enumerate(FACTORS)
    }
    coefficients = [col(name) for name in solution]
    factor_means = [col(f"mean_{factor}") for factor in FACTORS]
    return (
        _compute_moments(forecast_hours)
        .filter(col("total_hours") >= min_hours)
        .withColumns(solution)
        .select(
            "region",
            "total_hours",
            (col("mean_price") - _dot(coefficients, factor_means)).alias("intercept"),
            *coefficients,
            try_divide(_dot(coefficients, cov_xy), price_variance).alias("r_squared"),
        )
    )


def _compute_moments(forecast_hours: DataFrame) -> DataFrame:
    features = (
        hours.grid_load("forecasted"),
        hours.wind("forecasted"),
        hours.solar("forecasted"),
    )
    observations = hours.filter_complete_forecasts(forecast_hours).select(
        "region",
        *(feature.cast("double") / _MWH_PER_GWH for feature in features),
        col(PRICE).cast("double"),
    )
    pairs = combinations_with_replacement(sorted(_VARIABLES), 2)
    return (
        observations.toDF("region", *_VARIABLES)
        .groupBy("region")
        .agg(
            count("*").alias("total_hours"),
            *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(covar_pop(a, b).alias(f"covariance_{a}_{b}") for a, b in pairs),
        )
    )


def _covariance(a: str, b: str) -> Column:
    return col(f"covariance_{min(a, b)}_{max(a, b)}")


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right))
