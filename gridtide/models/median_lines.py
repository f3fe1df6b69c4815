"""Per-region least absolute deviations (LAD) regression of price on forecast residual load.

LAD regression is robust to price spikes, but has no closed form. Following Park and Klabjan's
aggregate-and-disaggregate method (2016), each iteration bins a region's hours into a grid of load
by residual and fits only the cell means. Since no cell straddles the current line, the cells give
that line's error exactly, and the error of their best fit is a lower bound for every line. A region
has converged when the error is within tolerance of the bound, usually in the second iteration. The
grid is refined in each iteration, so every region eventually converges. The fitting tasks receive
only the aggregated grid, never a region's hourly rows.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    floor,
    greatest,
    lit,
    percentile_approx,
)

from gridtide.analysis.hours import FORECAST_RESIDUAL_LOAD, filter_complete_forecasts
from gridtide.market import PRICE
from gridtide.operators.joins import sized
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.operators.unions import union_all
from gridtide.store.scratch import stage

register_pickle_by_value(__name__)

# A fit has converged when its error is provably within these tolerances of the optimum.
RELATIVE_TOLERANCE = 0.005
ABSOLUTE_TOLERANCE = 0.0005

_MIN_SCALE = 0.001
_LINE_SCHEMA = (
    "region string, total_hours long, load_centre double, load_scale double, price_scale double, "
    "intercept double, slope double"
)
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


def fit_median_lines(forecast_hours: DataFrame, min_hours: int = 30) -> DataFrame:
    """Fit a LAD line per region and return its intercept, slope and mean absolute error.

    Only regions with at least `min_hours` hours and two distinct load values are included.
    """
    points = stage(
        filter_complete_forecasts(forecast_hours).select(
            "region",
            col(FORECAST_RESIDUAL_LOAD).cast("double").alias("load"),
            col(PRICE).cast("double").alias("price"),
        )
    )
    lines = stage(_initial_lines(points, min_hours))
    converged = []
    for iteration in count():
        cells = _cells(points, lines, fineness=4 * 2**iteration)
        evaluated = stage(
            cells.groupBy("region").applyInPandas(
                _evaluate_or_refine_line, f"{_LINE_SCHEMA}, mean_abs_error double"
            )
        )
        converged.append(evaluated.where(col("mean_abs_error").isNotNull()))
        lines = evaluated.where(col("mean_abs_error").isNull()).drop("mean_abs_error")
        if lines.isEmpty():
            fitted = union_all(converged)
            return fitted.select(
                "region", "total_hours", "intercept", "slope", "mean_abs_error"
            )


def _initial_lines(points: DataFrame, min_hours: int) -> DataFrame:
    """Return a zero-slope line at each region's median price, with robust scales for its grid."""
    load, price = (
        percentile_approx(name, [0.25, 0.5, 0.75], 100) for name in ("load", "price")
    )
    return (
        points.groupBy("region")
        .agg(
            F.count("*").alias("total_hours"),
            (F.min("load") < F.max("load")).alias("load_varies"),
            load[1].alias("load_centre"),
            greatest(load[2] - load[0], lit(_MIN_SCALE)).alias("load_scale"),
            greatest(price[2] - price[0], lit(_MIN_SCALE)).alias("price_scale"),
            price[1].alias("intercept"),
            lit(0.0).alias("slope"),
        )
        .where(col("load_varies") & (col("total_hours") >= min_hours))
        .drop("load_varies")
    )


def _cells(points: DataFrame, lines: DataFrame, fineness: int) -> DataFrame:
    def assign_bin(deviation: Column, scale_col: str) -> Column:
        # Bins are linear near zero and logarithmic in the tails, so outliers add few cells.
        return floor(asinh(deviation / col(scale_col)) * fineness)

    load, price = col("load"), col("price")
    residual = price - col("intercept") - col("slope") * load
    return (
        points.join(sized(lines), "region")
        .groupBy(
            *lines.columns,
            assign_bin(load - col("load_centre"), "load_scale").alias("load_band"),
            assign_bin(residual, "price_scale").alias("residual_band"),
        )
        .agg(
            F.count("*").alias("weight"),
            avg(load).alias("load"),
            avg(price).alias("price"),
        )
        .drop("load_band", "residual_band")
    )


def _evaluate_or_refine_line(cells: pd.DataFrame) -> pd.DataFrame:
    """Return the line and its `mean_abs_error` if converged, else a refit with a null error."""
    line = cells.drop(columns=["weight", "load", "price"]).head(1)
    load = cells["load"].to_numpy()
    price = cells["price"].to_numpy()
    weights = cells["weight"].to_numpy() / cells["weight"].sum()
    error = weights @ np.abs(
        price - line["intercept"].item() - line["slope"].item() * load
    )
    lower_bound, intercept, slope = _fit_weighted_line(load, price, weights)
    if error <= lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE:
        return line.assign(mean_abs_error=error)
    price_scale = max(lower_bound, _MIN_SCALE)
    return line.assign(
        intercept=intercept, slope=slope, price_scale=price_scale, mean_abs_error=None
    )


def _fit_weighted_line(
    load: np.ndarray, price: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Return the error, intercept and slope of the weighted LAD fit, using golden-section search.

    For a given slope the best intercept is the weighted median residual. The search runs over the
    slope's order of magnitude, so it needs no initial guess.
    """
    slope_scale = 1e-6 * np.ptp(price) / (np.ptp(load) or 1)

    def fit(magnitude: float) -> tuple[float, ...]:
        slope = slope_scale * np.sinh(magnitude)
        residual = price - slope * load
        order = np.argsort(residual)
        intercept = residual[order[np.searchsorted(np.cumsum(weights[order]), 0.5)]]
        return weights @ np.abs(residual - intercept), intercept, slope

    near_bound, far_bound = -60.0, 60.0
    interior = far_bound - _INVERSE_GOLDEN_RATIO * (far_bound - near_bound)
    best_fit = fit(interior)
    while abs(far_bound - near_bound) > 1e-10:
        probe = far_bound - _INVERSE_GOLDEN_RATIO * (far_bound - interior)
        candidate = fit(probe)
        if candidate[0] < best_fit[0]:
            near_bound = interior
            interior = probe
            best_fit = candidate
        else:
            near_bound, far_bound = probe, near_bound
    return best_fit
