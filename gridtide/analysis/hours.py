"""Pivot the long-format measurement table to one row per region and timestamp.

When multiple sources provide the same series, the maximum value is used. Each function specifies
the series it needs so the scan can skip the rest. Partial aggregation runs before the shuffle, so
shuffle size does not grow with the number of sources in a zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, Market, Resolution
from gridtide.schemas import SUM_TYPE, TIME

# Pivoted column name -> source series name.
PRICE_COLUMN = {PRICE: PRICE}
ACTUAL_COLUMNS = {
    "actual_grid_load": "grid_load",
    "actual_offshore_wind_generation": "offshore_wind_generation",
    "actual_onshore_wind_generation": "onshore_wind_generation",
    "actual_solar_generation": "photovoltaics_generation",
}
FORECAST_COLUMNS = {
    column.replace("actual_", "forecasted_"): f"forecasted_{series}"
    for column, series in ACTUAL_COLUMNS.items()
}
MARKET_COLUMNS = {**PRICE_COLUMN, **ACTUAL_COLUMNS, **FORECAST_COLUMNS}

MEASURE_KINDS = ("actual", "forecasted")
FORECAST_RESIDUAL_LOAD = "forecasted_residual_load"


def wind(kind: str) -> Column:
    """Sum 'actual' or 'forecasted' onshore and offshore wind. Null if either input is null."""
    return col(f"{kind}_onshore_wind_generation") + col(
        f"{kind}_offshore_wind_generation"
    )


def solar(kind: str) -> Column:
    """Return the 'actual' or 'forecasted' solar generation column."""
    return col(f"{kind}_solar_generation")


def grid_load(kind: str) -> Column:
    """Return the 'actual' or 'forecasted' grid load column."""
    return col(f"{kind}_grid_load")


def residual_load(kind: str) -> Column:
    """Return grid load minus wind and solar generation."""
    return (grid_load(kind) - wind(kind) - solar(kind)).cast(SUM_TYPE)


# Measures whose forecasts are compared against actuals.
FORECAST_MEASURES = {
    "grid_load": grid_load,
    "wind_generation": wind,
    "solar_generation": solar,
    "residual_load": residual_load,
}


def forecast_error(measure: str) -> Column:
    """Return actual minus forecast for one of `FORECAST_MEASURES`."""
    measure_fn = FORECAST_MEASURES[measure]
    return (measure_fn("actual") - measure_fn("forecasted")).cast(SUM_TYPE)


def pivot_series(
    measurements: DataFrame,
    series_by_column: Mapping[str, str],
    market: Market = DEFAULT_MARKET,
    resolution: Resolution = HOURLY,
) -> DataFrame:
    """Pivot series into columns, one row per region and timestamp where any series is non-null."""
    max_aggs = (
        F.max(when(col("series_name") == series, col("value"))).alias(column)
        for column, series in series_by_column.items()
    )
    non_null_rows = measurements.filter(
        market.covers(resolution) & col("value").isNotNull()
    )
    return non_null_rows.groupBy("region", TIME).agg(*max_aggs)


def pivot_selected_series(
    measurements: DataFrame,
    series_by_column: Mapping[str, str],
    market: Market = DEFAULT_MARKET,
    resolution: Resolution = HOURLY,
) -> DataFrame:
    """Filter to the given series, then pivot them with `pivot_series`."""
    selected_rows = measurements.filter(
        col("series_name").isin(*series_by_column.values())
    )
    return pivot_series(selected_rows, series_by_column, market, resolution)


def get_prices(
    measurements: DataFrame,
    market: Market = DEFAULT_MARKET,
    resolution: Resolution = HOURLY,
) -> DataFrame:
    """Return the non-null `day_ahead_price` per region and timestamp."""
    return pivot_selected_series(measurements, PRICE_COLUMN, market, resolution)


def get_prices_with_forecasts(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return hourly prices with the four forecasts and `forecasted_residual_load` (nullable)."""
    return (
        pivot_selected_series(
            measurements, {**PRICE_COLUMN, **FORECAST_COLUMNS}, market
        )
        .filter(col(PRICE).isNotNull())
        .withColumn(FORECAST_RESIDUAL_LOAD, residual_load("forecasted"))
    )


def filter_complete_forecasts(forecast_hours: DataFrame) -> DataFrame:
    """Keep the rows from `get_prices_with_forecasts` that have all four forecasts."""
    return forecast_hours.filter(col(FORECAST_RESIDUAL_LOAD).isNotNull())
