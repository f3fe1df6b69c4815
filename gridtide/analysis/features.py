"""Build hourly feature tables in three layers: market, calendar and power system features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    month,
    sort_array,
    weekofyear,
    year,
)

from gridtide.analysis import hours
from gridtide.analysis.hours import FORECAST_MEASURES, MEASURE_KINDS, MARKET_COLUMNS
from gridtide.functions import calendar
from gridtide.functions.clock import local_timestamp
from gridtide.functions.numbers import ratio
from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, Market
from gridtide.schemas import SUM_TYPE, TIME

CALENDAR_COLUMNS = (
    "local_timestamp",
    "local_date",
    "year",
    "month",
    "calendar_week",
    "day_of_week",
    "local_hour",
    "season",
    "is_weekend",
    "is_holiday_de_lu",
    "holiday_name",
    "day_night",
)
# Each measure has two columns, prefixed with `actual_` and `forecasted_`.
INPUT_MEASURES = (
    "grid_load",
    "onshore_wind_generation",
    "offshore_wind_generation",
    "solar_generation",
)
DERIVED_MEASURES = (
    "wind_generation",
    "wind_solar_generation",
    "residual_load",
    "wind_solar_load_ratio",
)
SHARE_MEASURES = ("solar_share_of_wind_solar", "wind_share_of_wind_solar")
ERROR_COLUMNS = tuple(
    f"{prefix}forecast_error_{measure}"
    for prefix in ("", "abs_")
    for measure in FORECAST_MEASURES
)


def build_market_features(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Pivot price and actual and forecast load, wind and solar to one row per region and hour.

    Hours with only other series produce a row of nulls; hours with only null values are omitted.
    """
    return hours.pivot_series(measurements, MARKET_COLUMNS, market).select(
        "region", lit(HOURLY.name).alias("resolution"), TIME, *MARKET_COLUMNS
    )


def build_holiday_flags(
    holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return holiday names per date for the market's regions, and whether any is nationwide."""
    holiday_names = array_join(sort_array(collect_set("holiday_name")), ", ")
    return (
        holidays.filter(col("region").isin(*market.holiday_regions))
        .groupBy(col("holiday_date").alias("local_date"))
        .agg(
            bool_or("is_nationwide").alias("is_holiday_de_lu"),
            holiday_names.alias("holiday_name"),
        )
    )


def with_calendar_type(
    df: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Add `calendar_type` to a DataFrame with a `local_date` column."""
    calendar_type = calendar.calendar_type(col("local_date"), col("is_holiday_de_lu"))
    return df.join(build_holiday_flags(holidays, market), "local_date", "left").select(
        *df.columns, calendar_type.alias("calendar_type")
    )


def add_calendar_features(
    market_features: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Add local time, date parts and holidays to hourly rows.

    The week is the ISO week but the year is the calendar year: 2024-12-30 is week 1 of 2024.
    """
    local_date = col("local_date")
    return (
        market_features.select("*", market.date(), market.hour())
        .join(build_holiday_flags(holidays, market), "local_date", "left")
        .select(
            *market_features.columns,
            local_timestamp(TIME, market.time_zone).alias("local_timestamp"),
            local_date,
            "local_hour",
            calendar.iso_weekday(local_date).alias("day_of_week"),
            weekofyear(local_date).alias("calendar_week"),
            month(local_date).alias("month"),
            year(local_date).alias("year"),
            calendar.is_weekend(local_date).alias("is_weekend"),
            coalesce("is_holiday_de_lu", lit(False)).alias("is_holiday_de_lu"),
            "holiday_name",
            calendar.day_night(col("local_hour")).alias("day_night"),
            calendar.season(local_date).alias("season"),
        )
    )


def add_system_features(
    calendar_features: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add residual load, ratios and forecast errors, keeping calendar and passthrough columns."""
    derived_cols = {
        **_system_state_columns("actual"),
        **_system_state_columns("forecasted"),
    }
    for measure in FORECAST_MEASURES:
        error = hours.forecast_error(measure)
        derived_cols[f"forecast_error_{measure}"] = error
        derived_cols[f"abs_forecast_error_{measure}"] = F.abs(error)
    return calendar_features.withColumns(derived_cols).select(
        "region",
        "resolution",
        TIME,
        *CALENDAR_COLUMNS,
        PRICE,
        *(f"{kind}_{name}" for kind in MEASURE_KINDS for name in INPUT_MEASURES),
        *(f"{kind}_{name}" for name in DERIVED_MEASURES for kind in MEASURE_KINDS),
        *(f"{kind}_{name}" for kind in MEASURE_KINDS for name in SHARE_MEASURES),
        *ERROR_COLUMNS,
        *passthrough_cols,
    )


def build_negative_market_features(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build market features for negative-price hours.

    These hours always have a price, so unrelated series can be filtered out before the pivot.
    """
    market_measurements = measurements.filter(
        col("series_name").isin(*MARKET_COLUMNS.values())
    )
    return build_market_features(market_measurements, market).filter(
        market.is_negative()
    )


def build_negative_price_features(
    measurements: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build system features for negative-price hours."""
    negative_hours = build_negative_market_features(measurements, market)
    return add_system_features(add_calendar_features(negative_hours, holidays, market))


def _system_state_columns(kind: str) -> dict[str, Column]:
    wind, solar = hours.wind(kind), hours.solar(kind)
    renewables = wind + solar
    return {
        f"{kind}_wind_generation": wind.cast(SUM_TYPE),
        f"{kind}_wind_solar_generation": renewables.cast(SUM_TYPE),
        f"{kind}_residual_load": hours.residual_load(kind),
        f"{kind}_wind_solar_load_ratio": ratio(renewables, hours.grid_load(kind)),
        f"{kind}_solar_share_of_wind_solar": ratio(solar, renewables),
        f"{kind}_wind_share_of_wind_solar": ratio(wind, renewables),
    }
