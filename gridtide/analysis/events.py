"""Detect and summarize negative-price events.

An event is a maximal run of negative prices spaced exactly one hour apart. A zero, null or missing
price ends an event; day boundaries, year boundaries and DST transitions do not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, median, min_by

from gridtide.analysis import features
from gridtide.analysis.features import CALENDAR_COLUMNS, ERROR_COLUMNS, SHARE_MEASURES
from gridtide.analysis.hours import FORECAST_MEASURES, MEASURE_KINDS
from gridtide.functions.clock import HOUR, shift_timestamp
from gridtide.functions.numbers import exact_mean
from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, Market, Resolution
from gridtide.operators.runs import collapse_runs, label_runs
from gridtide.schemas import SUM_TYPE, TIME

_ENERGY_MEASURES = (
    "wind_generation",
    "solar_generation",
    "wind_solar_generation",
    "residual_load",
)
_RATIO_MEASURES = ("wind_solar_load_ratio", *SHARE_MEASURES)
_HOURLY_MEASURES = (
    "grid_load",
    "onshore_wind_generation",
    "offshore_wind_generation",
    *_ENERGY_MEASURES,
    *_RATIO_MEASURES,
)
_START_COLUMNS = (
    "year",
    "month",
    "calendar_week",
    "season",
    "day_of_week",
    "local_hour",
)


def find_price_runs(
    filtered_prices: DataFrame, keys: Sequence[str] = ("region",)
) -> DataFrame:
    """Aggregate consecutive pre-filtered hours into runs with bounds, duration and price stats."""
    aggregations = {
        "min_day_ahead_price": (F.min, PRICE),
        "price_integral": (F.sum, PRICE),
    }
    return collapse_runs(filtered_prices, keys, HOUR, aggregations).select(
        *keys,
        col("run_start").alias("event_start_utc"),
        shift_timestamp("run_last", HOUR).alias("event_end_utc_exclusive"),
        col("run_length").alias("duration_hours"),
        "min_day_ahead_price",
        col("price_integral").cast(SUM_TYPE),
    )


def find_price_events(prices: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Find negative-price events in hourly prices, keyed by region and start time."""
    return find_price_runs(prices.filter(market.is_negative()))


def find_numbered_price_events(
    prices: DataFrame, market: Market = DEFAULT_MARKET, resolution: Resolution = HOURLY
) -> DataFrame:
    """Find negative-price events at any resolution, with a sequential `event_id` per region.

    Duration and price integral are expressed in hours, so they are comparable across resolutions.
    """
    step_hours = resolution.step / HOUR
    return (
        label_runs(prices.filter(market.is_negative()), ["region"], resolution.step)
        .groupBy("region", col("run_id").alias("event_id"))
        .agg(
            F.min(TIME).alias("event_start_utc"),
            shift_timestamp(F.max(TIME), resolution.step).alias(
                "event_end_utc_exclusive"
            ),
            (count("*") * step_hours).alias("duration_hours"),
            F.min(PRICE).alias("min_day_ahead_price"),
            (F.sum(PRICE).cast("double") * step_hours).alias(
                "price_integral_eur_per_mwh_hour"
            ),
        )
    )


def build_event_hours(
    measurements: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build features for negative-price hours, with 1-based `event_id` and `event_hour_index`.

    Runs are labeled first to keep the derived columns out of the shuffles.
    """
    labeled_hours = label_runs(
        features.build_negative_market_features(measurements, market), ["region"], HOUR
    )
    calendar_features = features.add_calendar_features(labeled_hours, holidays, market)
    return features.add_system_features(
        calendar_features, "run_id", "run_position"
    ).select(
        "region",
        "resolution",
        col("run_id").alias("event_id"),
        col("run_position").alias("event_hour_index"),
        TIME,
        *CALENDAR_COLUMNS,
        PRICE,
        *(f"{kind}_{name}" for kind in MEASURE_KINDS for name in _HOURLY_MEASURES),
        *ERROR_COLUMNS,
    )


def summarize_events(event_hours: DataFrame) -> DataFrame:
    """Summarize each event's bounds, calendar, prices, system state and forecast errors."""
    return event_hours.groupBy("region", "resolution", "event_id").agg(
        *_event_bounds_aggs(),
        *(min_by(name, TIME).alias(f"start_{name}") for name in _START_COLUMNS),
        bool_or("is_weekend").alias("contains_weekend"),
        bool_or("is_holiday_de_lu").alias("contains_holiday"),
        exact_mean(PRICE).alias(f"avg_{PRICE}"),
        F.min(PRICE).alias(f"min_{PRICE}"),
        F.max(PRICE).alias(f"max_{PRICE}"),
        F.sum(PRICE).alias("price_integral_eur_per_mwh_hour"),
        *_system_state_aggs(),
        *_forecast_error_aggs(),
    )


def summarize_events_by_year(events: DataFrame) -> DataFrame:
    """Aggregate event counts, durations, prices and forecast metrics per region and year.

    Each event is attributed entirely to its start year, and averages weight all events equally.
    """
    error_col = "forecast_error_residual_load"
    forecast_cols = (
        "forecasted_residual_load",
        *(f"forecasted_{name}" for name in _RATIO_MEASURES),
        error_col,
    )
    return events.groupBy("region", "resolution", col("start_year").alias("year")).agg(
        count("*").alias("number_of_negative_price_events"),
        F.sum("duration_hours").alias("negative_price_hours"),
        avg("duration_hours").alias("avg_event_duration_hours"),
        median_duration(),
        F.min("duration_hours").alias("min_event_duration_hours"),
        F.max("duration_hours").alias("max_event_duration_hours"),
        avg(f"avg_{PRICE}").alias(f"avg_event_avg_{PRICE}"),
        F.min(f"min_{PRICE}").alias(f"yearly_min_{PRICE}"),
        exact_mean(f"min_{PRICE}").alias(f"avg_event_min_{PRICE}"),
        *(avg(f"avg_{name}").alias(f"avg_event_{name}") for name in forecast_cols),
        avg(f"mae_{error_col}").alias(f"avg_event_mae_{error_col}"),
        F.max(f"max_abs_{error_col}").alias(f"max_event_abs_{error_col}"),
    )


def median_duration() -> Column:
    """Return an aggregate expression for the exact median event duration.

    Spark keeps one counter per distinct duration, and only about 130 distinct durations fit in a
    year, so the aggregation state stays small.
    """
    return median("duration_hours").alias("median_event_duration_hours")


def _event_bounds_aggs() -> Iterator[Column]:
    yield F.min(TIME).alias("event_start_utc")
    yield F.max(TIME).alias("event_last_hour_utc")
    yield shift_timestamp(F.max(TIME), HOUR).alias("event_end_utc_exclusive")
    yield F.min("local_timestamp").alias("event_start_local")
    yield F.max("local_timestamp").alias("event_last_hour_local")
    # Add one wall-clock hour, even if the result falls in a DST gap.
    yield (F.max("local_timestamp") + expr("INTERVAL 1 HOUR")).alias(
        "event_end_local_exclusive"
    )
    yield count("*").alias("duration_hours")


def _system_state_aggs() -> Iterator[Column]:
    for kind in MEASURE_KINDS:
        for name in ("grid_load", *_ENERGY_MEASURES):
            yield exact_mean(f"{kind}_{name}").alias(f"avg_{kind}_{name}")
        yield F.min(f"{kind}_residual_load").alias(f"min_{kind}_residual_load")
        for name in _RATIO_MEASURES:
            yield avg(f"{kind}_{name}").alias(f"avg_{kind}_{name}")


def _forecast_error_aggs() -> Iterator[Column]:
    for measure in FORECAST_MEASURES:
        error_col = f"forecast_error_{measure}"
        yield exact_mean(error_col).alias(f"avg_{error_col}")
        yield exact_mean(f"abs_{error_col}").alias(f"mae_{error_col}")
        yield F.max(f"abs_{error_col}").alias(f"max_abs_{error_col}")
