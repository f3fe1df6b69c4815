"""Market analyses beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import (
    events,
    flexibility,
    hours,
    patterns,
    power_system,
    quarter_hours,
    zones,
)
from gridtide.market import QUARTER_HOURLY
from gridtide.plans.common import (
    read_events,
    read_forecast_hours,
    read_measurements,
    read_prices,
)
from gridtide.sources.tables import read_table, read_tables


def quarter_hour_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative-price events on the 15-minute market, with durations in hours."""
    prices = hours.get_prices(
        read_measurements(spark, data_dir), resolution=QUARTER_HOURLY
    )
    return events.find_numbered_price_events(prices, resolution=QUARTER_HOURLY)


def quarter_hour_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 15-minute series to hourly resolution."""
    return quarter_hours.roll_up_to_hours(read_measurements(spark, data_dir))


def hidden_negative_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative-price quarter-hours that hourly prices miss or overstate."""
    return quarter_hours.compare_with_hourly_prices(read_measurements(spark, data_dir))


def low_price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly event metrics at thresholds of -10, 0, 10 and 20 EUR/MWh."""
    return patterns.sweep_price_thresholds(read_prices(spark, data_dir))


def deepest_events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's twenty most severe events across all regions."""
    return patterns.find_deepest_events(read_events(spark, data_dir))


def event_onset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price and forecast residual load from six hours before event start to six after."""
    forecast_hours = read_forecast_hours(spark, data_dir)
    return patterns.compute_onset_profile(read_events(spark, data_dir), forecast_hours)


def rolling_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-price hours per region and day, with their trailing 30-day share."""
    return patterns.compute_trailing_negative_share(read_prices(spark, data_dir))


def negative_share_calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the negative-price share by season, calendar type and day or night."""
    holidays = read_table(spark, data_dir, "holidays")
    return patterns.build_calendar_cube(read_prices(spark, data_dir), holidays)


def cheapest_runtime_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's cheapest contiguous window for loads that run 1, 2, 4 and 6 hours."""
    return flexibility.find_cheapest_windows(read_prices(spark, data_dir))


def usable_event_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the waiting times between consecutive events that a flexible load can use."""
    return flexibility.compute_waiting_times(read_events(spark, data_dir))


def flexible_load_best_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest achievable yearly price sum for a load with a minimum runtime."""
    return flexibility.find_optimal_schedules(read_prices(spark, data_dir))


def forecast_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load, wind, solar and residual-load forecast errors per region and month."""
    return power_system.compute_forecast_accuracy(read_measurements(spark, data_dir))


def generation_mix_by_price_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the generation mix between negative-price hours and other hours."""
    measurements, catalog = read_tables(
        spark, data_dir, "measurements", "series_catalog"
    )
    return power_system.compute_generation_mix(measurements, catalog)


def wind_solar_capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind and solar capture prices, and how much output falls in negative-price hours."""
    return power_system.compute_capture_prices(read_measurements(spark, data_dir))


def price_residual_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and forecast residual load per region and year."""
    return power_system.compute_price_load_correlation(
        read_forecast_hours(spark, data_dir)
    )


def zone_calendar_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute negative-price shares by calendar type, using each zone's time zone and holidays."""
    holidays, market_zones = read_tables(spark, data_dir, "holidays", "market_zones")
    return zones.share_by_zone_calendar(
        read_prices(spark, data_dir), holidays, market_zones
    )


def neighbour_price_coincidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often adjacent zones have negative prices at the same time."""
    market_zones = read_table(spark, data_dir, "market_zones")
    return zones.compute_price_coincidence(read_prices(spark, data_dir), market_zones)


def cross_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping events in adjacent zones into market-wide episodes."""
    return zones.assign_episodes(
        read_events(spark, data_dir), read_table(spark, data_dir, "market_zones")
    )
