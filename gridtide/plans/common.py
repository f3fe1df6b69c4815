"""Intermediate DataFrames shared by most predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import events, gaps, hours
from gridtide.sources.tables import read_table
from gridtide.store.scratch import stage


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements table."""
    return read_table(spark, data_dir, "measurements")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly prices for all regions."""
    return hours.get_prices(read_measurements(spark, data_dir))


def read_forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly prices with each hour's forecasts."""
    return hours.get_prices_with_forecasts(read_measurements(spark, data_dir))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive negative-price events from the prices alone."""
    return events.find_price_events(read_prices(spark, data_dir))


def read_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly presence bitmaps per series, staged so the measurements are scanned once."""
    return stage(gaps.build_presence_bitmaps(read_measurements(spark, data_dir)))
