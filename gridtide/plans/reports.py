"""The standard reports, their underlying row-level data, and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import reports
from gridtide.jobs.report_export import export_all
from gridtide.plans.common import read_events, read_forecast_hours, read_prices
from gridtide.sources.tables import read_table, read_tables
from gridtide.store.scratch import scratch_folder


def negative_hours_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a negative price per region and year."""
    return reports.negative_hours_per_year(read_prices(spark, data_dir))


def negative_hours_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-price hours per region, month and local hour, omitting zero counts."""
    return reports.negative_hours_by_month_and_hour(read_prices(spark, data_dir))


def month_hour_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-price hours per region for all 288 combinations of month and local hour."""
    return reports.month_hour_cells(read_prices(spark, data_dir))


def month_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's heat map of negative-price hours by month and local hour."""
    return reports.month_hour_matrix(read_prices(spark, data_dir))


def negative_share_by_calendar_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative-price hours on holidays, weekends and weekdays."""
    holidays = read_table(spark, data_dir, "holidays")
    return reports.share_by_calendar_type(read_prices(spark, data_dir), holidays)


def residual_load_by_price_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's forecast residual load, labelled as negative-price or not."""
    return reports.load_by_price_group(read_forecast_hours(spark, data_dir))


def residual_load_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of forecast residual load for negative and other prices."""
    return reports.load_box_stats(read_forecast_hours(spark, data_dir))


def residual_load_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hour a decile of forecast residual load, computed across all regions."""
    return reports.assign_load_deciles(read_forecast_hours(spark, data_dir))


def negative_share_by_residual_load_decile(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the share of negative-price hours in each decile of forecast residual load."""
    return reports.share_by_load_decile(read_forecast_hours(spark, data_dir))


def wind_solar_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the forecast solar and wind shares in negative-price hours per region and year."""
    return reports.wind_solar_shares(read_forecast_hours(spark, data_dir))


def negative_hours_and_events_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-price hours and events per region and year."""
    prices = read_prices(spark, data_dir)
    return reports.hours_and_events_by_year(prices, read_events(spark, data_dir))


def event_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per region and duration."""
    return reports.duration_distribution(read_events(spark, data_dir))


def yearly_event_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and median duration per region and year."""
    return reports.yearly_durations(read_events(spark, data_dir))


def event_duration_vs_price_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's duration and the magnitude of its price sum."""
    return reports.duration_vs_price_integral(read_prices(spark, data_dir))


def usable_events_by_runtime_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that last long enough for flexible loads of 1, 2, 4 and 6 hours."""
    return reports.count_usable_events(read_events(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven standard reports as CSV, and count the rows read back from each."""
    measurements, holidays = read_tables(spark, data_dir, "measurements", "holidays")
    return export_all(measurements, holidays, scratch_folder(spark, "reports"))
