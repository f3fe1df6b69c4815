"""Entry points to build the ten quality and analysis views individually or publish them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import event_audit, features, gaps, quality
from gridtide.analysis.views import Views
from gridtide.jobs.refresh import count_view_rows
from gridtide.plans.common import read_measurements, read_presence
from gridtide.session import create_child_session
from gridtide.sources.tables import read_tables
from gridtide.store.market_store import Store
from gridtide.store.scratch import scratch_folder


def measurement_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored measurements with a missing or invalid value."""
    return quality.find_quality_issues(read_measurements(spark, data_dir))


def missing_hourly_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours missing from each series within its region's time range."""
    return gaps.find_missing_hours(read_presence(spark, data_dir))


def cleaned_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored measurements with a non-null value."""
    return quality.drop_null_values(read_measurements(spark, data_dir))


def hourly_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price plus actual and forecast load, wind and solar, one row per region and hour."""
    return features.build_market_features(read_measurements(spark, data_dir))


def hourly_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rows with local time, date parts and holidays."""
    return _load_views(spark, data_dir).hourly_calendar_features


def hourly_system_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rows with residual load, wind and solar ratios and forecast errors."""
    return _load_views(spark, data_dir).hourly_system_features


def hourly_negative_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all features for hours with a negative price."""
    return _load_views(spark, data_dir).hourly_negative_price_features


def negative_price_event_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative-price hours with their event number and position within the event."""
    return _load_views(spark, data_dir).negative_price_event_hours


def negative_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time range, calendar, price and system features, and forecast errors."""
    return _load_views(spark, data_dir).negative_price_events


def yearly_negative_price_event_summary(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Summarise event count, duration, severity and forecast conditions per region and year."""
    return _load_views(spark, data_dir).yearly_negative_price_event_summary


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the ten views for SQL, and count each view's rows per region."""
    view_names = Store.scratch(spark, data_dir).publish_views()
    return count_view_rows(spark, view_names, "region")


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, then use a child session to find events that missing data may distort."""
    Store.scratch(spark, data_dir).publish_views()
    output_path = f"{scratch_folder(spark, 'audit')}/events"
    event_audit.audit_events(create_child_session(spark)).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _load_views(spark: SparkSession, data_dir: str) -> Views:
    return Views(*read_tables(spark, data_dir, "measurements", "holidays"))
