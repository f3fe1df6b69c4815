"""Data quality checks on the store beyond the two quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import audits, gaps, history, periods, quality
from gridtide.plans.common import read_forecast_hours, read_measurements, read_presence
from gridtide.sources.requests import normalize_requests
from gridtide.sources.tables import read_table, read_tables
from gridtide.store.folders import publish_parquet
from gridtide.store.scratch import scratch_folder


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, unique-key and foreign-key violations in the store and the feed."""
    table_names = ("raw_imports", "measurements", "holidays", "measurement_feed")
    return audits.count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored series with its catalog labels, time range and number of missing values."""
    return quality.build_series_inventory(
        *read_tables(spark, data_dir, "measurements", "series_catalog")
    )


def expected_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the expected hours for each series over its region's time range."""
    return gaps.generate_expected_hours(read_presence(spark, data_dir))


def measurement_gap_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each endpoint's null and missing hours into contiguous intervals."""
    return gaps.find_gap_intervals(read_measurements(spark, data_dir))


def backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks to refetch in order to backfill the missing hours."""
    indexes, raw_imports = read_tables(spark, data_dir, "chunk_indexes", "raw_imports")
    return gaps.find_chunks_to_refetch(
        read_presence(spark, data_dir), indexes, raw_imports
    )


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to three hours."""
    return gaps.interpolate_gaps(read_measurements(spark, data_dir))


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that the source has since filled in or revised."""
    documents, measurements = read_tables(
        spark, data_dir, "chunk_documents", "measurements"
    )
    return audits.find_unapplied_revisions(documents, measurements)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all differences between the archived payloads and the stored measurements."""
    return audits.reconcile_archive(
        *read_tables(spark, data_dir, "raw_imports", "measurements")
    )


def residual_load_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and computed residual load per region and month."""
    return quality.count_residual_load_mismatches(read_measurements(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and dropouts relative to the same series at the same time of day."""
    return quality.find_outliers(read_measurements(spark, data_dir))


def requested_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measurements already stored for each requested period."""
    normalized = normalize_requests(read_table(spark, data_dir, "load_requests"))
    return periods.compute_request_totals(
        normalized, read_measurements(spark, data_dir)
    )


def analysis_sample_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the priced hours excluded from the residual-load reports by each missing forecast."""
    return quality.count_missing_forecasts(read_forecast_hours(spark, data_dir))


def measurement_version_history(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Build the version history of the feed's measurements, with validity intervals."""
    feed, measurements = read_tables(
        spark, data_dir, "measurement_feed", "measurements"
    )
    output_dir = keep_in or scratch_folder(spark, "history")
    return publish_parquet(
        history.build_version_history(feed, measurements), output_dir
    )
