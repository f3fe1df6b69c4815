"""Fitted models, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis import estimates
from gridtide.models import (
    classifier,
    day_shapes,
    least_squares,
    load_imputation,
    median_lines,
)
from gridtide.plans.common import read_forecast_hours, read_measurements, read_prices
from gridtide.sources.tables import read_table
from gridtide.store.folders import publish_parquet
from gridtide.store.scratch import scratch_folder


def approx_residual_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of forecast residual load per region and price group."""
    return estimates.estimate_load_quantiles(read_forecast_hours(spark, data_dir))


def approx_price_duration_curve(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Estimate each year's price duration curve from stored monthly sketches."""
    sketches = estimates.build_monthly_price_sketches(read_prices(spark, data_dir))
    stored_sketches = publish_parquet(
        sketches, keep_in or scratch_folder(spark, "price-sketches")
    )
    return estimates.estimate_price_duration_curves(stored_sketches)


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and approximate distinct keys per region, per series and overall."""
    return estimates.estimate_feed_key_counts(
        read_table(spark, data_dir, "measurement_feed")
    )


def price_group_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 500 hours per year and price group, small enough to plot."""
    return estimates.stratified_sample(read_forecast_hours(spark, data_dir))


def price_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on forecast load, wind and solar per region."""
    return least_squares.fit_price_factors(read_forecast_hours(spark, data_dir))


def median_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of price on forecast residual load per region."""
    return median_lines.fit_median_lines(read_forecast_hours(spark, data_dir))


def daily_price_shape_clusters(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Cluster all days into four groups by the shape of their price curve."""
    clusters = day_shapes.cluster_days(
        day_shapes.compute_day_shapes(read_prices(spark, data_dir))
    )
    publish_parquet(
        clusters.mean_shapes, keep_in or scratch_folder(spark, "mean-shapes")
    )
    return clusters.days


def negative_price_classifier(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Predict each hour's negative-price probability from 2025 on, training on earlier hours."""
    model_dir = keep_in or scratch_folder(spark, "model")
    return classifier.backtest(read_forecast_hours(spark, data_dir), model_dir)


def forecast_load_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing grid-load forecasts, plus a holdout set for evaluation."""
    return load_imputation.impute_load_forecasts(read_measurements(spark, data_dir))
