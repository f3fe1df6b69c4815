"""Streaming job entry points. Each processes all available data in its source table, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.sources.tables import (
    current_table,
    read_table,
    stored_table,
    stream_table,
)
from gridtide.store.market_store import Store
from gridtide.store.scratch import scratch_folder
from gridtide.streaming.base import StreamJob
from gridtide.streaming.chunk_ingest import ChunkIngest
from gridtide.streaming.daily_prices import DailyPriceSummary
from gridtide.streaming.feed_analysis import (
    ForecastErrors,
    HourlyResidualLoad,
    NegativePriceEvents,
)
from gridtide.streaming.feed_health import FeedGaps, FeedMonitor


def stream_chunk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest documents into an empty store and return its measurements."""
    job = ChunkIngest(
        Store.scratch(spark), read_table(spark, data_dir, "series_catalog")
    )
    return _run_available_now(job, data_dir)


def stream_daily_price_summary(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Incrementally update the daily price summary from the measurements table."""
    holidays = current_table(spark, data_dir, "holidays")
    job = DailyPriceSummary(spark, keep_in or scratch_folder(spark, "stream"), holidays)
    if (stored_source := stored_table(spark, data_dir, job.source_table)) is None:
        return _run_available_now(job, data_dir)
    job.sync(stored_source)
    return job.result()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's arrivals, late rows and quality issues per region and day."""
    return _run_available_now(
        FeedMonitor(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfilled gaps in each hourly series of the feed."""
    return _run_available_now(
        FeedGaps(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_hourly_residual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and residual load per region and hour, updated as each series arrives."""
    return _run_available_now(
        HourlyResidualLoad(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each actual value in the feed with its matching forecast."""
    return _run_available_now(
        ForecastErrors(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_negative_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's negative-price events, updated for late-arriving prices."""
    return _run_available_now(
        NegativePriceEvents(spark, scratch_folder(spark, "stream")), data_dir
    )


def _run_available_now(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.spark, data_dir, job.source_table))
