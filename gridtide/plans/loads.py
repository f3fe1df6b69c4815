"""Dry runs of the write jobs, each on its own scratch copy of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, year

from gridtide.analysis.views import Views
from gridtide.jobs import (
    backfill,
    event_table,
    holiday_load,
    rebuild,
    refresh,
    retraction,
    series_load,
)
from gridtide.jobs.series_load import Fetched
from gridtide.market import DEFAULT_MARKET, PRICE, STANDARD_PERIOD, Period
from gridtide.operators.joins import shuffled
from gridtide.plans import reports, streams
from gridtide.schemas import CHUNK_KEY
from gridtide.session import create_child_session
from gridtide.sources.holiday_files import export_holidays
from gridtide.sources.holiday_rules import expand_rules
from gridtide.sources.tables import read_table, read_tables
from gridtide.store.market_store import Store
from gridtide.store.scratch import scratch_folder, stage
from gridtide.streaming.daily_prices import DailyPriceSummary


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holiday files and all active series, publish the views, and report the counts."""
    store = Store.scratch(spark, data_dir)
    fetched = Fetched.from_tables(spark, data_dir)
    return refresh.refresh_store(
        store, read_table(spark, data_dir, "holiday_files"), fetched
    )


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store without holiday files, and summarise it per region and day."""
    store = Store.scratch(spark)
    fetched = Fetched.from_tables(spark, data_dir)
    rules = read_table(spark, data_dir, "holiday_rules")
    refresh.refresh_store(store, None, fetched, holiday_rules=rules)
    grouped_by_day = spark.table("hourly_calendar_features").groupBy(
        "region", "local_date", "is_holiday_de_lu", "holiday_name"
    )
    return grouped_by_day.agg(
        count("*").alias("feature_hours"),
        count(PRICE).alias("priced_hours"),
        count_if(DEFAULT_MARKET.is_negative()).alias("negative_price_hours"),
    )


def ingest_series_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all active series for the standard period, and return counts per endpoint."""
    store = Store.scratch(spark, data_dir)
    fetched = Fetched.from_tables(spark, data_dir)
    return series_load.load_period(store, fetched)


def ingest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the day-ahead price series from the start of the standard period onwards."""
    store = Store.scratch(spark, data_dir)
    fetched = Fetched.from_tables(spark, data_dir)
    return series_load.load_period(
        store, fetched, Period(STANDARD_PERIOD.start), [PRICE]
    )


def ingest_requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued load requests, and return counts per request."""
    store = Store.scratch(spark, data_dir)
    fetched = Fetched.from_tables(spark, data_dir)
    return series_load.load_requests(
        store, fetched, read_table(spark, data_dir, "load_requests")
    )


def ingest_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid holiday files, and return the outcome for each key."""
    files = read_table(spark, data_dir, "holiday_files")
    return holiday_load.load_holidays(Store.scratch(spark, data_dir), files).outcomes


def refresh_after_holiday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load holidays into an existing store, and return the daily summary and view values."""
    store = Store.scratch(spark, data_dir)
    day_key = ["region", "local_date"]
    store.publish_views()
    summary = DailyPriceSummary(spark, f"{store.root}/daily_prices", store.holidays)
    summary.sync(store.measurements)
    before_df = summary.result().select(
        *day_key, col("calendar_type").alias("old_calendar_type")
    )

    holiday_load.load_holidays(store, read_table(spark, data_dir, "holiday_files"))
    summary.sync(store.measurements)
    holiday_columns = ("is_holiday_de_lu", "holiday_name")
    count_columns = ("priced_hours", "negative_price_hours")
    calendar_df = (
        spark.table("hourly_calendar_features")
        .select(*day_key, *holiday_columns)
        .distinct()
    )
    return (
        summary.result()
        .join(shuffled(before_df), day_key, "left")
        .join(shuffled(calendar_df), day_key, "left")
        .select(
            *day_key,
            "old_calendar_type",
            "calendar_type",
            *holiday_columns,
            *count_columns,
        )
    )


def holiday_calendar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the holiday rules into a calendar, write it as CSV and read it back."""
    calendar = expand_rules(read_table(spark, data_dir, "holiday_rules"))
    return export_holidays(calendar, scratch_folder(spark, "calendar"))


def raw_import_get_or_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each fetched chunk if not already archived, and return its id and provenance."""
    documents, catalog = read_tables(
        spark, data_dir, "chunk_documents", "series_catalog"
    )
    return series_load.archive_documents(
        Store.scratch(spark, data_dir), documents, catalog
    ).select(
        *CHUNK_KEY,
        col("id").alias("raw_import_id"),
        "was_inserted",
        "series_name",
        "unit",
        "chunk_timestamp",
        "fetched_at",
        "source_url",
        length("raw_payload").cast("long").alias("payload_length"),
    )


def measurements_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new measurements from the feed, and read them back from the store."""
    feed = read_table(spark, data_dir, "measurement_feed")
    return series_load.load_feed(Store.scratch(spark, data_dir), feed)


def retract_raw_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retracted raw imports and their measurements, and return counts per endpoint."""
    retractions = read_table(spark, data_dir, "import_retractions")
    return retraction.retract(Store.scratch(spark, data_dir), retractions)


def reload_retracted_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retracted raw imports, and reload their chunks from the latest valid fetch."""
    tables = read_tables(
        spark, data_dir, "import_retractions", "chunk_documents", "series_catalog"
    )
    return retraction.reload_retracted(Store.scratch(spark, data_dir), *tables)


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the measurements from archived payloads alone, and return counts per raw import."""
    return rebuild.rebuild_measurements(
        Store.scratch(spark, data_dir, seeded=["raw_imports"])
    )


def documents_to_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the fetched documents alone, and summarise its events per year."""
    store = Store.scratch(spark)
    documents, catalog = read_tables(
        spark, data_dir, "chunk_documents", "series_catalog"
    )
    series_load.load_documents(store, documents, catalog)
    views = Views(store.measurements.read(), store.holidays.read())
    return views.yearly_negative_price_event_summary.select(
        "region",
        "year",
        "number_of_negative_price_events",
        "negative_price_hours",
        "median_event_duration_hours",
        "yearly_min_day_ahead_price",
        "avg_event_forecasted_residual_load",
    )


def incremental_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events, load the feed, and report the inserted, updated and deleted events."""
    store = Store.scratch(spark, data_dir)
    event_table.refresh_events(store)
    series_load.load_feed(store, read_table(spark, data_dir, "measurement_feed"))
    return event_table.refresh_events(store)


def backfill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hours from the fetched chunks, and return counts per endpoint."""
    return backfill.backfill(
        Store.scratch(spark, data_dir), Fetched.from_tables(spark, data_dir)
    )


def report_on_loaded_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly metrics read from a separate session before and after a batch load."""
    store = Store.scratch(spark, data_dir)
    output_dir = scratch_folder(spark, "reader")
    reader_session = create_child_session(spark)

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics = _yearly_figures(reader_session, store.root, f"{output_dir}/daily")
        metrics.write.parquet(f"{output_dir}/{phase}")
        return spark.read.parquet(f"{output_dir}/{phase}").select(
            lit(phase).alias("phase"), "*"
        )

    before_df = snapshot_metrics("before")
    series_load.load_period(store, Fetched.from_tables(spark, data_dir))
    return before_df.unionByName(snapshot_metrics("after"))


def _yearly_figures(spark: SparkSession, store_dir: str, summary_dir: str) -> DataFrame:
    price_coverage = (
        streams.stream_daily_price_summary(spark, store_dir, summary_dir)
        .groupBy("region", year("local_date").alias("year"))
        .agg(
            count("*").alias("priced_days"), F.sum("priced_hours").alias("priced_hours")
        )
    )
    negative_hours = reports.negative_hours_per_year(spark, store_dir)
    event_summary = reports.yearly_event_duration_summary(spark, store_dir)
    # Every year with events is also in the hours report. Only a full join avoids filter pushdown
    # into either report, which lets them share one scan and shuffle of the prices.
    yearly_metrics = stage(
        negative_hours.join(event_summary, ["region", "year"], "full")
    )
    return price_coverage.join(yearly_metrics, ["region", "year"]).fillna(
        {"negative_price_events": 0}
    )
