"""Nightly refresh job: load holidays, load the active series, then publish the views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from gridtide.jobs.holiday_load import load_holiday_rules, load_holidays
from gridtide.jobs.series_load import Fetched, load_period
from gridtide.market import DEFAULT_MARKET, STANDARD_PERIOD, Market, Period
from gridtide.operators.unions import union_all
from gridtide.sources.catalog import select_series
from gridtide.sources.holiday_rules import de_lu_rules
from gridtide.store.market_store import Store


def refresh_store(
    store: Store,
    holiday_files: DataFrame | None,
    fetched: Fetched,
    period: Period = STANDARD_PERIOD,
    market: Market = DEFAULT_MARKET,
    holiday_rules: DataFrame | None = None,
) -> DataFrame:
    """Load the holiday files and every active series for a period, and publish the views.

    If `holiday_files` is None, holidays are generated from `holiday_rules`, which defaults to the
    rules for Germany and Luxembourg.

    Returns:
        A run summary with columns `stage`, `name`, `row_count` and `chunk_count`. It reports the
        accepted holiday records, the inserted rows and processed chunks per series, and the row
        count of each view after the refresh.
    """
    if holiday_files is not None:
        holiday_count = load_holidays(store, holiday_files, fetched.strict).record_count
    else:
        rules = de_lu_rules(store.spark) if holiday_rules is None else holiday_rules
        holiday_count = load_holiday_rules(store, rules)
    endpoint_stats = load_period(store, fetched, period)
    view_names = store.publish_views(market)

    holiday_counts = store.spark.range(1).select(
        lit("holidays").alias("name"),
        lit(holiday_count).cast("long").alias("row_count"),
    )
    series_counts = (
        select_series(fetched.catalog)
        .join(endpoint_stats, ["source_series_id", "series_name"], "left")
        .groupBy(col("series_name").alias("name"))
        .agg(
            zeroifnull(F.sum("measurement_row_count")).alias("row_count"),
            zeroifnull(F.sum("processed_chunk_count")).alias("chunk_count"),
        )
    )
    view_counts = count_view_rows(store.spark, view_names).withColumnRenamed(
        "view_name", "name"
    )
    stages = {"holidays": holiday_counts, "series": series_counts, "views": view_counts}
    summaries = (
        counts.select(lit(stage).alias("stage"), "*")
        for stage, counts in stages.items()
    )
    return union_all(summaries)


def count_view_rows(
    spark: SparkSession, view_names: Iterable[str], *group_cols: str
) -> DataFrame:
    """Return the `row_count` of each published view, optionally grouped by `group_cols`."""
    counts = (
        spark.table(name)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"))
        .select(lit(name).alias("view_name"), "*")
        for name in view_names
    )
    return union_all(counts)
