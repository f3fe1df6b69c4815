"""Data quality checks for missing, invalid, outlying and inconsistent measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, month, when, year

from gridtide.analysis import hours
from gridtide.functions.clock import local_date
from gridtide.functions.numbers import percentage
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.quartiles import find_iqr_outliers
from gridtide.schemas import ENDPOINT, MEASUREMENT_COLUMNS, SUM_TYPE, TIME
from gridtide.store.scratch import stage

QUALITY_ISSUES = ("missing_value", "negative_generation", "negative_load")


def drop_null_values(measurements: DataFrame) -> DataFrame:
    """Drop measurements with a null value. Zeros and flagged negative values are kept."""
    return measurements.filter(col("value").isNotNull()).select(*MEASUREMENT_COLUMNS)


def classify_quality_issue(value: Column, market: Market = DEFAULT_MARKET) -> Column:
    """Return the first matching issue in `QUALITY_ISSUES`, or null if none applies.

    Prices and residual loads can legitimately be negative, so the sign checks apply only to
    generation and grid load.
    """
    missing, negative_generation, negative_load = QUALITY_ISSUES
    series = col("series_name")
    issue = (
        when(value.isNull(), missing)
        .when((value < 0) & series.endswith("generation"), negative_generation)
        .when((value < 0) & (series == "grid_load"), negative_load)
    )
    return when(market.is_checked(), issue).alias("quality_issue")


def find_quality_issues(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the measurements that fail a check, labelled with their `quality_issue`."""
    value = col("value")
    # Logically redundant, but this filter can be pushed down so Parquet skips clean row groups.
    candidates = measurements.filter(market.covers() & (value.isNull() | (value < 0)))
    return candidates.select(
        *MEASUREMENT_COLUMNS, classify_quality_issue(value, market)
    ).filter(col("quality_issue").isNotNull())


def count_missing_forecasts(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count priced hours missing each forecast, or any forecast, per region, year and price group.

    These hours are excluded from the residual load reports, which biases the results if the
    missing rate differs between groups.
    """
    forecast_columns = {
        "without_load": "forecasted_grid_load",
        "without_onshore": "forecasted_onshore_wind_generation",
        "without_offshore": "forecasted_offshore_wind_generation",
        "without_solar": "forecasted_solar_generation",
    }
    incomplete_count = count_if(isnull(hours.FORECAST_RESIDUAL_LOAD))
    return forecast_hours.groupBy("region", market.year(), market.price_group()).agg(
        count("*").alias("priced_hours"),
        *(
            count_if(isnull(column)).alias(name)
            for name, column in forecast_columns.items()
        ),
        incomplete_count.alias("lost_hours"),
        percentage(incomplete_count, count("*")).alias("lost_share_pct"),
    )


def build_monthly_inventory(
    measurements: DataFrame, last_known_id: int | None = None
) -> DataFrame:
    """Summarize rows, nulls, sum and rows added after `last_known_id` by endpoint and UTC month."""
    utc_date = local_date(TIME, "UTC")
    is_new = lit(True) if last_known_id is None else col("id") > last_known_id
    monthly_groups = measurements.groupBy(
        *ENDPOINT, year(utc_date).alias("year"), month(utc_date).alias("month")
    )
    return monthly_groups.agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        count_if(is_new).alias("added_rows"),
        F.sum("value").cast(SUM_TYPE).alias("value_sum"),
    )


def build_series_inventory(measurements: DataFrame, catalog: DataFrame) -> DataFrame:
    """List stored series with catalog metadata, row/null counts, and series/region time ranges."""
    series_stats = stage(
        measurements.groupBy(*ENDPOINT, "series_name").agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("null_count"),
            F.min(TIME).alias("first_observation"),
            F.max(TIME).alias("last_observation"),
        )
    )
    region_ranges = series_stats.groupBy("region", "resolution").agg(
        F.min("first_observation").alias("region_first"),
        F.max("last_observation").alias("region_last"),
    )
    catalog_columns = ("display_name", "category", "is_active")
    return (
        series_stats.join(region_ranges, ["region", "resolution"], "left")
        .join(
            catalog.select("source_series_id", *catalog_columns),
            "source_series_id",
            "left",
        )
        .select(
            *ENDPOINT,
            "series_name",
            *catalog_columns,
            "row_count",
            "null_count",
            "first_observation",
            "last_observation",
            "region_first",
            "region_last",
        )
    )


def find_outliers(
    measurements: DataFrame,
    market: Market = DEFAULT_MARKET,
    iqr_factor: int = 3,
    min_group_size: int = 20,
) -> DataFrame:
    """Find IQR outliers per endpoint and local hour of day.

    This catches spikes and dropouts that the sign checks miss. A value is flagged if it is more
    than `iqr_factor` interquartile ranges below Q1 or above Q3 and its group has at least
    `min_group_size` values.
    """
    values = drop_null_values(measurements.filter(market.covers())).select(
        "id", *ENDPOINT, "series_name", TIME, "value", market.hour()
    )
    direction = when(col("value") < col("q1"), "low").otherwise("high")
    return (
        find_iqr_outliers(values, (*ENDPOINT, "local_hour"), "value", iqr_factor)
        .filter(col("group_size") >= min_group_size)
        .select(
            "id",
            "region",
            "series_name",
            TIME,
            "value",
            col("q1").cast("double"),
            col("q3").cast("double"),
            direction.alias("direction"),
        )
    )


def count_residual_load_mismatches(
    measurements: DataFrame, market: Market = DEFAULT_MARKET, tolerance_mwh: int = 1
) -> DataFrame:
    """Count mismatches between published and computed residual load per region and month."""
    series_by_column = {**hours.ACTUAL_COLUMNS, "published": "residual_load"}
    difference = col("difference")
    return (
        hours.pivot_selected_series(measurements, series_by_column, market)
        .withColumn(
            "difference", F.abs(col("published") - hours.residual_load("actual"))
        )
        .filter(difference.isNotNull())
        .groupBy("region", market.year(), market.month())
        .agg(
            count("*").alias("compared_hours"),
            count_if(difference > tolerance_mwh).alias("mismatched_hours"),
            F.max(difference).cast(SUM_TYPE).alias("max_abs_difference"),
        )
    )
