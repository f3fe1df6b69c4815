"""Streaming jobs that derive residual load, forecast errors and negative-price events from the feed.

As in the store, rows are deduplicated to the first arrival per endpoint and time, even if its value
is null. That arrival also determines the series, so series filters apply after deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from gridtide.analysis import hours
from gridtide.analysis.hours import (
    ACTUAL_COLUMNS,
    FORECAST_COLUMNS,
    MEASURE_KINDS,
    MARKET_COLUMNS,
)
from gridtide.functions.clock import local_date
from gridtide.functions.numbers import stored_value
from gridtide.jobs.event_table import EventTable
from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, Market
from gridtide.operators.dedupe import first_per_key
from gridtide.schemas import (
    ENDPOINT,
    ENDPOINT_FIELDS,
    MEASUREMENT_KEY,
    SUM_TYPE,
    TIME,
    TIME_MS,
    VALUE_TYPE,
)
from gridtide.store.tables import StoredTable
from gridtide.streaming.base import DailyRecompute, StreamJob

_ARRIVAL_SCHEMA = (
    f"arrival_id bigint, {ENDPOINT_FIELDS}, series_name string, {TIME_MS} bigint, "
    f"{TIME} timestamp, value {VALUE_TYPE}"
)


class _HourlyFeedJob(DailyRecompute):
    def select(self, df: DataFrame) -> DataFrame:
        return _hourly_arrivals(df, self.market)

    def day(self) -> Column:
        return local_date(TIME, "UTC")

    def reduce(self, df: DataFrame) -> DataFrame:
        return _deduplicate_arrivals(df)


class HourlyResidualLoad(_HourlyFeedJob):
    """Price and residual load per region and hour, updated as the hour's nine series arrive."""

    result_keys = (TIME, "region")

    def derive(self, reduced_df: DataFrame) -> DataFrame:
        load_cols = (
            hours.residual_load(kind).alias(f"{kind}_residual_load")
            for kind in MEASURE_KINDS
        )
        pivoted_df = hours.pivot_series(reduced_df, MARKET_COLUMNS, self.market)
        return pivoted_df.select("region", TIME, PRICE, *load_cols)


class ForecastErrors(_HourlyFeedJob):
    """Actual minus forecast per region, hour and series, emitted once both have arrived."""

    result_keys = (TIME, "region", "series_name")

    def derive(self, reduced_df: DataFrame) -> DataFrame:
        series = col("series_name")
        value = col("value")
        is_forecast = series.startswith("forecasted_")
        actual_series = regexp_replace(series, "^forecasted_", "").alias("series_name")
        error = (col("actual_value") - col("forecast_value")).cast(SUM_TYPE)
        return (
            reduced_df.filter(
                series.isin(*ACTUAL_COLUMNS.values(), *FORECAST_COLUMNS.values())
            )
            .groupBy("region", TIME, actual_series)
            .agg(
                F.max(when(~is_forecast, value)).alias("actual_value"),
                F.max(when(is_forecast, value)).alias("forecast_value"),
            )
            .withColumn("forecast_error", error)
            .filter(col("forecast_error").isNotNull())
        )


class NegativePriceEvents(StreamJob):
    """Maintains negative-price events, extending, merging or splitting them on late data."""

    def __init__(
        self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
    ) -> None:
        super().__init__(spark, folder, market)
        self.arrivals = StoredTable(
            spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, time_ms=TIME_MS
        )
        self.events = EventTable(spark, f"{folder}/events", market)

    def select(self, df: DataFrame) -> DataFrame:
        return _hourly_arrivals(df, self.market)

    def process(self, batch_df: DataFrame) -> None:
        new_df = self.arrivals.append(_deduplicate_arrivals(batch_df))
        self.events.update(
            new_df, lambda days: _deduplicate_arrivals(self.arrivals.read(days))
        )

    def result(self) -> DataFrame:
        return self.events.read()


def _hourly_arrivals(feed: DataFrame, market: Market) -> DataFrame:
    value = stored_value(col("value")).alias("value")
    hourly_df = feed.filter(market.covers(HOURLY))
    return hourly_df.select(
        "arrival_id", *ENDPOINT, "series_name", TIME_MS, TIME, value
    )


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return first_per_key(arrivals, MEASUREMENT_KEY, ["arrival_id"])
