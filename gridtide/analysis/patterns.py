"""Negative price patterns: trends, calendar breakdowns, top events and event onset profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    row_number,
    timestamp_micros,
    unix_date,
)

from gridtide.analysis.events import find_price_runs
from gridtide.analysis.features import with_calendar_type
from gridtide.analysis.hours import FORECAST_RESIDUAL_LOAD
from gridtide.analysis.reports import share_columns
from gridtide.functions import calendar
from gridtide.functions.clock import DAY, HOUR, to_micros, shift_timestamp
from gridtide.functions.numbers import explode_literals, exact_mean, percentage
from gridtide.market import DEFAULT_MARKET, PRICE, Market
from gridtide.operators.joins import shuffled
from gridtide.operators.runs import with_overlapping_buckets
from gridtide.schemas import SUM_TYPE, TIME

LOW_PRICE_THRESHOLDS = (-10, 0, 10, 20)
TRAILING_DAYS = 30


def summarize_daily_prices(
    prices: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return calendar type, hour counts, and min and mean price per region and local date."""
    aggs = {
        "priced_hours": count("*"),
        "negative_price_hours": count_if(market.is_negative()),
        "min_price": F.min(PRICE),
        "avg_price": exact_mean(PRICE),
    }
    daily_stats = prices.groupBy("region", market.date()).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return with_calendar_type(daily_stats, holidays, market).select(
        "region", "local_date", "calendar_type", *aggs
    )


def compute_trailing_negative_share(
    prices: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute each region's negative-hour share for the 30 calendar days ending each priced day."""
    daily_counts = prices.groupBy("region", market.date()).agg(
        count("*").alias("priced_hours"),
        count_if(market.is_negative()).alias("negative_hours"),
    )
    epoch_day = unix_date("local_date").cast("long")
    lookback = TRAILING_DAYS - 1
    window = (
        Window.partitionBy("slab", "region")
        .orderBy(epoch_day)
        .rangeBetween(-lookback, 0)
    )
    day_start = timestamp_micros(epoch_day * to_micros(DAY))
    share = percentage(col("negative_hours_30d"), col("priced_hours_30d"))
    return (
        with_overlapping_buckets(
            daily_counts, day_start, reach=-lookback * DAY, width=365 * DAY
        )
        .withColumns(
            {
                "priced_hours_30d": F.sum("priced_hours").over(window),
                "negative_hours_30d": F.sum("negative_hours").over(window),
            }
        )
        .filter("is_own")
        .drop("slab", "is_own")
        .withColumn("negative_share_30d_pct", share)
    )


def build_calendar_cube(
    prices: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build a cube of each region's negative-hour share by season, calendar type and day/night."""
    dimensions = ("season", "calendar_type", "day_night")
    dated_prices = prices.select("region", PRICE, market.date(), market.hour())
    # Pre-aggregate to the finest grain, because a cube replicates its input per grouping set.
    base_counts = (
        with_calendar_type(dated_prices, holidays, market)
        .withColumns(
            {
                "season": calendar.season(col("local_date")),
                "day_night": calendar.day_night(col("local_hour")),
            }
        )
        .groupBy("region", *dimensions)
        .agg(
            count("*").alias("hours"), count_if(market.is_negative()).alias("negative")
        )
    )
    return (
        base_counts.cube("region", *dimensions)
        .agg(*share_columns(F.sum("hours"), F.sum("negative")))
        .filter(col("region").isNotNull())
        .fillna("all", dimensions)
    )


def sweep_price_thresholds(
    prices: DataFrame,
    market: Market = DEFAULT_MARKET,
    thresholds: Sequence[int] = LOW_PRICE_THRESHOLDS,
) -> DataFrame:
    """Compute yearly event statistics per price threshold, as low positive prices also matter."""
    low_price_hours = (
        prices.filter(col(PRICE) < max(thresholds))
        .withColumn("threshold", explode_literals(thresholds))
        .filter(col(PRICE) < col("threshold"))
    )
    return (
        find_price_runs(low_price_hours, ["region", "threshold"])
        .groupBy("region", "threshold", market.year("event_start_utc"))
        .agg(
            count("*").alias("event_count"),
            F.sum("duration_hours").alias("event_hours"),
            F.max("duration_hours").alias("longest_event_hours"),
            count_if(col("duration_hours") >= 4).alias("events_of_4_hours"),
            F.sum("price_integral").cast(SUM_TYPE).alias("price_sum"),
        )
    )


def find_deepest_events(
    events: DataFrame, market: Market = DEFAULT_MARKET, top_n: int = 20
) -> DataFrame:
    """Return each year's `top_n` events with the lowest price integral across all regions.

    Spark applies the rank limit in each task before the shuffle, which avoids moving all of a
    year's events to a single partition.
    """
    rank_window = Window.partitionBy("year").orderBy(
        "price_integral", "event_start_utc", "region"
    )
    return (
        events.select("*", market.year("event_start_utc"))
        .select(
            "year",
            row_number().over(rank_window).alias("depth_rank"),
            "region",
            "event_start_utc",
            "duration_hours",
            "price_integral",
            col("min_day_ahead_price").alias("min_price"),
        )
        .filter(col("depth_rank") <= top_n)
    )


def compute_onset_profile(
    events: DataFrame, forecast_hours: DataFrame, max_offset_hours: int = 6
) -> DataFrame:
    """Average price and forecast residual load by region and hour offset from the event start."""
    offsets = explode_literals(range(-max_offset_hours, max_offset_hours + 1))
    onset_hours = events.withColumn("offset_hours", offsets).select(
        "region",
        "offset_hours",
        shift_timestamp("event_start_utc", HOUR, col("offset_hours")).alias(TIME),
    )
    return (
        forecast_hours.join(shuffled(onset_hours), ["region", TIME])
        .groupBy("region", "offset_hours")
        .agg(
            count("*").alias("event_count"),
            exact_mean(PRICE).alias("avg_price"),
            exact_mean(FORECAST_RESIDUAL_LOAD).alias("avg_forecasted_residual_load"),
        )
    )
