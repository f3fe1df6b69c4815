"""The eleven standard reports on when negative prices occur and how they can be used.

`prices` and `forecast_hours` come from `analysis.hours`, and `events` from
`events.find_price_events`. They are passed in so that an export computes each only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gridtide.analysis import hours
from gridtide.analysis.events import median_duration, find_numbered_price_events
from gridtide.analysis.features import with_calendar_type
from gridtide.analysis.hours import FORECAST_RESIDUAL_LOAD
from gridtide.functions.calendar import CALENDAR_TYPES
from gridtide.functions.numbers import explode_literals, percentage, ratio
from gridtide.market import DEFAULT_MARKET, MINIMUM_RUNTIMES, PRICE, Market
from gridtide.operators.quartiles import low_cardinality_quartiles
from gridtide.operators.ranks import with_tile
from gridtide.schemas import TIME
from gridtide.store.scratch import stage

MONTHS = range(1, 13)
HOURS_OF_DAY = range(24)
WHISKER_IQR_FACTOR = Decimal("1.5")


def negative_hours_per_year(
    prices: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count negative-price hours per region and local year; priced years with none report 0."""
    return _count_negative_hours(prices, market, market.year()).orderBy(
        "region", "year"
    )


def negative_hours_by_month_and_hour(
    prices: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count negative-price hours per region, month and local hour across years, omitting zeros."""
    negative_prices = prices.filter(market.is_negative())
    counts = _count_negative_hours(
        negative_prices, market, market.month(), market.hour()
    )
    return counts.orderBy("region", "month", "local_hour")


def month_hour_cells(prices: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Count negative-price hours for all 288 (month, local hour) pairs per region with prices."""
    return _build_month_hour_grid(prices, market).orderBy(
        "region", "month", "local_hour"
    )


def month_hour_matrix(prices: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Pivot negative-hour counts to a heat map: 12 rows per region, one column per local hour."""
    hour = col("local_hour")
    count = col("negative_price_hours")
    return (
        _build_month_hour_grid(prices, market)
        .groupBy("region", "month")
        .agg(
            *(
                F.sum(when(hour == h, count)).alias(f"hour_{h:02d}")
                for h in HOURS_OF_DAY
            )
        )
        .orderBy("region", "month")
    )


def share_by_calendar_type(
    prices: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each region's negative-hour share on holidays, weekends and weekdays, in order."""
    return (
        with_calendar_type(
            prices.select("region", PRICE, market.date()), holidays, market
        )
        .groupBy("region", "calendar_type")
        .agg(*_negative_share_aggs(market))
        .orderBy(
            "region", array_position(lit(list(CALENDAR_TYPES)), col("calendar_type"))
        )
    )


def load_by_price_group(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each non-null hourly forecast residual load, labelled with its `price_group`."""
    return hours.filter_complete_forecasts(forecast_hours).select(
        "region", TIME, market.price_group(), FORECAST_RESIDUAL_LOAD
    )


def load_box_stats(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute exact box plot stats of forecast residual load per price group across all regions."""
    loads = stage(load_by_price_group(forecast_hours, market).drop("region", TIME))
    quartiles_by_group = low_cardinality_quartiles(
        loads, "price_group", FORECAST_RESIDUAL_LOAD
    )

    def quartile(index: int) -> Column:
        cases = (
            when(col("price_group") == name, values[index])
            for name, values in quartiles_by_group.items()
        )
        return coalesce(*cases, lit(None)).cast("decimal(28,8)")

    load = col(FORECAST_RESIDUAL_LOAD)
    q1 = quartile(1)
    q3 = quartile(3)
    max_whisker_length = (q3 - q1) * lit(WHISKER_IQR_FACTOR)
    is_inlier = load.between(q1 - max_whisker_length, q3 + max_whisker_length)
    quartile_names = ("min_load", "q1", "median_load", "q3", "max_load")
    stats = loads.groupBy("price_group").agg(
        F.count("*").alias("total_hours"),
        *(quartile(index).alias(name) for index, name in enumerate(quartile_names)),
        F.min(when(is_inlier, load)).alias("lower_whisker"),
        F.max(when(is_inlier, load)).alias("upper_whisker"),
        count_if(~is_inlier).alias("outlier_count"),
    )
    decimal_columns = (
        name for name, dtype in stats.dtypes if dtype.startswith("decimal")
    )
    double_casts = {name: col(name).cast("double") for name in decimal_columns}
    return stats.withColumns(double_casts).orderBy("price_group")


def assign_load_deciles(forecast_hours: DataFrame, num_tiles: int = 10) -> DataFrame:
    """Assign hours across all regions to equal-frequency buckets by forecast residual load.

    Ties are broken by region and timestamp, so the assignment is deterministic.
    """
    complete_hours = hours.filter_complete_forecasts(forecast_hours).select(
        "region", TIME, PRICE, FORECAST_RESIDUAL_LOAD
    )
    return with_tile(
        complete_hours,
        [FORECAST_RESIDUAL_LOAD, "region", TIME],
        num_tiles,
        "residual_load_decile",
    )


def share_by_load_decile(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET, num_tiles: int = 10
) -> DataFrame:
    """Compute the negative-hour share for each bucket from `assign_load_deciles`."""
    return (
        assign_load_deciles(forecast_hours, num_tiles)
        .groupBy("residual_load_decile")
        .agg(*_negative_share_aggs(market))
        .orderBy("residual_load_decile")
    )


def wind_solar_shares(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Average the hourly forecast wind/solar split in negative-price hours per region and year."""
    wind = hours.wind("forecasted")
    solar = hours.solar("forecasted")
    return (
        forecast_hours.filter(market.is_negative() & (wind + solar != 0))
        .groupBy("region", market.year())
        .agg(
            avg(ratio(solar, wind + solar)).alias("Solar share"),
            avg(ratio(wind, wind + solar)).alias("Wind share"),
        )
        .unpivot(["region", "year"], None, "generation_type", "share")
        .orderBy("region", "year", "generation_type")
    )


def hours_and_events_by_year(
    prices: DataFrame, events: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count each region's negative-price hours by the year they occur and events by start year."""
    hour_rows = prices.filter(market.is_negative()).select(
        "region", market.year(), lit(False).alias("is_event")
    )
    event_rows = events.select("region", market.year("event_start_utc"), lit(True))
    return (
        hour_rows.union(event_rows)
        .groupBy("region", "year")
        .agg(
            count_if(~col("is_event")).alias("Negative price hours"),
            count_if("is_event").alias("Negative price events"),
        )
        .unpivot(["region", "year"], None, "metric", "count")
        .orderBy("region", "year", "metric")
    )


def duration_distribution(events: DataFrame) -> DataFrame:
    """Count events per region and duration."""
    return (
        events.groupBy("region", "duration_hours")
        .agg(F.count("*").alias("event_count"))
        .orderBy("region", "duration_hours")
    )


def yearly_durations(events: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compute the event count and median duration per region and start year."""
    return (
        events.groupBy("region", market.year("event_start_utc"))
        .agg(F.count("*").alias("negative_price_events"), median_duration())
        .orderBy("region", "year")
    )


def duration_vs_price_integral(
    prices: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each event's duration and absolute price integral, with start year as a category."""
    return (
        find_numbered_price_events(prices, market)
        .select(
            "region",
            "event_id",
            market.year("event_start_utc").cast("string").alias("start_year"),
            col("duration_hours").cast("long"),
            F.abs("price_integral_eur_per_mwh_hour").alias("abs_price_integral"),
        )
        .orderBy("region", "event_id")
    )


def count_usable_events(
    events: DataFrame,
    market: Market = DEFAULT_MARKET,
    runtimes: Sequence[int] = MINIMUM_RUNTIMES,
) -> DataFrame:
    """Count the events that meet each minimum runtime of a flexible load, per region and year."""
    usable_count = count_if(col("duration_hours") >= col("minimum_runtime_hours"))
    return (
        events.withColumn("minimum_runtime_hours", explode_literals(runtimes))
        .groupBy("region", market.year("event_start_utc"), "minimum_runtime_hours")
        .agg(
            usable_count.alias("usable_negative_price_events"),
            percentage(usable_count, F.count("*")).alias("usable_event_share_pct"),
        )
        .orderBy("region", "year", "minimum_runtime_hours")
    )


def share_columns(total_hours: Column, negative_hours: Column) -> list[Column]:
    """Return the columns common to all share reports: total hours, negative hours and share (%)."""
    return [
        total_hours.alias("total_hours"),
        negative_hours.alias("negative_price_hours"),
        percentage(negative_hours, total_hours).alias("negative_price_share_pct"),
    ]


def _count_negative_hours(
    prices: DataFrame, market: Market, *keys: Column
) -> DataFrame:
    negative_count = count_if(market.is_negative()).alias("negative_price_hours")
    return prices.groupBy("region", *keys).agg(negative_count)


def _build_month_hour_grid(prices: DataFrame, market: Market) -> DataFrame:
    """Build a zero-filled month/hour grid from a per-region map (288 cells max) to avoid a join."""

    def cell_key(month: Column, hour: Column) -> Column:
        return month * len(HOURS_OF_DAY) + hour

    negative_key = when(
        market.is_negative(), cell_key(market.month(), market.hour())
    ).otherwise(-1)
    count = try_element_at("counts", cell_key(col("month"), col("local_hour")))
    return (
        prices.groupBy("region", negative_key.alias("cell"))
        .count()
        .groupBy("region")
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("counts"))
        .withColumn("month", explode_literals(MONTHS))
        .withColumn("local_hour", explode_literals(HOURS_OF_DAY))
        .select(
            "region",
            "month",
            "local_hour",
            zeroifnull(count).alias("negative_price_hours"),
        )
    )


def _negative_share_aggs(market: Market) -> list[Column]:
    return share_columns(F.count("*"), count_if(market.is_negative()))
