"""Hourly rollups of 15-minute market data and comparison with hourly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from gridtide.functions.clock import HOUR, to_micros, shift_timestamp, time_bucket
from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, QUARTER_HOURLY, Market
from gridtide.schemas import SUM_TYPE, TIME

PRICE_UNIT = "EUR/MWh"
QUARTERS_PER_HOUR = 4


def roll_up_to_hours(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Aggregate 15-minute series to UTC hours, averaging prices and summing energy.

    The result is null unless the hour has exactly four values; partial hours are not extrapolated.
    """
    hour_start = timestamp_micros(time_bucket(TIME, HOUR) * to_micros(HOUR)).alias(
        "hour_start"
    )
    total, count = F.sum("value"), F.count("*")
    hourly_value = when(
        col("unit") == PRICE_UNIT, (total / QUARTERS_PER_HOUR).cast(SUM_TYPE)
    ).otherwise(total)
    return (
        measurements.filter(market.covers(QUARTER_HOURLY) & col("value").isNotNull())
        .groupBy("source_system", "source_series_id", "region", "unit", hour_start)
        .agg(
            count.alias("quarter_count"),
            count_if(col("value") < 0).alias("negative_quarters"),
            when(count == QUARTERS_PER_HOUR, hourly_value).alias("hourly_value"),
        )
    )


def compare_with_hourly_prices(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count the negative quarter-hours that hourly prices hide or overstate, per region and month.

    Only hours with an hourly price and all four quarter-hour prices are compared.
    """
    quarter_columns = [f"quarter_{index}" for index in range(QUARTERS_PER_HOUR)]
    is_negative_hour = market.is_negative("hourly")
    negative_count = sum(
        market.is_negative(name).cast("long") for name in quarter_columns
    )
    hidden_count = when(is_negative_hour, 0).otherwise(negative_count)
    overstated_count = when(
        is_negative_hour, QUARTERS_PER_HOUR - negative_count
    ).otherwise(0)
    return (
        _pivot_prices_by_hour(measurements, market)
        .dropna(subset=["hourly", *quarter_columns])
        .groupBy("region", market.year(), market.month())
        .agg(
            F.count("*").alias("compared_hours"),
            count_if(is_negative_hour).alias("negative_hours"),
            F.sum(negative_count).alias("negative_quarters"),
            F.sum(hidden_count).alias("hidden_quarters"),
            F.sum(overstated_count).alias("overstated_quarters"),
        )
    )


def _pivot_prices_by_hour(measurements: DataFrame, market: Market) -> DataFrame:
    """Pivot prices to `hourly` and `quarter_0` to `quarter_3` per region and candidate hour start.

    An hourly price may not be aligned to the hour, so each quarter-hour is exploded to all four
    hourly windows that could contain it. This needs one scan and no join.
    """
    is_hourly = col("resolution") == HOURLY.name
    offset = col("place")
    value = col("value")
    offsets = sequence(lit(0), when(is_hourly, 0).otherwise(QUARTERS_PER_HOUR - 1))
    return (
        measurements.filter(market.covers(HOURLY) | market.covers(QUARTER_HOURLY))
        .filter((col("series_name") == PRICE) & value.isNotNull())
        .withColumn("place", explode(offsets))
        .groupBy(
            "region", shift_timestamp(TIME, QUARTER_HOURLY.step, -offset).alias(TIME)
        )
        .agg(
            F.max(when(is_hourly, value)).alias("hourly"),
            *(
                F.max(when(~is_hourly & (offset == index), value)).alias(
                    f"quarter_{index}"
                )
                for index in range(QUARTERS_PER_HOUR)
            ),
        )
    )
