"""Price analysis and scheduling for flexible loads with a minimum runtime."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    median,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from gridtide.functions import clock
from gridtide.functions.clock import HOUR
from gridtide.functions.numbers import explode_literals
from gridtide.market import DEFAULT_MARKET, MINIMUM_RUNTIMES, PRICE, Market
from gridtide.operators.joins import spread
from gridtide.operators.runs import consecutive_pairs, with_overlapping_buckets
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.schemas import SUM_TYPE, TIME

register_pickle_by_value(__name__)

# Exceeds the number of hours in a year, so `price * scale + hours` sorts by price, then by hours.
_COST_SCALE = 10_000


def find_cheapest_windows(
    prices: DataFrame,
    market: Market = DEFAULT_MARKET,
    runtimes: Sequence[int] = MINIMUM_RUNTIMES,
) -> DataFrame:
    """Find the cheapest contiguous window per region, local start date and runtime."""
    # Timestamps off the hourly grid only form windows with timestamps at the same offset.
    phase = pmod(unix_micros(TIME), lit(clock.to_micros(HOUR)))
    window_spec = Window.partitionBy("slab", "region", "phase").orderBy(TIME)
    bucketed_prices = with_overlapping_buckets(
        prices.withColumn("phase", phase), col(TIME), max(runtimes) * HOUR
    )
    runtimes = sorted(set(runtimes))
    totals = (
        column
        for hours in runtimes
        for column in _window_totals(window_spec, hours, market)
    )
    # Keep one row per hour across all runtimes, and explode only each day's cheapest windows.
    return (
        spread(bucketed_prices, "slab", "region", "phase")
        .select("region", market.date(), TIME, "is_own", *totals)
        .where("is_own")
        .groupBy("local_date", "region")
        .agg(array(*map(_cheapest_window, runtimes)).alias("windows"))
        .select("region", "local_date", inline("windows"))
        .where(col("runtime_hours").isNotNull())
    )


def compute_waiting_times(
    events: DataFrame,
    market: Market = DEFAULT_MARKET,
    runtimes: Sequence[int] = MINIMUM_RUNTIMES,
) -> DataFrame:
    """Summarize waiting times between eligible events per region, minimum runtime and year.

    An event is eligible if it lasts at least the minimum runtime. Waits are measured in hours from
    the end of one eligible event to the start of the next.
    """
    keys = ["region", "minimum_runtime_hours"]
    eligible_events = events.withColumn(
        "minimum_runtime_hours", explode_literals(runtimes)
    ).where(col("duration_hours") >= col("minimum_runtime_hours"))
    wait_hours = clock.elapsed_hours(
        "earlier.event_end_utc_exclusive", "later.event_start_utc"
    )
    return (
        consecutive_pairs(
            eligible_events, keys, ["event_start_utc", "event_end_utc_exclusive"]
        )
        .groupBy(*keys, market.year("later.event_start_utc"))
        .agg(
            count("*").alias("wait_count"),
            median(wait_hours).alias("median_wait_hours"),
            F.max(wait_hours).alias("max_wait_hours"),
        )
    )


def find_optimal_schedules(
    prices: DataFrame,
    market: Market = DEFAULT_MARKET,
    runtimes: Sequence[int] = MINIMUM_RUNTIMES,
) -> DataFrame:
    """Find the minimum schedule cost per region, year and runtime, breaking ties by fewest hours.

    A schedule may bridge or extend short events with positive-price hours. Only timestamps aligned
    to UTC hours are used, so each pandas group has at most 8,784 rows regardless of table size.
    """

    def schedule_year(key: tuple, year_pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(year_pdf["hour"].to_numpy())
        epoch_hours = year_pdf["hour"].to_numpy()[order]
        micro_prices = year_pdf["micro_price"].to_numpy()[order]
        rows = [
            (
                *key,
                runtime,
                *_solve_optimal_schedule(epoch_hours, micro_prices, runtime),
            )
            for runtime in runtimes
        ]
        return pd.DataFrame(rows)

    return (
        prices.where(unix_micros(TIME) % clock.to_micros(HOUR) == 0)
        .select(
            "region",
            market.year(),
            clock.time_bucket(TIME, HOUR).alias("hour"),
            (col(PRICE) * 10**6).cast("long").alias("micro_price"),
        )
        .groupBy("region", "year")
        .applyInPandas(
            schedule_year,
            "region string, year int, minimum_runtime_hours int, "
            f"best_price_sum {SUM_TYPE}, scheduled_hours long",
        )
    )


def _window_totals(
    window_spec: WindowSpec, hours: int, market: Market
) -> tuple[Column, Column]:
    """Return the price sum and negative-hour count over `hours` rows starting at the current row.

    The sum is null if any hour in the window is missing.
    """
    frame = window_spec.rowsBetween(Window.currentRow, hours - 1)
    is_contiguous = lead(TIME, hours - 1).over(window_spec) == clock.shift_timestamp(
        TIME, HOUR, hours - 1
    )
    return (
        when(is_contiguous, F.sum(PRICE).over(frame)).alias(f"price_sum_{hours}"),
        count_if(market.is_negative()).over(frame).alias(f"negative_hours_{hours}"),
    )


def _cheapest_window(hours: int) -> Column:
    """Return an aggregate expression for the cheapest contiguous window of length `hours`.

    Uses the columns from `_window_totals` and breaks ties by earliest start. The result is null if
    there is no contiguous window.
    """
    price_sum = col(f"price_sum_{hours}")
    candidate = struct(
        lit(hours).alias("runtime_hours"),
        col(TIME).alias("window_start_utc"),
        price_sum.alias("price_sum"),
        col(f"negative_hours_{hours}").alias("negative_hours"),
    )
    return min_by(candidate, when(price_sum.isNotNull(), struct(price_sum, TIME)))


def _solve_optimal_schedule(
    epoch_hours: np.ndarray, micro_prices: np.ndarray, runtime: int
) -> tuple[Decimal, int]:
    """Compute the optimal schedule's price sum and hour count using dynamic programming.

    `epoch_hours` must be sorted, and `micro_prices` holds the matching prices in millionths.
    """
    # An hour is only worth scheduling if it is less than `runtime` hours from a negative price.
    is_candidate = np.isin(
        epoch_hours,
        np.add.outer(epoch_hours[micro_prices < 0], np.arange(1 - runtime, runtime)),
    )
    hours = epoch_hours[is_candidate].tolist()
    prefix_sums = [
        0,
        *accumulate(
            price * _COST_SCALE + 1 for price in micro_prices[is_candidate].tolist()
        ),
    ]
    min_costs = [0]
    active_cost = inf
    for end, current_hour in enumerate(hours):
        is_adjacent = end > 0 and hours[end - 1] == current_hour - 1
        active_cost = (
            active_cost + prefix_sums[end + 1] - prefix_sums[end]
            if is_adjacent
            else inf
        )
        start = end + 1 - runtime
        if start >= 0 and hours[start] == current_hour + 1 - runtime:
            active_cost = min(
                active_cost,
                min_costs[start] + prefix_sums[end + 1] - prefix_sums[start],
            )
        min_costs.append(min(min_costs[end], active_cost))
    micro_price_sum, scheduled_hours = divmod(min_costs[-1], _COST_SCALE)
    return Decimal(micro_price_sum).scaleb(-6), scheduled_hours
