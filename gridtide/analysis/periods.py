"""Query stored measurements for a fixed period or for the period of each load request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridtide.functions.clock import WEEK, time_bucket
from gridtide.market import Period
from gridtide.operators.joins import sized
from gridtide.operators.unions import union_all
from gridtide.schemas import ENDPOINT, SUM_TYPE, TIME, TIME_MS
from gridtide.store.scratch import stage

_SUM_COLUMNS = ("row_count", "null_count", "value_sum")
_UNBOUNDED_WEEK_SENTINEL = 2**62


def filter_by_period(measurements: DataFrame, period: Period) -> DataFrame:
    """Return the measurements within the period, inclusive of both bounds."""
    return measurements.filter(period.contains(TIME_MS))


def compute_request_totals(
    normalized_requests: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute stored row count, null count, sum and time range per request with parseable times.

    Requests overlap heavily, so a direct range join to the measurements would cause a large
    fan-out. Instead, each request looks up cumulative weekly totals at its start and end, and
    reads individual rows only for those two boundary weeks.
    """
    last_week = coalesce(time_bucket("end_utc", WEEK), lit(_UNBOUNDED_WEEK_SENTINEL))
    requests = normalized_requests.filter(
        col("status").isin("ok", "end_before_start")
    ).withColumns(
        {"first_week": time_bucket("start_utc", WEEK), "last_week": last_week}
    )
    row_totals = measurements.select(
        *ENDPOINT,
        time_bucket(TIME, WEEK).alias("week"),
        lit(1).cast("long").alias("row_count"),
        col("value").isNull().cast("long").alias("null_count"),
        col("value").alias("value_sum"),
        col(TIME).alias("first_observation"),
        col(TIME).alias("last_observation"),
    )
    timestamp = col("first_observation")
    is_open_ended = col("end_utc").isNull()
    boundary_weeks = requests.withColumn(
        "week", explode(array_distinct(array("first_week", "last_week")))
    )
    boundary_rows = row_totals.join(sized(boundary_weeks), ["week", *ENDPOINT]).filter(
        (timestamp >= col("start_utc"))
        & (is_open_ended | (timestamp <= col("end_utc")))
    )
    weekly_totals = _merge_partial_totals(
        union_all([row_totals, boundary_weeks.select(*ENDPOINT, "week")]),
        *ENDPOINT,
        "week",
    )
    totals = _merge_partial_totals(
        union_all([_aggregate_inner_weeks(requests, weekly_totals), boundary_rows]),
        "request_id",
    )
    return (
        requests.select("request_id")
        .join(totals, "request_id", "left")
        .fillna({"row_count": 0, "null_count": 0})
    )


def _aggregate_inner_weeks(requests: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Aggregate the weeks strictly between each request's boundary weeks, omitting empty ranges."""

    def running_totals(window: WindowSpec, nearest_observation: Column) -> Column:
        sums = (
            zeroifnull(F.sum(name).over(window)).alias(name) for name in _SUM_COLUMNS
        )
        return struct(*sums, nearest_observation.alias("nearest"))

    asc_window, desc_window = (
        Window.partitionBy(*ENDPOINT).orderBy(order("week")) for order in (asc, desc)
    )
    earlier_weeks, later_weeks = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    opening_totals = running_totals(
        asc_window, F.min("first_observation").over(later_weeks)
    ).alias("opening")
    closing_totals = running_totals(
        earlier_weeks, F.max("last_observation").over(earlier_weeks)
    ).alias("closing")
    cumulative_totals = sized(
        stage(weekly_totals.select(*ENDPOINT, "week", opening_totals, closing_totals))
    )
    for week_col, totals_col in (("first_week", "opening"), ("last_week", "closing")):
        lookup = cumulative_totals.select(
            *ENDPOINT, col("week").alias(week_col), totals_col
        )
        requests = requests.join(lookup, [week_col, *ENDPOINT])
    row_count, null_count, value_sum = (
        col("closing")[name] - col("opening")[name] for name in _SUM_COLUMNS
    )
    return requests.filter(row_count > 0).select(
        "request_id",
        row_count.alias("row_count"),
        null_count.alias("null_count"),
        when(row_count > null_count, value_sum).cast(SUM_TYPE).alias("value_sum"),
        col("opening.nearest").alias("first_observation"),
        col("closing.nearest").alias("last_observation"),
    )


def _merge_partial_totals(partial_totals: DataFrame, *keys: str) -> DataFrame:
    return partial_totals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.sum("value_sum").cast(SUM_TYPE).alias("value_sum"),
        F.min("first_observation").alias("first_observation"),
        F.max("last_observation").alias("last_observation"),
    )
