"""Analyses that use the zone reference table for per-zone calendars and neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    year,
)

from gridtide.analysis.reports import share_columns
from gridtide.functions import calendar, clock
from gridtide.functions.clock import DAY, WEEK
from gridtide.functions.numbers import exact_mean
from gridtide.market import DEFAULT_MARKET, PRICE, Market
from gridtide.operators.components import connected_components
from gridtide.operators.joins import shuffled, sized
from gridtide.schemas import TIME
from gridtide.store.scratch import stage


def share_by_zone_calendar(
    prices: DataFrame,
    holidays: DataFrame,
    zones: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Compute the share of negative-price hours per zone, year and calendar type.

    Uses each zone's own time zone and holiday regions, falling back to the market's when `zones`
    has no valid entry.
    """
    has_valid_time_zone = col("time_zone").isin(_get_valid_time_zones(zones))
    time_zones = zones.filter(has_valid_time_zone).select("region", "time_zone")
    local_date = clock.local_date(TIME, coalesce("time_zone", lit(market.time_zone)))
    holiday_regions = coalesce("holiday_regions", lit(list(market.holiday_regions)))
    daily_counts = (
        prices.join(time_zones, "region", "left")
        .groupBy("region", local_date.alias("local_date"))
        .agg(
            count("*").alias("hours"), count_if(market.is_negative()).alias("negative")
        )
    )
    nationwide_holidays = (
        holidays.filter("is_nationwide")
        .select("holiday_date", "region", "is_nationwide")
        .toDF("local_date", "holiday_region", "is_holiday")
        .distinct()
    )
    calendar_type = calendar.calendar_type(col("local_date"), bool_or("is_holiday"))
    return (
        daily_counts.join(zones.select("region", "holiday_regions"), "region", "left")
        .withColumn("holiday_region", explode_outer(holiday_regions))
        .join(nationwide_holidays, ["local_date", "holiday_region"], "left")
        .groupBy(*daily_counts.columns)
        .agg(calendar_type.alias("calendar_type"))
        .groupBy("region", year("local_date").alias("year"), "calendar_type")
        .agg(*share_columns(F.sum("hours"), F.sum("negative")))
    )


def get_border_pairs(zones: DataFrame) -> DataFrame:
    """Return one (`region`, `neighbour`) row per border, regardless of which zone lists it.

    Joining on `region` duplicates a zone's rows once per border. To limit this fan-out, `region`
    is the zone with fewer borders, which puts highly connected zones on the lookup side.
    """
    sorted_pair = sort_array(array("region", "neighbour"))
    pairs = (
        zones.select("region", explode("neighbours").alias("neighbour"))
        .filter(col("region") != col("neighbour"))
        .select(sorted_pair.alias("pair"))
        .distinct()
        .select("pair", explode("pair").alias("zone"))
    )
    degree_order = struct("count", "zone")
    return (
        pairs.join(pairs.groupBy("zone").count(), "zone")
        .groupBy("pair")
        .agg(
            min_by("zone", degree_order).alias("region"),
            max_by("zone", degree_order).alias("neighbour"),
        )
        .drop("pair")
    )


def compute_price_coincidence(
    prices: DataFrame, zones: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compare the prices of adjacent zones per border and year.

    Reports the hours in which both or either price is negative, and the mean absolute spread.
    """
    prices = prices.select("region", TIME, PRICE)
    neighbour_prices = prices.toDF("neighbour", TIME, "neighbour_price")
    is_negative = market.is_negative()
    is_neighbour_negative = market.is_negative("neighbour_price")
    return (
        prices.join(sized(stage(get_border_pairs(zones))), "region")
        .join(shuffled(neighbour_prices), ["neighbour", TIME])
        .groupBy(
            least("region", "neighbour").alias("region_a"),
            greatest("region", "neighbour").alias("region_b"),
            market.year(),
        )
        .agg(
            count("*").alias("shared_hours"),
            count_if(is_negative & is_neighbour_negative).alias("both_negative_hours"),
            count_if(is_negative | is_neighbour_negative).alias(
                "either_negative_hours"
            ),
            exact_mean(F.abs(col(PRICE) - col("neighbour_price"))).alias(
                "avg_abs_spread"
            ),
        )
    )


def assign_episodes(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each event to an episode, a connected component of events overlapping across borders.

    An episode is identified by its earliest event. Episode statistics are aggregated and joined
    back, so this scales even when one episode contains most of the events.
    """
    nodes = stage(
        events.select(
            monotonically_increasing_id().alias("node"),
            "region",
            col("event_start_utc").alias("start"),
            col("event_end_utc_exclusive").alias("end"),
        )
    )
    components = connected_components(_find_overlap_edges(nodes, zones))
    episode_events = stage(
        nodes.join(shuffled(components), "node", "left").select(
            "region", "start", "end", coalesce("component", "node").alias("episode")
        )
    )
    episode_stats = (
        episode_events.groupBy("episode", "region")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("events"),
        )
        .groupBy("episode")
        .agg(
            min_by("region", struct("start", "region")).alias("episode_region"),
            F.min("start").alias("episode_start_utc"),
            F.max("end").alias("episode_end_utc"),
            F.sum("events").alias("episode_events"),
            count("*").alias("episode_regions"),
        )
    )
    return (
        episode_events.select(
            "episode", "region", col("start").alias("event_start_utc")
        )
        .join(sized(stage(episode_stats)), "episode")
        .drop("episode")
    )


def _find_overlap_edges(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the edges between overlapping events in adjacent zones.

    Events are joined on UTC day buckets. To avoid duplicates, each pair is kept only on the day
    its overlap starts.
    """
    daily_nodes = nodes.withColumn(
        "day", clock.explode_time_buckets("start", "end", DAY)
    )
    neighbour_nodes = daily_nodes.toDF(
        "other", "neighbour", "other_start", "other_end", "day"
    )
    overlap_start = greatest("start", "other_start")
    return (
        daily_nodes.join(sized(stage(get_border_pairs(zones))), "region")
        .join(shuffled(neighbour_nodes), ["day", "neighbour"])
        .filter(overlap_start < least("end", "other_end"))
        .filter(clock.time_bucket(overlap_start, DAY) == col("day"))
        .select("node", "other", clock.time_bucket(overlap_start, WEEK).alias("place"))
    )


def _get_valid_time_zones(zones: DataFrame) -> list[str]:
    """Collect the time zones in `zones` that Spark supports (a few hundred at most).

    An unsupported time zone would fail the job.
    """
    valid = split(lit(_get_supported_time_zones(zones.sparkSession)), ",")
    in_use = (
        zones.select("time_zone")
        .distinct()
        .filter(array_contains(valid, col("time_zone")))
    )
    return [row.time_zone for row in in_use.collect()]


def _get_supported_time_zones(spark: SparkSession) -> str:
    java = spark._jvm.java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
