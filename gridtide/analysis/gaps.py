"""Detect gaps in hourly series, find chunks to backfill them, and interpolate missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from gridtide.functions import clock
from gridtide.functions.clock import DAY, HOUR
from gridtide.functions.numbers import floor_div, stored_value
from gridtide.market import DEFAULT_MARKET, HOURLY, Market
from gridtide.operators import bitmaps
from gridtide.operators.footprint import Footprint
from gridtide.operators.joins import shuffled, sized, spread
from gridtide.operators.spans import find_gaps, spans_per_bucket
from gridtide.schemas import (
    CHUNK_KEY,
    CHUNK_MS,
    ENDPOINT,
    MEASUREMENT_KEY,
    TIME,
    TIME_MS,
)
from gridtide.sources.indexes import NEXT_CHUNK_MS, latest_indexes, overlapping_chunks
from gridtide.store.scratch import stage

SERIES_KEY = (
    "source_system",
    "source_series_id",
    "series_name",
    "region",
    "resolution",
)
_HOUR_MICROS = clock.to_micros(HOUR)
_BITMAP_WORD_KEY = ("word", "phase", *ENDPOINT)


def build_presence_bitmaps(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build bitmaps of the hours present in each series, along with their time bounds.

    Rows with null values count as present. Downstream functions read the result three times, so
    jobs should materialize it with `stage`.
    """
    return bitmaps.pack(
        measurements.filter(market.covers(HOURLY)),
        SERIES_KEY,
        unix_micros(TIME),
        _HOUR_MICROS,
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )


def generate_expected_hours(
    presence: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Generate the expected hours for each checked series over its region's full time range."""
    return _explode_slots(
        _generate_expected_words(presence, SERIES_KEY, market)
    ).select(*SERIES_KEY, TIME)


def find_missing_hours(
    presence: DataFrame,
    market: Market = DEFAULT_MARKET,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Find expected hours with no row for the series' endpoint, once per combination of `keys`.

    Rows with null values count as present, and rows off the hourly grid do not fill a gap. Only
    incomplete bitmap words are exploded into hours, so the full grid is never materialized.
    """
    return _explode_missing_slots(
        _find_incomplete_words(presence, keys, market)
    ).select(*keys, TIME)


def find_chunks_to_refetch(
    presence: DataFrame,
    indexes: DataFrame,
    raw_imports: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Find available source chunks that cover missing hours, with gap stats and archive status."""
    word_bounds = (
        unix_millis(_slot_to_timestamp(col(bound)))
        for bound in ("first_slot", "last_slot")
    )
    candidates = (
        _find_incomplete_words(presence, ENDPOINT, market)
        .join(shuffled(latest_indexes(indexes)), list(ENDPOINT))
        .select("*", inline(overlapping_chunks(*word_bounds)))
        .drop("chunks")
    )
    time_ms = unix_millis(TIME)
    next_chunk_ms = col(NEXT_CHUNK_MS)
    archived_chunks = (
        raw_imports.select(*CHUNK_KEY).distinct().withColumn("is_archived", lit(True))
    )
    return (
        _explode_missing_slots(spread(candidates, *CHUNK_KEY))
        .filter(
            (time_ms >= col(CHUNK_MS))
            & (next_chunk_ms.isNull() | (time_ms < next_chunk_ms))
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            count("*").alias("missing_hours"),
            F.min(TIME).alias("first_missing"),
            F.max(TIME).alias("last_missing"),
        )
        .join(shuffled(archived_chunks), list(CHUNK_KEY), "left")
        .fillna({"is_archived": False})
    )


def find_gap_intervals(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find gaps of over an hour between an endpoint's non-null values and count their null rows."""
    hourly_df = measurements.filter(market.covers(HOURLY) & market.is_checked())
    null_counts = (
        hourly_df.filter(col("value").isNull())
        .groupBy(TIME, *ENDPOINT)
        .count()
        .withColumn("day", clock.time_bucket(TIME, DAY))
    )
    is_in_gap = (col(TIME) > col("last_good")) & (col(TIME) < col("next_good"))
    return (
        _find_gap_bounds(hourly_df)
        .withColumn("day", clock.explode_time_buckets("last_good", "next_good", DAY))
        .join(shuffled(null_counts), ["day", *ENDPOINT], "left")
        .groupBy(*ENDPOINT, "last_good", "next_good")
        .agg(
            (clock.elapsed_hours("last_good", "next_good") - 1).alias("lost_hours"),
            F.sum(when(is_in_gap, col("count")).otherwise(0)).alias("null_rows"),
        )
    )


def interpolate_gaps(
    measurements: DataFrame, market: Market = DEFAULT_MARKET, max_missing_hours: int = 3
) -> DataFrame:
    """Linearly interpolate short gaps of whole hours, returning only the interpolated rows."""
    hourly_df = measurements.filter(market.covers(HOURLY))
    steps = col("steps")
    step = col("step")
    value = col("value")
    span_hours = clock.elapsed_hours("last_good", "next_good")
    step_time = clock.shift_timestamp("last_good", HOUR, step).alias(TIME)
    # Look up stored rows at every timestamp in each short gap, including both non-null boundaries.
    lookup_keys = stage(
        _find_gap_bounds(hourly_df)
        .filter(span_hours.isin(*range(2, max_missing_hours + 2)))
        .withColumn("steps", span_hours.cast("int"))
        .withColumn("step", explode(sequence(lit(0), steps)))
        .withColumn(TIME_MS, unix_millis(step_time))
    )
    pruned_measurements = Footprint.of(lookup_keys, ENDPOINT, TIME_MS).select(
        hourly_df, TIME_MS
    )
    weighted_sum = (col("left") * (steps - step) + col("right") * step).cast(
        "decimal(24,6)"
    )
    return (
        pruned_measurements.join(sized(lookup_keys), list(MEASUREMENT_KEY))
        .groupBy("last_good", *ENDPOINT, steps)
        .agg(
            F.max(when(step == 0, value)).alias("left"),
            F.min(when(step == steps, value)).alias("right"),
            collect_set(when(value.isNull(), step)).alias("null_steps"),
        )
        .withColumn("step", explode(sequence(lit(1), steps - 1)))
        .select(
            *ENDPOINT,
            step_time,
            stored_value(weighted_sum / steps).alias("value"),
            array_contains("null_steps", step).alias("had_null_row"),
        )
    )


def _find_gap_bounds(hourly_df: DataFrame) -> DataFrame:
    spans = spans_per_bucket(hourly_df.filter(col("value").isNotNull()), ENDPOINT, HOUR)
    return find_gaps(spans, ENDPOINT, HOUR).toDF(*ENDPOINT, "last_good", "next_good")


def _generate_expected_words(
    presence: DataFrame, keys: Sequence[str], market: Market
) -> DataFrame:
    """Generate each series' bitmap words over its region's grid, with their used slot ranges."""
    first_micros = unix_micros(F.min("first_time"))
    last_micros = unix_micros(F.max("last_time"))
    phase = pmod(first_micros, lit(_HOUR_MICROS))
    region_grids = presence.groupBy("region").agg(
        phase.alias("phase"),
        floor_div(first_micros, _HOUR_MICROS).alias("first_slot"),
        floor_div(last_micros - phase, _HOUR_MICROS).alias("last_slot"),
    )
    word_indices = sequence(
        bitmaps.word_index(col("first_slot")), bitmaps.word_index(col("last_slot"))
    )
    word_start = col("word") * bitmaps.WORD_BITS
    return (
        presence.filter(market.is_checked())
        .select(*keys)
        .distinct()
        .join(region_grids, "region")
        .transform(spread, *keys)
        .withColumn("word", explode(word_indices))
        .transform(spread, *_BITMAP_WORD_KEY)
        .withColumns(
            {
                "first_slot": greatest("first_slot", word_start),
                "last_slot": least("last_slot", word_start + bitmaps.WORD_BITS - 1),
            }
        )
    )


def _find_incomplete_words(
    presence: DataFrame, keys: Sequence[str], market: Market
) -> DataFrame:
    observed_words = presence.groupBy(*_BITMAP_WORD_KEY).agg(
        bit_or("bits").alias("bits")
    )
    return (
        _generate_expected_words(presence, keys, market)
        .join(shuffled(observed_words), list(_BITMAP_WORD_KEY), "left")
        .fillna({"bits": 0})
        .filter(col("bits") != bitmaps.FULL_WORD)
    )


def _explode_slots(bitmap_words: DataFrame) -> DataFrame:
    slots = bitmap_words.withColumn(
        "slot", explode(sequence("first_slot", "last_slot"))
    )
    return slots.withColumn(TIME, _slot_to_timestamp(col("slot")))


def _explode_missing_slots(bitmap_words: DataFrame) -> DataFrame:
    return _explode_slots(bitmap_words).filter(
        ~bitmaps.is_set(col("bits"), col("slot"))
    )


def _slot_to_timestamp(slot: Column) -> Column:
    return timestamp_micros(slot * _HOUR_MICROS + col("phase"))
