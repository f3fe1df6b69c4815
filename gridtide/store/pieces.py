"""Find new measurements in documents without shuffling one row per (time, value) pair.

A pair is only two numbers, but as a row it repeats a dozen labels and IDs. Pairs are therefore
shuffled as segments: consecutive pairs from one document and week, packed into arrays of `offsets`
within that week and `values`. They are exploded into rows only in the task that writes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    timestamp_millis,
    transform,
)

from gridtide.functions.clock import HOUR, WEEK, to_millis
from gridtide.operators import bitmaps
from gridtide.operators.dedupe import first_per_key
from gridtide.operators.footprint import week_of, week_start
from gridtide.operators.joins import shuffled
from gridtide.schemas import ENDPOINT, TIME, TIME_MS

_SERIES_WEEK_KEY = ("own_week", *ENDPOINT)


def incoming_segments(documents: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split the documents' `pairs` into segments, each with the `pair_index` of its first pair.

    Among segments with identical timestamps, only the first by `order_by` can produce rows, so
    repeatedly fetched chunks are deduplicated before the shuffle.
    """
    return first_per_key(
        _split_by_week(documents), [*_SERIES_WEEK_KEY, "offsets"], order_by
    )


def stored_segments(
    measurements: DataFrame, incoming_df: DataFrame | None = None
) -> DataFrame:
    """Return stored keys as segments, limited to the series and weeks in `incoming_df` if given."""
    time_ms, stride = col(TIME_MS), to_millis(HOUR)
    keys_df = measurements.withColumn("own_week", week_of(time_ms))
    bitmap_df = bitmaps.pack(
        keys_df, _SERIES_WEEK_KEY, _week_offset_ms(time_ms), stride
    )
    if incoming_df is not None:
        bitmap_df = bitmap_df.join(
            shuffled(incoming_df.select(*_SERIES_WEEK_KEY).distinct()),
            list(_SERIES_WEEK_KEY),
        )
    return bitmap_df.select(
        *_SERIES_WEEK_KEY, bitmaps.unpack(stride).cast("array<int>").alias("offsets")
    )


def select_new_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    order_by: Sequence[str],
    span: int,
    num_partitions: int,
) -> DataFrame:
    """Return the first incoming pair by `order_by` for each new key, as rows ready to write.

    The rows are range-partitioned into `num_partitions` and sorted by week, series and time. Their
    `week` is the first of the `span` weeks that share a partition directory.
    """

    def tag_segments(segments: DataFrame, is_incoming: bool) -> DataFrame:
        return segments.withColumns({"span": lit(span), "is_offered": lit(is_incoming)})

    # Put the partition columns first so that the rows already have the writer's required ordering.
    week = col("own_week")
    series_week_cols = ["span", "week", *_SERIES_WEEK_KEY, "series_hash"]
    partitioned_df = (
        tag_segments(incoming_df, True)
        .unionByName(tag_segments(stored_df, False), allowMissingColumns=True)
        .withColumn("week", week - pmod(week, lit(span)))
        # Avoid skew: hashing mixes dense and sparse series, so equal segment counts are equal work.
        .withColumn("series_hash", F.hash(*ENDPOINT))
        .repartitionByRange(num_partitions, "own_week", "series_hash")
        # Presorting the segments makes sorting the exploded rows cheap.
        .sortWithinPartitions(*series_week_cols, get("offsets", 0))
    )
    dedupe_window = Window.partitionBy(*series_week_cols).orderBy(
        TIME_MS, "is_offered", *order_by
    )
    return (
        partitioned_df.select("*", posexplode("offsets").alias("place", "offset"))
        .withColumns(
            {
                TIME_MS: week_start(week) + col("offset"),
                "value": get("values", col("place")),
                "pair_index": col("pair_index") + col("place"),
            }
        )
        .drop("offsets", "values", "place", "offset")
        .withColumn(
            "is_first", ~lag(TIME_MS).over(dedupe_window).eqNullSafe(col(TIME_MS))
        )
        .filter(col("is_first") & col("is_offered"))
        .withColumn(TIME, timestamp_millis(TIME_MS))
    )


def _split_by_week(documents: DataFrame) -> DataFrame:
    """Split each document's `pairs` into segments wherever the week changes."""
    times = col("times")
    offsets = col("offsets")
    starts = col("starts")

    def get_week_start(pos: Column) -> Column:
        return get(times, pos) - get(offsets, pos)

    def is_segment_start(pos: Column) -> Column:
        return ~get_week_start(pos).eqNullSafe(get_week_start(pos - 1))

    def build_segment(start: Column, segment_index: Column) -> Column:
        length = get(starts, segment_index + 1) - start
        return struct(
            week_of(get(times, start)).alias("own_week"),
            start.alias("pair_index"),
            *(
                F.slice(name, start + 1, length).alias(name)
                for name in ("offsets", "values")
            ),
        )

    # The position after the last pair is a sentinel start that only ends the preceding segment.
    segments = F.filter(
        transform(starts, build_segment), lambda s: s["offsets"].isNotNull()
    )
    pairs = col("pairs")
    other_cols = [name for name in documents.columns if name != "pairs"]
    return (
        documents.select(
            *other_cols, pairs[TIME_MS].alias("times"), pairs["value"].alias("values")
        )
        .withColumn("offsets", transform(times, _week_offset_ms))
        .withColumn(
            "starts", F.filter(sequence(lit(0), array_size(times)), is_segment_start)
        )
        .select(*other_cols, inline(segments))
    )


def _week_offset_ms(epoch_ms: Column) -> Column:
    """Return the offset of `epoch_ms` from the start of its week, in milliseconds."""
    return pmod(epoch_ms - week_start(lit(0)), lit(to_millis(WEEK))).cast("int")
