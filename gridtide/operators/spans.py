"""Contiguous spans of a time series and the gaps between them (gaps and islands).

Timestamps are packed into bitmaps before the first shuffle, so only a few rows per series and month
are shuffled, regardless of the number of duplicate timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, timestamp_micros, unix_micros, when

from gridtide.functions.clock import elapsed_micros, to_micros
from gridtide.functions.numbers import floor_div
from gridtide.operators import bitmaps
from gridtide.operators.runs import consecutive_pairs
from gridtide.schemas import TIME

WORDS_PER_BUCKET = 16
STEPS_PER_BUCKET = WORDS_PER_BUCKET * bitmaps.WORD_BITS


def find_gaps(spans: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Return the times `before` and `after` each gap over `step` in `spans_per_bucket` output."""

    def is_gap(earlier: Column, later: Column) -> Column:
        return elapsed_micros(earlier["last_seen"], later["first_seen"]) > to_micros(
            step
        )

    return consecutive_pairs(spans, keys, ["first_seen", "last_seen"], is_gap).select(
        *keys,
        col("earlier.last_seen").alias("before"),
        col("later.first_seen").alias("after"),
    )


def spans_per_bucket(df: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Return the contiguous spans (`first_seen`, `last_seen`) per key and time bucket (`slab`)."""

    def bit_to_timestamp(bit_column: str) -> Column:
        bit_index = col("word") * bitmaps.WORD_BITS + col(bit_column)
        return timestamp_micros(bit_index * to_micros(step) + col("phase"))

    partial_spans = (
        bitmaps.pack(df, keys, unix_micros(TIME), to_micros(step))
        .select("*", inline(bitmaps.set_bit_runs(col("bits"))))
        .select(
            floor_div(col("word"), WORDS_PER_BUCKET).alias("slab"),
            *keys,
            bit_to_timestamp("first_bit").alias("first_seen"),
            bit_to_timestamp("last_bit").alias("last_seen"),
        )
    )
    return merge_spans(partial_spans, keys, step)


def merge_spans(spans: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Merge spans within each key and bucket that overlap or are at most `step` apart."""
    bucket_window = Window.partitionBy("slab", *keys).orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = (
        elapsed_micros(max_previous_end, "first_seen") <= to_micros(step)
    ).eqNullSafe(True)
    return (
        spans.withColumn("opening", when(~continues_span, col("first_seen")))
        .withColumn("opening", F.max("opening").over(bucket_window))
        .groupBy("slab", *keys, col("opening").alias("first_seen"))
        .agg(F.max("last_seen").alias("last_seen"))
    )
