"""Exact quartiles and IQR outlier detection for a decimal column, in groups of any size.

Quantile p is interpolated linearly at position p(n - 1). For quartiles the interpolation weights
are multiples of 0.25, so the results are exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtide.functions.numbers import floor_div, stored_value
from gridtide.operators.joins import sized
from gridtide.operators.ranks import with_position
from gridtide.store.scratch import stage

QUARTILES = ("minimum", "q1", "median", "q3", "maximum")
# A group up to this size is sorted as one array of a few megabytes.
MAX_ARRAY_ROWS = 50_000
# Each scan splits the value range containing a target rank into this many buckets.
BUCKETS_PER_SCAN = 8192

_QUARTILE_TYPE = "decimal(28,8)"


class _Bucket(NamedTuple):
    """A histogram bucket: `size` rows of a group, with values from `low` to `high`."""

    group: str
    low: Decimal
    high: Decimal
    size: int


def low_cardinality_quartiles(
    df: DataFrame, key: str, value_col: str
) -> dict[str, list[Decimal]]:
    """Compute the five `QUARTILES` per value of a low-cardinality key, without sorting any rows.

    Each scan builds a histogram, and only the buckets that contain a target rank are split again,
    until each has a single value. `df` is scanned repeatedly, so it should be staged.
    """
    groups = _count_buckets(df, key, value_col, lit(0))
    positions = {
        group: [quartile * (group.size - 1) for quartile in range(5)]
        for group in groups
    }
    ranks = {
        (g, (pos + offset) // 4)
        for g in groups
        for pos in positions[g]
        for offset in (0, 3)
    }
    searches = {target: target for target in ranks}
    while pending := {
        bucket for bucket, _ in searches.values() if bucket.low < bucket.high
    }:
        sub_buckets = _count_buckets(
            df, key, value_col, _assign_sub_bucket(sorted(pending), key, value_col)
        )
        searches = {
            target: _narrow_bucket(*search, sub_buckets)
            for target, search in searches.items()
        }

    def interpolate(group: _Bucket, pos: int) -> Decimal:
        lower, upper = (
            searches[group, (pos + offset) // 4][0].low for offset in (0, 3)
        )
        return lower + (upper - lower) * (pos % 4) / 4

    return {
        group.group: [interpolate(group, pos) for pos in positions[group]]
        for group in groups
    }


def quartiles(ranked: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `group_size` and the five `QUARTILES` per key.

    `ranked` must be the output of `ranks.with_position`, ordered by `value_col`.
    """
    weights = {
        name: 4 - F.abs(4 * col("position") - quartile * (col("group_size") - 1))
        for quartile, name in enumerate(QUARTILES)
    }
    sums = (
        F.sum(when(weight > 0, _scale_by_quarters(col(value_col), weight)))
        .cast(_QUARTILE_TYPE)
        .alias(name)
        for name, weight in weights.items()
    )
    return (
        ranked.filter(greatest(*weights.values()) > 0)
        .groupBy(*keys, "group_size")
        .agg(*sums)
    )


def find_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    iqr_factor: int,
    max_array_rows: int = MAX_ARRAY_ROWS,
) -> DataFrame:
    """Return rows more than `iqr_factor` IQRs outside [q1, q3], with `group_size`, `q1` and `q3`.

    Groups are counted first. Those with up to `max_array_rows` rows take a single shuffle; larger
    ones are distributed across many tasks instead, with the same result.
    """
    hot_keys = stage(df.groupBy(*keys).count().filter(col("count") > max_array_rows))
    hot_key_count = hot_keys.count()
    if hot_key_count:
        hot_keys = sized(hot_keys, hot_key_count)
        small, large = (
            df.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
        )
        with_fences = _with_fences_small_groups(
            small, keys, value_col, iqr_factor
        ).unionByName(_with_fences_large_groups(large, keys, value_col, iqr_factor))
    else:
        with_fences = _with_fences_small_groups(df, keys, value_col, iqr_factor)
    is_outlier = (col(value_col) < col("low_fence")) | (
        col(value_col) > col("high_fence")
    )
    return with_fences.filter(is_outlier).drop("low_fence", "high_fence")


def _count_buckets(
    df: DataFrame, key: str, value_col: str, bucket_id: Column
) -> list[_Bucket]:
    grouped = df.filter(bucket_id.isNotNull()).groupBy(key, bucket_id.alias("part"))
    buckets = grouped.agg(F.min(value_col), F.max(value_col), count("*")).drop("part")
    return sorted(_Bucket(*bucket) for bucket in buckets.collect())


def _assign_sub_bucket(buckets: Sequence[_Bucket], key: str, value_col: str) -> Column:
    """Return a row's sub-bucket id, unique across `buckets`, or null if it is in none of them."""

    def get_sub_bucket_id(index: int, bucket: _Bucket) -> Column:
        fraction = (col(value_col) - bucket.low).cast("double") / float(
            bucket.high - bucket.low
        )
        in_bucket = (col(key) == bucket.group) & col(value_col).between(
            bucket.low, bucket.high
        )
        return when(in_bucket, floor((2 * index + fraction) * BUCKETS_PER_SCAN))

    return coalesce(
        *(get_sub_bucket_id(index, bucket) for index, bucket in enumerate(buckets))
    )


def _narrow_bucket(
    bucket: _Bucket, rank: int, sub_buckets: Sequence[_Bucket]
) -> tuple[_Bucket, int]:
    """Return the sub-bucket that contains `rank`, and the rank within that sub-bucket."""
    for sub_bucket in sub_buckets:
        if (
            sub_bucket.group == bucket.group
            and bucket.low <= sub_bucket.low <= bucket.high
        ):
            if rank < sub_bucket.size:
                return sub_bucket, rank
            rank -= sub_bucket.size
    return bucket, rank


def _with_fences_small_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_factor: int
) -> DataFrame:
    def get_quartile(quartile: int) -> Column:
        pos = quartile * (col("group_size") - 1)
        lower, upper = (
            get("sorted", floor_div(pos + offset, 4).cast("int")) for offset in (0, 3)
        )
        return (
            _scale_by_quarters(lower, 4 - pos % 4) + _scale_by_quarters(upper, pos % 4)
        ).cast(_QUARTILE_TYPE)

    row_struct = struct(*(name for name in df.columns if name not in keys))
    # The hash does not change the grouping, but as the leading key it makes Spark's sort much
    # cheaper.
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(count("*").alias("group_size"), collect_list(row_struct).alias("members"))
        .withColumn("sorted", sort_array(col("members")[value_col]))
        .select(
            *keys,
            "group_size",
            "members",
            get_quartile(1).alias("q1"),
            get_quartile(3).alias("q3"),
        )
        .withColumns(_iqr_fences(iqr_factor))
        .select("*", inline("members"))
        .drop("members")
    )


def _with_fences_large_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_factor: int
) -> DataFrame:
    ranked = with_position(df.select(*keys, value_col), keys, [value_col])
    group_stats = quartiles(ranked, keys, value_col).select(
        *keys, "group_size", "q1", "q3"
    )
    return df.join(
        sized(stage(group_stats.withColumns(_iqr_fences(iqr_factor)))), list(keys)
    )


def _iqr_fences(iqr_factor: int) -> dict[str, Column]:
    """Return the IQR fences rounded inward to storage precision; null if outside storage range."""
    margin = (col("q3") - col("q1")) * iqr_factor
    return {
        "low_fence": stored_value(ceil(col("q1") - margin, 6)),
        "high_fence": stored_value(floor(col("q3") + margin, 6)),
    }


def _scale_by_quarters(value: Column, num_quarters: Column) -> Column:
    return (
        value.cast("decimal(24,6)")
        * lit(Decimal("0.25"))
        * num_quarters.cast("decimal(1,0)")
    )
