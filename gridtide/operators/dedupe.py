"""Deduplication by key.

These functions use aggregations rather than windows, so each task shuffles only one row per key,
regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from gridtide.operators.sieve import split_by_bitmap_filter


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`, preserving any nulls in that row."""
    return _select_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`, preserving any nulls in that row."""
    return _select_per_key(df, keys, order_by, max_by)


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate wide rows by id, shuffling only the likely duplicates.

    The ids are counted in a separate pass first, so `df` should be cheap to read again.
    """
    duplicate_ids = df.groupBy(id_col).count().filter(col("count") > 1)
    candidates, unique_rows = split_by_bitmap_filter(
        df, xxhash64(id_col), duplicate_ids.select(xxhash64(id_col))
    )
    return unique_rows.union(candidates.dropDuplicates([id_col]))


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("picked")
    )
    return deduped.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )
