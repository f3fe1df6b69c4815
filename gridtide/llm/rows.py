"""Helpers for keying document rows and joining results back to them.

Ids may be null or duplicated, so rows use a composite key of id and text hash. Rows with the same
key are interchangeable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from gridtide.operators.joins import fits_broadcast, shuffled
from gridtide.operators.sieve import split_by_bitmap_filter
from gridtide.store.scratch import stage

ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}

# Maps each session to the number of threads materializing rows and the original cleanup setting.
_active_cleanups: dict[SparkSession, tuple[int, str]] = {}
_cleanup_lock = Lock()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose (`doc_id`, `text_hash`) is in `keys`."""
    return _filter_rows(docs, keys, "left_semi")


def anti_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose (`doc_id`, `text_hash`) is not in `keys`."""
    return _filter_rows(docs, keys, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    aliases = {key: f"{key}_{uuid.uuid4().hex[:8]}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Stage `rows` and clean up the upstream shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return stage(rows, **parquet_options)


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Like `materialize`, with high compression and small row groups for multi-megabyte rows."""
    return materialize(rows, **_LARGE_ROW_PARQUET_OPTIONS)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup for a session, restoring the setting when the last thread exits."""
    with _cleanup_lock:
        ref_count, original = _active_cleanups.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _active_cleanups[spark] = ref_count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original = _active_cleanups.pop(spark)
            if ref_count > 1:
                _active_cleanups[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original)


def _filter_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup = keys.select(struct(*ROW_KEY).alias("key"))
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    if fits_broadcast(lookup.count()):
        return docs.join(broadcast(lookup), join_key == lookup["key"], how)
    candidates, unmatched = split_by_bitmap_filter(
        docs, xxhash64(join_key), lookup.select(xxhash64("key"))
    )
    joined = candidates.join(shuffled(lookup), join_key == lookup["key"], how)
    return joined.union(unmatched) if how == "left_anti" else joined
