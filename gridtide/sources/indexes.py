"""Parse and validate chunk indexes: JSON lists of each endpoint's chunk start timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    when,
    zeroifnull,
)

from gridtide.functions.json_bodies import parse_array_field, is_epoch_ms
from gridtide.market import Period
from gridtide.schemas import CHUNK_MS, ENDPOINT
from gridtide.store.scratch import stage

NEXT_CHUNK_MS = "next_chunk_timestamp_ms"


def latest_indexes(indexes: DataFrame) -> DataFrame:
    """Return `index_id` and the sorted `chunks` array of each endpoint's latest readable index.

    Each chunk holds its start time and the next chunk's, which is null for the open-ended last one.
    One row per endpoint lets requests and gaps look up their chunks with a many-to-one join.
    """
    readable = _latest_readable_indexes(indexes).filter(col("index_id").isNotNull())
    return _with_chunks(readable).select(*ENDPOINT, "index_id", "chunks")


def available_chunks(indexes: DataFrame) -> DataFrame:
    """Return one row per chunk in each endpoint's latest readable index, with its time range."""
    return (
        latest_indexes(indexes)
        .select(*ENDPOINT, inline("chunks"), "index_id")
        .select(
            *ENDPOINT,
            CHUNK_MS,
            timestamp_millis(CHUNK_MS).alias("chunk_timestamp"),
            NEXT_CHUNK_MS,
            "index_id",
        )
    )


def overlapping_chunks(start_ms: Column, end_ms: Column) -> Column:
    """Filter `chunks` to those that overlap a period. A null end is unbounded.

    A chunk ending exactly at `start_ms` is excluded; one starting exactly at `end_ms` is included.
    """
    return F.filter(
        "chunks",
        lambda chunk: (
            chunk[NEXT_CHUNK_MS].isNull() | (chunk[NEXT_CHUNK_MS] > start_ms)
        )
        & (end_ms.isNull() | (chunk[CHUNK_MS] <= end_ms)),
    )


def chunks_in_period(indexes: DataFrame, period: Period) -> DataFrame:
    """Return the endpoint and start time of every available chunk that overlaps `period`."""
    return plan_period(indexes, period).select(
        *ENDPOINT, explode("selected").alias(CHUNK_MS)
    )


def plan_period(indexes: DataFrame, period: Period, *label_cols: str) -> DataFrame:
    """Return each endpoint's `selected` chunk start times for `period`, and any index error.

    `reason` is the error from `index_errors`, or null. `label_cols` are additional columns to keep,
    which must be constant across all fetches of an endpoint.
    """
    chunks = overlapping_chunks(lit(period.start_ms), lit(period.end_ms))
    latest = _latest_readable_indexes(
        indexes, *(F.min(name).alias(name) for name in label_cols)
    )
    return _with_chunks(latest.withColumn("reason", _error_reason())).select(
        *ENDPOINT, *label_cols, chunks[CHUNK_MS].alias("selected"), "reason"
    )


def index_errors(indexes: DataFrame) -> DataFrame:
    """Return endpoints with no readable index or an out-of-range timestamp, with the `reason`.

    This distinguishes a source outage from a source with no new data.
    """
    validated = _latest_readable_indexes(indexes).select(
        *ENDPOINT, _error_reason().alias("reason")
    )
    return validated.dropna(subset="reason")


def index_health(
    indexes: DataFrame, known_chunks: DataFrame, strict: bool = False
) -> DataFrame:
    """Count index fetches and known chunks missing from the index, per endpoint in either table.

    The `status` is 'no_index', 'unreadable', 'latest_unreadable', 'incomplete' or 'ok', whichever
    applies first. With `strict`, an endpoint without a readable index raises a ValueError.
    """
    fetches = indexes.select(*ENDPOINT, "index_id", "body").dropDuplicates(["index_id"])
    index_stats = _latest_readable_indexes(
        fetches,
        count("*").alias("index_fetches"),
        count_if(isnull("listed")).alias("unreadable_fetches"),
        F.max("index_id").alias("latest_id"),
    )
    known_starts = known_chunks.groupBy(*ENDPOINT).agg(
        collect_set(CHUNK_MS).alias("known")
    )
    unlisted_count = zeroifnull(
        array_size(coalesce(array_except("known", "starts"), "known"))
    )
    status = (
        when(isnull("latest_id"), "no_index")
        .when(isnull("index_id"), "unreadable")
        .when(col("index_id") < col("latest_id"), "latest_unreadable")
        .when(unlisted_count > 0, "incomplete")
    )
    health = index_stats.join(known_starts, list(ENDPOINT), "full").select(
        *ENDPOINT,
        status.otherwise("ok").alias("status"),
        *(
            zeroifnull(name).alias(name)
            for name in ("index_fetches", "unreadable_fetches")
        ),
        col("index_id").alias("used_index_id"),
        unlisted_count.cast("long").alias("unlisted_chunks"),
    )
    if strict:
        health = stage(health)
        if (
            unindexed_endpoint := health.filter(isnull("used_index_id"))
            .select(*ENDPOINT)
            .first()
        ):
            raise ValueError(
                f"There is no readable index for {unindexed_endpoint.asDict()}"
            )
    return health


def parse_chunk_starts(body: Column) -> Column:
    """Parse an index's chunk start timestamps, returning null if the body is unreadable."""
    return parse_array_field(body, "timestamps", "bigint")


def _error_reason() -> Column:
    return when(isnull("index_id"), "no_readable_index").when(
        exists("starts", lambda start: ~is_epoch_ms(start)), "time_out_of_range"
    )


def _with_chunks(indexes: DataFrame) -> DataFrame:
    starts = col("starts")
    chunks = transform(
        starts,
        lambda start, i: struct(
            start.alias(CHUNK_MS), get(starts, i + 1).alias(NEXT_CHUNK_MS)
        ),
    )
    sorted_starts = sort_array(array_distinct(F.filter(starts, is_epoch_ms)))
    return indexes.withColumn("starts", sorted_starts).withColumn("chunks", chunks)


def _latest_readable_indexes(indexes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `index_id` and `starts` of each endpoint's latest readable index, or nulls if none."""
    readable_id = when(isnotnull("listed"), col("index_id"))
    return (
        indexes.withColumn("listed", parse_chunk_starts(col("body")))
        .groupBy(*ENDPOINT)
        .agg(
            F.max(readable_id).alias("index_id"),
            max_by("listed", readable_id).alias("starts"),
            *extra_aggs,
        )
    )
