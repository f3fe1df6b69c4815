"""Parse the time ranges of load requests and resolve them to chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, unix_millis, when

from gridtide.functions.addresses import DEFAULT_BASE_URL, chunk_url
from gridtide.functions.clock import parse_instant
from gridtide.market import BERLIN
from gridtide.operators.joins import shuffled
from gridtide.schemas import CHUNK_MS, ENDPOINT
from gridtide.sources.indexes import latest_indexes, overlapping_chunks
from gridtide.store.folders import publish_parquet


def normalize_requests(requests: DataFrame, time_zone: str = BERLIN) -> DataFrame:
    """Replace the requests' time strings with `start_utc` and `end_utc`, and add a `status`.

    The status is the first match among 'bad_start', 'bad_end', 'end_before_start' and 'ok'. A null
    end means an open-ended range. Times without a UTC offset are interpreted in `time_zone`.
    """
    start, end = col("start_utc"), col("end_utc")
    status = (
        when(start.isNull(), "bad_start")
        .when(end.isNull() & col("end_time").isNotNull(), "bad_end")
        .when(end < start, "end_before_start")
        .otherwise("ok")
    )
    return requests.withColumns(
        {
            "start_utc": parse_instant(col("start_time"), time_zone),
            "end_utc": parse_instant(col("end_time"), time_zone),
        }
    ).select("request_id", *ENDPOINT, start, end, status.alias("status"))


def requested_chunks(
    normalized_df: DataFrame, indexes: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return one row per 'ok' request and indexed chunk overlapping it, with `source_url`."""
    chunks = overlapping_chunks(unix_millis("start_utc"), unix_millis("end_utc"))
    return (
        normalized_df.filter(col("status") == "ok")
        .join(shuffled(latest_indexes(indexes)), list(ENDPOINT))
        .select(
            "request_id",
            "start_utc",
            "end_utc",
            *ENDPOINT,
            explode(chunks[CHUNK_MS]).alias(CHUNK_MS),
        )
        .withColumn("source_url", chunk_url(base_url))
    )


def build_manifest(
    requests: DataFrame,
    indexes: DataFrame,
    rejects_dir: str,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return the chunks to fetch for each request, writing rejected requests to `rejects_dir`."""
    normalized_df = normalize_requests(requests)
    publish_parquet(normalized_df.filter(col("status") != "ok"), rejects_dir)
    return requested_chunks(normalized_df, indexes, base_url).drop(
        "start_utc", "end_utc"
    )
