"""Download indexes and chunks from a remote source in parallel on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, lit, struct, when

from gridtide.functions import addresses
from gridtide.functions.json_bodies import is_object_with_key
from gridtide.operators.ranks import with_row_number
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.operators.unions import union_all
from gridtide.schemas import CHUNK_KEY, CHUNK_MS, ENDPOINT
from gridtide.sources.documents import HTTP_OK
from gridtide.sources.indexes import parse_chunk_starts
from gridtide.sources.requests import requested_chunks
from gridtide.sources.transports import (
    Transport,
    fetch_with_timeout,
    http_transport,
    mirror_transport,
)
from gridtide.store.folders import qualify_path
from gridtide.store.scratch import stage

register_pickle_by_value(__name__)

TIMEOUT_SECONDS = 20.0
# Maximum number of response bodies a task buffers before yielding a batch.
_BODIES_PER_BATCH = 256


@dataclass(frozen=True)
class RemoteSource:
    """A download source that makes at most `tasks * connections` concurrent requests.

    Each URL is requested once, with a total timeout of `timeout` seconds that applies even if data
    is still arriving. A failed request does not abort the others: it produces a row with the error
    status, or a null status if no complete response was received. The load jobs log and skip these
    rows. Results are staged, so reading them again does not repeat the download.
    """

    base_url: str = addresses.DEFAULT_BASE_URL
    transport: Transport = http_transport
    timeout: float = TIMEOUT_SECONDS
    tasks: int | None = None
    connections: int = 4

    def fetch_indexes(self, endpoints: DataFrame) -> DataFrame:
        """Download each endpoint's index as a `chunk_indexes` row. Failures have a null body."""
        keys_df = with_row_number(
            endpoints.select(*ENDPOINT).distinct(), ENDPOINT, "index_id"
        )
        responses = self._download(keys_df, addresses.index_url)
        return responses.withColumn(
            "body", when(col("http_status") == HTTP_OK, col("body"))
        )

    def fetch_chunks(self, chunks: DataFrame) -> DataFrame:
        """Download chunks as `chunk_documents` rows, numbered in time order per endpoint."""
        keys_df = with_row_number(
            chunks.select(*CHUNK_KEY).distinct(), CHUNK_KEY, "fetch_id"
        )
        return self._download(keys_df, addresses.chunk_url)

    def fetch_requested(self, normalized_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Download the indexes for requests with status 'ok', then the chunks they need."""
        indexes = self.fetch_indexes(normalized_df.filter(col("status") == "ok"))
        return indexes, self.fetch_chunks(requested_chunks(normalized_df, indexes))

    def report(self, indexes: DataFrame, documents: DataFrame) -> DataFrame:
        """Return one row per index or chunk, with outcome 'fetch_failed', 'unreadable' or 'ok'."""
        body = col("body")
        succeeded = col("http_status").eqNullSafe(HTTP_OK)
        has_series = is_object_with_key(body, "series")
        fetch_specs = (
            (
                "index",
                indexes,
                addresses.index_url,
                isnotnull(parse_chunk_starts(body)),
            ),
            ("chunk", documents, addresses.chunk_url, has_series),
        )
        fetches = union_all(
            df.withColumns(
                {
                    "kind": lit(kind),
                    "source_url": build_url(self.base_url),
                    "is_readable": readable,
                }
            )
            for kind, df, build_url, readable in fetch_specs
        )
        outcome = when(~succeeded, "fetch_failed").when(
            ~col("is_readable"), "unreadable"
        )
        return fetches.select(
            *ENDPOINT,
            "kind",
            CHUNK_MS,
            "source_url",
            "http_status",
            outcome.otherwise("ok").alias("outcome"),
            when(succeeded, length(body)).cast("long").alias("payload_length"),
        )

    def _download(
        self, keys_df: DataFrame, build_url: Callable[[str], Column]
    ) -> DataFrame:
        transport = self.transport
        timeout = self.timeout
        connections = self.connections
        # Executors would resolve a path without a scheme against their local disk.
        is_mirror = transport is mirror_transport
        url = build_url(
            qualify_path(keys_df.sparkSession, self.base_url)
            if is_mirror
            else self.base_url
        )
        urls_df = (
            keys_df.withColumn("wanted", struct(*keys_df.columns))
            .withColumns(addresses.encode_endpoint_columns())
            .select("wanted.*", url.alias("url"))
            .repartition(
                self.tasks or keys_df.sparkSession.sparkContext.defaultParallelism,
                "url",
            )
        )
        return stage(
            urls_df.mapInArrow(
                lambda batches: _fetch_all(batches, transport, timeout, connections),
                f"{keys_df.schema.toDDL()}, fetched_at timestamp, http_status int, body string",
            )
        )


def _fetch_all(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    timeout: float,
    connections: int,
) -> Iterator[pa.RecordBatch]:
    def fetch(url: str) -> tuple[datetime, int | None, str | None]:
        try:
            status, content = fetch_with_timeout(transport, url, timeout)
        except (OSError, HTTPException):
            return datetime.now(timezone.utc), None, None
        return datetime.now(timezone.utc), status, content.decode(errors="replace")

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BODIES_PER_BATCH):
                sub_batch = batch.slice(offset, _BODIES_PER_BATCH)
                timestamps, statuses, bodies = zip(
                    *pool.map(fetch, sub_batch["url"].to_pylist())
                )
                yield (
                    sub_batch.drop_columns("url")
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
                    )
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                )
