"""Streaming ingestion of JSON chunks into a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from gridtide.functions.addresses import DEFAULT_BASE_URL
from gridtide.jobs.series_load import PAIR_ORDER, archive_for_loading, parse_for_loading
from gridtide.operators.dedupe import first_per_key
from gridtide.operators.footprint import Weeks, week_of
from gridtide.operators.joins import shuffled
from gridtide.schemas import SERIES_LABELS, STREAMED_FETCH, TIME_MS
from gridtide.sources.catalog import label_series, select_series
from gridtide.sources.documents import build_archive_records, unpack_pairs
from gridtide.store.folders import VersionedFolder
from gridtide.store.market_store import Store
from gridtide.store.scratch import stage_observed
from gridtide.store.tables import StoredTable
from gridtide.streaming.base import StreamJob


class ChunkIngest(StreamJob):
    """Archives the documents of the active series, inserts their pairs and logs invalid ones.

    Reuses the batch load's idempotent steps. Files may arrive out of order, so an earlier fetch
    replaces the payload and rows that this stream wrote from a later one. Data written by a batch
    load is never overwritten.
    """

    source_table = "chunk_documents"

    def __init__(
        self, store: Store, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL
    ) -> None:
        super().__init__(store.spark, f"{store.root}/chunk_stream")
        self.store = store
        self.series = select_series(catalog)
        self.base_url = base_url
        self._progress = VersionedFolder(store.spark, f"{self.folder}/progress")

    def process(self, batch_df: DataFrame) -> None:
        parsed_df = parse_for_loading(self.store, label_series(batch_df, self.series))
        records = _with_stream_origin(build_archive_records(parsed_df, self.base_url))
        is_in_order = self._note_progress(parsed_df)
        loadable_df = _with_stream_origin(
            archive_for_loading(self.store, parsed_df, records)
        )
        if not is_in_order:
            _replace_superseded_rows(self.store.raw_imports, records, ["fetch_id"])
            _replace_superseded_rows(
                self.store.measurements, unpack_pairs(loadable_df), PAIR_ORDER
            )
        self.store.insert_measurements(loadable_df, PAIR_ORDER)

    def result(self) -> DataFrame:
        return self.store.measurements.read().select(
            *SERIES_LABELS, TIME_MS, "value", "fetch_id"
        )

    def _note_progress(self, fetches: DataFrame) -> bool:
        """Advance the fetch id high-water mark and return whether all ids exceed the previous one.

        Must be called before any data is written.
        """
        min_id, max_id = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        if max_id is None:
            return True
        high_water_mark = (self._progress.manifest() or {}).get("fetch_id", min_id - 1)
        if max_id > high_water_mark:
            self._progress.commit(self._progress.next_version(), {"fetch_id": max_id})
        return min_id > high_water_mark


def _with_stream_origin(df: DataFrame) -> DataFrame:
    null_request_id = lit(None).cast("long")
    return df.withColumns(
        {STREAMED_FETCH: col("fetch_id"), "request_id": null_request_id}
    )


def _replace_superseded_rows(
    table: StoredTable, incoming_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Replace rows this stream wrote with incoming rows from an earlier fetch, preserving ids."""
    join_keys = list(table.key)
    footprint = table.footprint_of(incoming_df)
    stored_df = table.read_around(footprint).select(
        *join_keys, "id", col(STREAMED_FETCH).alias("held_by")
    )
    replacements, stats = stage_observed(
        first_per_key(incoming_df, join_keys, order_by)
        .join(shuffled(stored_df), join_keys)
        .filter(col("fetch_id") < col("held_by")),
        weeks=collect_set(week_of(col(table.time_ms))),
    )
    if weeks := Weeks(frozenset(stats["weeks"])):
        table.delete(replacements.select("id"), instead=replacements, within=weeks)
