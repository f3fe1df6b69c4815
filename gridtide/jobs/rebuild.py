"""Backfill missing measurements from archived payloads without refetching them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    lit,
    zeroifnull,
)

from gridtide.market import STANDARD_PERIOD, Period
from gridtide.operators.joins import shuffled
from gridtide.schemas import CHUNK_MS, SERIES_LABELS, SUM_TYPE
from gridtide.sources.documents import (
    HTTP_OK,
    is_valid,
    pack_pairs,
    filter_pairs_by_period,
    parse_documents,
)
from gridtide.store.market_store import Store
from gridtide.store.scratch import short_lived_scratch, stage

# Deduplication order for pairs with the same timestamp: earliest chunk, then import, then position.
REPLAY_ORDER = (CHUNK_MS, "raw_import_id", "pair_index")


@short_lived_scratch()
def rebuild_measurements(store: Store, period: Period = STANDARD_PERIOD) -> DataFrame:
    """Insert the archived pairs in `period` whose endpoint and timestamp are not yet stored.

    Restores a lost table or fills gaps in an incomplete one. The job is idempotent and does not
    modify the archive. Malformed payloads are reported and skipped.

    Returns:
        One row per raw import with its `is_valid` flag, its number of timestamped pairs, and the
        row count, null count and sum of the measurements that reference it after the rebuild.
    """
    payloads = store.raw_imports.read().select(
        col("id").alias("raw_import_id"),
        *SERIES_LABELS,
        CHUNK_MS,
        lit(HTTP_OK).alias("http_status"),
        col("raw_payload").alias("body"),
    )
    parsed = stage(
        pack_pairs(parse_documents(payloads)).select(
            "raw_import_id",
            *SERIES_LABELS,
            CHUNK_MS,
            "pairs",
            is_valid().alias("is_valid"),
            zeroifnull(array_size("pairs")).cast("long").alias("pair_count"),
        )
    )
    period_pairs = filter_pairs_by_period(parsed.drop("is_valid", "pair_count"), period)
    store.insert_measurements(period_pairs, REPLAY_ORDER)

    import_stats = (
        store.measurements.read()
        .groupBy("raw_import_id")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            F.sum("value").cast(SUM_TYPE).alias("value_sum"),
        )
    )
    report = (
        parsed.select("raw_import_id", "is_valid", "pair_count")
        .join(shuffled(import_stats), "raw_import_id", "left")
        .fillna(0, ["row_count", "null_count"])
    )
    return store.log("replayed_imports", report)
