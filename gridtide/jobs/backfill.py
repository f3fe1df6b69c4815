"""Backfill the store's missing hours from the chunks that cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gridtide.analysis import gaps
from gridtide.jobs.series_load import PAIR_ORDER, Fetched, archive_selected
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.joins import sized
from gridtide.operators.unions import union_all
from gridtide.schemas import CHUNK_KEY, ENDPOINT, SUM_TYPE, TIME
from gridtide.sources.catalog import label_series
from gridtide.sources.documents import unpack_pairs
from gridtide.store.market_store import Store
from gridtide.store.scratch import stage


def backfill(
    store: Store, fetched: Fetched, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Insert only the measurements that fill a missing hour of a catalogued series.

    Returns:
        One row per endpoint that had a gap, with the missing hour counts before and after, the
        number of chunks covering those hours, and the count and sum of the inserted values.
    """
    bitmaps = _stage_presence_bitmaps(store, market)
    missing_hours = stage(gaps.find_missing_hours(bitmaps, market, ENDPOINT))
    chunks = gaps.find_chunks_to_refetch(
        bitmaps, fetched.indexes, store.raw_imports.read(), market
    )
    chunks = stage(chunks.select(*CHUNK_KEY))
    _, loadable = archive_selected(
        store, label_series(chunks, fetched.catalog), fetched
    )
    new_rows = unpack_pairs(loadable).join(
        sized(missing_hours), [TIME, *ENDPOINT], "left_semi"
    )
    counter_inputs = {
        "missing_before": missing_hours,
        "needed_chunks": chunks,
        "inserted_hours": store.insert_measurements(new_rows, PAIR_ORDER),
        "missing_after": gaps.find_missing_hours(
            _stage_presence_bitmaps(store, market), market, ENDPOINT
        ),
    }
    return (
        union_all(
            df.withColumn("counter", lit(name)) for name, df in counter_inputs.items()
        )
        .groupBy(*ENDPOINT)
        .agg(
            *(count_if(col("counter") == name).alias(name) for name in counter_inputs),
            F.sum("value").cast(SUM_TYPE).alias("inserted_value_sum"),
        )
    )


def _stage_presence_bitmaps(store: Store, market: Market) -> DataFrame:
    return stage(gaps.build_presence_bitmaps(store.measurements.read(), market))
