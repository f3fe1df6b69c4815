"""Measurement version history (SCD Type 2) for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from gridtide.functions.numbers import stored_value
from gridtide.operators.dedupe import first_per_key
from gridtide.operators.footprint import Footprint
from gridtide.operators.joins import shuffled, sized
from gridtide.operators.ranks import with_position
from gridtide.operators.unions import union_all
from gridtide.schemas import ENDPOINT, MEASUREMENT_KEY, TIME_MS
from gridtide.store.scratch import stage

# Skew threshold: keys with more arrivals than this are split across tasks, with identical results.
MAX_WINDOW_ROWS = 100_000

_KEY = list(MEASUREMENT_KEY)
_HISTORY_COLUMNS = (
    *ENDPOINT,
    TIME_MS,
    "version",
    "value",
    "arrival_id",
    "valid_from",
    "valid_to",
)


def build_version_history(
    feed: DataFrame, measurements: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Build the version history for each key in the feed, starting with any stored value.

    Consecutive equal values collapse into one row, and `version` is 1-based. `valid_from` is when
    the version's first arrival was received, or null for a stored value. `valid_to` is the next
    version's `valid_from`, or null for the current version.
    """
    arrivals = feed.select(
        *_KEY,
        stored_value(col("value")).alias("value"),
        "arrival_id",
        col("received_at").alias("valid_from"),
    )
    key_counts = stage(arrivals.groupBy(*_KEY).count())
    pruned_measurements = Footprint.of(key_counts, ENDPOINT, TIME_MS).narrow(
        measurements, TIME_MS
    )
    stored_values = first_per_key(
        pruned_measurements.select(*_KEY, "id", "value"), _KEY, ["id"]
    ).drop("id")
    records = union_all(
        [arrivals, stored_values.join(shuffled(key_counts), _KEY, "left_semi")]
    )

    hot_keys = key_counts.filter(col("count") > max_window_rows)
    if not (hot_key_count := hot_keys.count()):
        return _build_versions_windowed(records)
    regular_df, skewed_df = (
        records.join(sized(hot_keys, hot_key_count), _KEY, how)
        for how in ("anti", "semi")
    )
    return _build_versions_windowed(regular_df).unionByName(
        _build_versions_distributed(skewed_df)
    )


def _build_versions_windowed(records: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_KEY).orderBy("arrival_id")
    value_struct = struct("value")
    return (
        records.withColumn(
            "is_repeat", value_struct.eqNullSafe(lag(value_struct).over(window_spec))
        )
        .filter(~col("is_repeat"))
        .withColumn("version", row_number().over(window_spec).cast("long"))
        .withColumn("valid_to", lead("valid_from").over(window_spec))
        .select(*_HISTORY_COLUMNS)
    )


def _build_versions_distributed(records: DataFrame) -> DataFrame:
    position = col("position")
    join_keys = [*_KEY, "position"]
    ranked_df = with_position(records, _KEY, ["arrival_id"]).withColumn(
        "held", struct("value")
    )
    lagged_df = shuffled(ranked_df.withColumn("position", position + 1))
    changes = ranked_df.join(lagged_df, [*join_keys, "held"], "left_anti").select(
        records.columns
    )
    versions = with_position(changes, _KEY, ["arrival_id"])
    next_versions = versions.select(*_KEY, position - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    return (
        versions.join(shuffled(next_versions), join_keys, "left")
        .withColumn("version", position + 1)
        .select(*_HISTORY_COLUMNS)
    )
