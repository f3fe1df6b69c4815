"""An incrementally maintained table of negative-price events.

A new price can only affect events within an hour of it. An update recomputes the days around the
new prices, extended to fully cover any stored event that overlaps them, and merges the diff.
Each event is stored once per day it spans, so overlapping events are found without a full scan.
The cost scales with the new data, and the result is identical to a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis

from gridtide.analysis.events import find_price_events
from gridtide.analysis.hours import get_prices
from gridtide.functions.clock import (
    DAY,
    HOUR,
    explode_time_buckets,
    to_millis,
    shift_timestamp,
)
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.changes import diff_by_key
from gridtide.operators.footprint import Footprint
from gridtide.operators.joins import sized
from gridtide.schemas import SUM_TYPE, TIME, VALUE_TYPE
from gridtide.store.market_store import Store
from gridtide.store.scratch import stage
from gridtide.store.tables import KeyedTable

EVENT_KEY = ("region", "event_start_utc")
_EVENT_SCHEMA = (
    "region string, event_start_utc timestamp, event_end_utc_exclusive timestamp, "
    f"duration_hours bigint, min_day_ahead_price {VALUE_TYPE}, price_integral {SUM_TYPE}"
)


class EventTable:
    """The output of `analysis.events.find_price_events`, materialised under one folder."""

    def __init__(
        self, spark: SparkSession, root: str, market: Market = DEFAULT_MARKET
    ) -> None:
        schema = f"{_EVENT_SCHEMA}, day_ms bigint"
        keys = ("day_ms", *EVENT_KEY)
        self.days = KeyedTable(spark, root, schema, keys, time_ms="day_ms")
        self.market = market

    @property
    def bookmark(self) -> int | None:
        """The last processed version of the measurements, if the table is synced from a store."""
        return self.days.log.state.bookmark

    def read(self) -> DataFrame:
        """Return all events, one row per event."""
        is_first_day = col("day_ms") <= unix_millis("event_start_utc")
        return self.days.read().filter(is_first_day).drop("day_ms")

    def compact(self) -> None:
        """Rewrite the table to remove obsolete rows."""
        self.days.compact()

    def rebuild(
        self, measurements: DataFrame, bookmark: int | None = None
    ) -> DataFrame:
        """Recompute all events and return the changes in `operators.changes.diff_by_key` format."""
        return self._apply(self.read(), self._events_in(measurements), bookmark)

    def update(
        self,
        changed_hours: DataFrame,
        read_measurements: Callable[[Footprint], DataFrame],
        bookmark: int | None = None,
    ) -> DataFrame:
        """Recompute the events around the changed hours and return the changes.

        Args:
            changed_hours: The region and time of every price that may have changed.
            read_measurements: Returns the current measurements for the given regions and days.
            bookmark: The version of the measurements to record as processed.
        """
        day_buckets = explode_time_buckets(
            shift_timestamp(TIME, -HOUR), shift_timestamp(TIME, HOUR), DAY
        )
        dirty_days = stage(
            changed_hours.select("region", day_buckets.alias("day")).distinct()
        )
        old = stage(
            self.days.read(_build_footprint(dirty_days)).drop("day_ms").distinct()
        )
        footprint = _build_footprint(
            dirty_days.unionByName(old.select("region", _explode_event_days()))
        )
        # Drop events that don't overlap a dirty day, as they may be truncated at the read boundary.
        new = _filter_events_overlapping_days(
            self._events_in(read_measurements(footprint)), dirty_days
        )
        return self._apply(old, new, bookmark)

    def _events_in(self, measurements: DataFrame) -> DataFrame:
        return find_price_events(get_prices(measurements, self.market), self.market)

    def _apply(self, old: DataFrame, new: DataFrame, bookmark: int | None) -> DataFrame:
        changes = stage(diff_by_key(old, new, EVENT_KEY))
        old_daily_rows, new_daily_rows = (
            _days_to_millis(
                changes.select(*EVENT_KEY, f"{side}.*").select(
                    "*", _explode_event_days()
                )
            )
            for side in ("old", "new")
        )
        self.days.merge(
            diff_by_key(old_daily_rows, new_daily_rows, self.days.keys), bookmark
        )
        return changes


def get_event_table(store: Store, market: Market = DEFAULT_MARKET) -> EventTable:
    """Return the event table stored alongside a store's measurements."""
    return EventTable(store.spark, f"{store.root}/price_events", market)


def refresh_events(store: Store, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Update a store's event table with all measurement changes since the last refresh.

    Only the first refresh does a full build. A retraction recomputes the weeks with deleted rows,
    and a compaction triggers no recomputation.

    Returns:
        The 'added', 'changed' or 'removed' events, with old and new duration and price integral.
    """
    table = get_event_table(store, market)
    current_version = store.measurements.state.version
    pending = store.measurements.changes_since(table.bookmark)
    if pending is None:
        changes = table.rebuild(store.measurements.read(), current_version)
    else:
        stale_days = table.days.read(pending.thinned).select(
            "region", timestamp_millis("day_ms")
        )
        changed_hours = (
            get_prices(pending.rows, market).select("region", TIME).union(stale_days)
        )
        changes = table.update(changed_hours, store.measurements.read, current_version)
    return changes.select(
        *EVENT_KEY,
        "change_type",
        *(
            col(side)[measure].alias(f"{side}_{measure}")
            for measure in ("duration_hours", "price_integral")
            for side in ("old", "new")
        ),
    )


def _days_to_millis(days: DataFrame) -> DataFrame:
    return days.withColumn("day_ms", col("day") * to_millis(DAY)).drop("day")


def _build_footprint(days: DataFrame) -> Footprint:
    return Footprint.of(_days_to_millis(days), ["region"], "day_ms")


def _explode_event_days() -> Column:
    last_hour = shift_timestamp("event_end_utc_exclusive", -HOUR)
    return explode_time_buckets("event_start_utc", last_hour, DAY).alias("day")


def _filter_events_overlapping_days(events: DataFrame, days: DataFrame) -> DataFrame:
    return (
        events.select("*", _explode_event_days())
        .join(sized(days), ["region", "day"], "left_semi")
        .select(events.columns)
        .distinct()
    )
