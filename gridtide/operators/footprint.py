"""Data skipping: read only the part of a large table affected by an incoming batch or a delete."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from gridtide.functions.clock import DAY, WEEK, to_millis
from gridtide.functions.numbers import floor_div
from gridtide.operators import bitmaps
from gridtide.operators.joins import fits_broadcast, sized
from gridtide.store.scratch import stage_observed

# Limit pushed-down range predicates, since each is evaluated for every scanned row.
MAX_PUSHED_RANGES = 8
_DAY_MS = to_millis(DAY)
# Week 0 starts on the Monday three days before the epoch.
_FIRST_MONDAY = -3


def week_of(epoch_ms: Column) -> Column:
    """Return the week index of a timestamp, or 0 if null. Weeks start on Monday 00:00 UTC."""
    return zeroifnull(floor_div(epoch_ms - _FIRST_MONDAY * _DAY_MS, to_millis(WEEK)))


def week_start(week: Column) -> Column:
    """Return the start of a `week_of` week in epoch milliseconds."""
    return week.cast("long") * to_millis(WEEK) + _FIRST_MONDAY * _DAY_MS


@dataclass(frozen=True)
class Weeks:
    """A set of whole weeks, across all keys."""

    weeks: frozenset[int]

    @classmethod
    def of_days(cls, days: Iterable[int]) -> Weeks:
        """Return the weeks that contain the given epoch days."""
        return cls(frozenset(map(_week_of_day, days)))

    def __bool__(self) -> bool:
        return bool(self.weeks)

    def contain(self, epoch_ms: Column) -> Column:
        """Check whether a timestamp falls in one of these weeks."""
        return week_of(epoch_ms).isin(*self.weeks)

    def with_neighbours(self) -> Weeks:
        """Return these weeks plus adjacent ones, as a local day can cross a UTC week boundary."""
        return Weeks(
            frozenset(week + offset for week in self.weeks for offset in (-1, 0, 1))
        )

    def select(self, table: DataFrame, time_ms_col: str) -> DataFrame:
        """Filter `table` to these weeks, skipping row groups outside the pushed-down ranges."""
        epoch_ms = col(time_ms_col)
        mondays = (7 * week + _FIRST_MONDAY for week in self.weeks)
        in_range = _in_day_ranges(
            epoch_ms, _coalesce_ranges((day, day + 6) for day in mondays)
        )
        return table.filter((in_range | epoch_ms.isNull()) & self.contain(epoch_ms))


@dataclass(frozen=True)
class Footprint:
    """The keys and UTC days affected by a batch, with the weeks and day ranges that cover them.

    Days are packed into 64-bit bitmaps, so even a large batch's footprint can usually be broadcast.
    """

    keys: tuple[str, ...]
    days: DataFrame
    day_rows: int
    batch_rows: int
    weeks: frozenset[int]
    day_ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, batch: DataFrame, keys: Sequence[str], time_ms_col: str) -> Footprint:
        """Compute a batch's footprint in one pass. Only the distinct day ranges are collected."""
        day = floor_div(col(time_ms_col), _DAY_MS)
        aggs = (
            F.min(day).alias("first"),
            F.max(day).alias("last"),
            count("*").alias("rows"),
        )
        packed, metrics = stage_observed(
            bitmaps.pack(batch, keys, day, 1, *aggs),
            day_rows=count("*"),
            batch_rows=zeroifnull(F.sum("rows")),
            stretches=collect_set(when(isnotnull("word"), array("first", "last"))),
        )
        day_ranges = metrics.pop("stretches")
        week_ranges = {tuple(map(_week_of_day, day_range)) for day_range in day_ranges}
        return cls(
            keys=tuple(keys),
            days=packed.select("word", *keys, "bits"),
            weeks=frozenset(
                week for first, last in week_ranges for week in range(first, last + 1)
            ),
            day_ranges=_coalesce_ranges(day_ranges),
            **metrics,
        )

    @property
    def is_small(self) -> bool:
        """Whether the footprint can be broadcast, so that `select` avoids a shuffle."""
        return fits_broadcast(self.day_rows)

    def select(self, table: DataFrame, time_ms_col: str) -> DataFrame:
        """Filter `table` to affected keys and days, skipping row groups outside `day_ranges`."""
        day = floor_div(col(time_ms_col), _DAY_MS)
        return (
            table.filter(_in_day_ranges(col(time_ms_col), self.day_ranges))
            .withColumn("word", bitmaps.word_index(day))
            .join(sized(self.days, self.day_rows), ["word", *self.keys])
            .filter(bitmaps.is_set(col("bits"), day))
            .select(table.columns)
        )

    def narrow(self, table: DataFrame, time_ms_col: str) -> DataFrame:
        """Prefilter `table` for a later join without a shuffle; may keep more than `select`."""
        if self.is_small:
            return self.select(table, time_ms_col)
        return table.filter(_in_day_ranges(col(time_ms_col), self.day_ranges))


def _week_of_day(day: int) -> int:
    return (day - _FIRST_MONDAY) // 7


def _in_day_ranges(epoch_ms: Column, day_ranges: Iterable[tuple[int, int]]) -> Column:
    predicates = (
        epoch_ms.between(first * _DAY_MS, (last + 1) * _DAY_MS - 1)
        for first, last in day_ranges
    )
    return reduce(or_, predicates, lit(False))


def _coalesce_ranges(ranges: Iterable[Sequence[int]]) -> tuple[tuple[int, int], ...]:
    """Merge day ranges into at most `MAX_PUSHED_RANGES`, preserving only the widest gaps."""
    ranges = sorted(ranges)
    if not ranges:
        return ()
    starts = [first for first, _ in ranges]
    ends = [*accumulate((last for _, last in ranges), max)]
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PUSHED_RANGES - 1]
    bounds = sorted([starts[0], ends[-1], *(day for gap in widest_gaps for day in gap)])
    return tuple(zip(bounds[::2], bounds[1::2]))
