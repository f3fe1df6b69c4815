"""Analysis and load parameters: market zones, time zone, price threshold, resolution and period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gridtide.functions import clock
from gridtide.schemas import TIME

BERLIN = "Europe/Berlin"
PRICE = "day_ahead_price"
MINIMUM_RUNTIMES = (1, 2, 4, 6)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Resolution:
    """A value of the `resolution` column and the interval between consecutive observations."""

    name: str
    step: timedelta


HOURLY = Resolution("hour", clock.HOUR)
QUARTER_HOURLY = Resolution("quarterhour", timedelta(minutes=15))


@dataclass(frozen=True)
class Market:
    """The scope of an analysis and its time zone and price settings.

    Attributes:
        regions: Market zones to analyse; None means all.
        time_zone: The time zone that defines local days, months and years.
        threshold: A price strictly below this value counts as negative.
        holiday_regions: A holiday in any of these regions is a holiday for the market.
        unchecked_series: Series that the quality checks skip, such as retired plant types.
    """

    regions: tuple[str, ...] | None = None
    time_zone: str = BERLIN
    threshold: Decimal | int = 0
    holiday_regions: tuple[str, ...] = ("DE", "LU")
    unchecked_series: tuple[str, ...] = ("nuclear_generation",)

    def covers(self, resolution: Resolution | None = None) -> Column:
        """Return whether a row matches the market's zones and, if given, `resolution`."""
        in_zone = (
            lit(True) if self.regions is None else col("region").isin(*self.regions)
        )
        return (
            in_zone
            if resolution is None
            else in_zone & (col("resolution") == resolution.name)
        )

    def is_checked(self) -> Column:
        """Return whether the quality checks apply to a row's series."""
        return ~col("series_name").isin(*self.unchecked_series)

    def is_negative(self, price: Column | str = PRICE) -> Column:
        """Return whether a price is strictly below the threshold; null for a null price."""
        return (col(price) if isinstance(price, str) else price) < lit(self.threshold)

    def price_group(self) -> Column:
        """Label an hour that has a price as 'negative_price' or 'non_negative_price'."""
        group = when(self.is_negative(), "negative_price").otherwise(
            "non_negative_price"
        )
        return group.alias("price_group")

    def date(self, timestamp: Column | str = TIME) -> Column:
        """Return the local date of a timestamp."""
        return clock.local_date(timestamp, self.time_zone).alias("local_date")

    def hour(self, timestamp: Column | str = TIME) -> Column:
        """Return the local hour of day of a timestamp."""
        return clock.local_hour(timestamp, self.time_zone).alias("local_hour")

    def month(self, timestamp: Column | str = TIME) -> Column:
        """Return the local month of a timestamp."""
        return F.month(self.date(timestamp)).alias("month")

    def year(self, timestamp: Column | str = TIME) -> Column:
        """Return the local calendar year of a timestamp."""
        return F.year(self.date(timestamp)).alias("year")


DEFAULT_MARKET = Market()


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. Naive datetimes are interpreted in `time_zone`."""

    start: datetime
    end: datetime | None = None
    time_zone: str = BERLIN

    def __post_init__(self) -> None:
        if self.end_ms is not None and self.end_ms < self.start_ms:
            raise ValueError(
                f"The period ends ({self.end}) before it starts ({self.start})"
            )

    @property
    def start_ms(self) -> int:
        """The start in epoch milliseconds."""
        return self._epoch_ms(self.start)

    @property
    def end_ms(self) -> int | None:
        """The end in epoch milliseconds, or None if the period is open-ended."""
        return None if self.end is None else self._epoch_ms(self.end)

    def contains(self, epoch_ms: Column | str) -> Column:
        """Return whether `epoch_ms` is within the period. Supports Parquet predicate pushdown."""
        time_col = col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
        start_filter = time_col >= self.start_ms
        return (
            start_filter
            if self.end is None
            else start_filter & (time_col <= self.end_ms)
        )

    def _epoch_ms(self, dt: datetime) -> int:
        aware_dt = dt.replace(tzinfo=dt.tzinfo or ZoneInfo(self.time_zone))
        return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


STANDARD_PERIOD = Period(datetime(2022, 1, 1), datetime(2025, 12, 31, 23))
