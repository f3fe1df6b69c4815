"""The ten quality and analysis views."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gridtide.analysis import events, features, gaps, quality
from gridtide.market import DEFAULT_MARKET, Market

VIEW_NAMES = (
    "measurement_quality_issues",
    "missing_hourly_measurements",
    "cleaned_measurements",
    "hourly_market_features",
    "hourly_calendar_features",
    "hourly_system_features",
    "hourly_negative_price_features",
    "negative_price_event_hours",
    "negative_price_events",
    "yearly_negative_price_event_summary",
)


@dataclass
class Views:
    """The views over one state of the store. All are lazy: building one runs no job."""

    measurements: DataFrame
    holidays: DataFrame
    market: Market = DEFAULT_MARKET

    @cached_property
    def measurement_quality_issues(self) -> DataFrame:
        """Measurements whose value is missing or impossible."""
        return quality.find_quality_issues(self.measurements, self.market)

    @cached_property
    def missing_hourly_measurements(self) -> DataFrame:
        """Hours within its region's span that a series has no row for."""
        return gaps.find_missing_hours(
            gaps.build_presence_bitmaps(self.measurements, self.market), self.market
        )

    @cached_property
    def cleaned_measurements(self) -> DataFrame:
        """Measurements that have a value."""
        return quality.drop_null_values(self.measurements)

    @cached_property
    def hourly_market_features(self) -> DataFrame:
        """One wide row per region and hour."""
        return features.build_market_features(self.cleaned_measurements, self.market)

    @cached_property
    def hourly_calendar_features(self) -> DataFrame:
        """The wide rows with local time and holidays."""
        return features.add_calendar_features(
            self.hourly_market_features, self.holidays, self.market
        )

    @cached_property
    def hourly_system_features(self) -> DataFrame:
        """The wide rows with residual load, ratios and forecast errors."""
        return features.add_system_features(self.hourly_calendar_features)

    @cached_property
    def hourly_negative_price_features(self) -> DataFrame:
        """The feature rows of the negative hours."""
        return features.build_negative_price_features(
            self.measurements, self.holidays, self.market
        )

    @cached_property
    def negative_price_event_hours(self) -> DataFrame:
        """The negative hours, numbered by event and within it."""
        return events.build_event_hours(self.measurements, self.holidays, self.market)

    @cached_property
    def negative_price_events(self) -> DataFrame:
        """One row per event."""
        return events.summarize_events(self.negative_price_event_hours)

    @cached_property
    def yearly_negative_price_event_summary(self) -> DataFrame:
        """One row per region and year with an event."""
        return events.summarize_events_by_year(self.negative_price_events)


def build_views(
    measurements: DataFrame, holidays: DataFrame, market: Market = DEFAULT_MARKET
) -> dict[str, DataFrame]:
    """All ten views by name."""
    views = Views(measurements, holidays, market)
    return {name: getattr(views, name) for name in VIEW_NAMES}
