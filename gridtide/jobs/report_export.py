"""Export the datasets for all eleven standard charts in one run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from gridtide.analysis import reports
from gridtide.analysis.events import find_price_events
from gridtide.analysis.hours import get_prices_with_forecasts
from gridtide.functions import labels
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.unions import union_all
from gridtide.sources.csv_exports import publish_csv
from gridtide.store.scratch import stage

# Each report ends in a few small stages that would underutilize the cluster if run sequentially.
MAX_CONCURRENT_REPORTS = 4

# Report column -> (label column name, formatter).
_LABEL_FORMATTERS = {
    "negative_price_share_pct": ("label", labels.percent_label),
    "share": ("label", labels.share_label),
    "median_event_duration_hours": ("label", labels.hours_label),
    "minimum_runtime_hours": ("minimum_runtime_label", labels.runtime_label),
}


def export_all(
    measurements: DataFrame,
    holidays: DataFrame,
    output_dir: str,
    market: Market = DEFAULT_MARKET,
    with_labels: bool = False,
) -> DataFrame:
    """Write each report as sorted CSV to its own directory, overwriting the previous export.

    The measurements are read once, so all reports use the same snapshot of the store.

    Returns:
        One row per `report_name` with the `row_count` read back from its output directory.
    """
    builders = _report_builders(measurements, holidays, market)

    @inheritable_thread_target(measurements.sparkSession)
    def export_report(name: str) -> DataFrame:
        report = builders[name]()
        written = publish_csv(
            add_labels(report) if with_labels else report, f"{output_dir}/{name}"
        )
        return written.agg(
            lit(name).alias("report_name"), count("*").alias("row_count")
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        return union_all(pool.map(export_report, builders))


def add_labels(report: DataFrame) -> DataFrame:
    """Add formatted label columns, such as '12.3%' or '4.5 h', for chart annotations."""
    for column, (label_column, formatter) in _LABEL_FORMATTERS.items():
        if column in report.columns:
            report = report.withColumn(label_column, formatter(col(column)))
    return report


def _report_builders(
    measurements: DataFrame, holidays: DataFrame, market: Market
) -> dict[str, Callable[[], DataFrame]]:
    hours = stage(get_prices_with_forecasts(measurements, market))
    events = stage(find_price_events(hours, market))
    return {
        "residual_load_box_stats": lambda: reports.load_box_stats(hours, market),
        "negative_share_by_residual_load_decile": (
            lambda: reports.share_by_load_decile(hours, market)
        ),
        "negative_hours_per_year": lambda: reports.negative_hours_per_year(
            hours, market
        ),
        "month_hour_matrix": lambda: reports.month_hour_matrix(hours, market),
        "negative_share_by_calendar_type": (
            lambda: reports.share_by_calendar_type(hours, holidays, market)
        ),
        "wind_solar_share_by_year": lambda: reports.wind_solar_shares(hours, market),
        "negative_hours_and_events_by_year": (
            lambda: reports.hours_and_events_by_year(hours, events, market)
        ),
        "event_duration_distribution": lambda: reports.duration_distribution(events),
        "yearly_event_duration_summary": lambda: reports.yearly_durations(
            events, market
        ),
        "event_duration_vs_price_integral": (
            lambda: reports.duration_vs_price_integral(hours, market)
        ),
        "usable_events_by_runtime_year": lambda: reports.count_usable_events(
            events, market
        ),
    }
