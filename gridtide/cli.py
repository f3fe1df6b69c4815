"""Load, check and analyse electricity-market time series with Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis.event_audit import audit_events
from gridtide.jobs.backfill import backfill
from gridtide.jobs.event_table import refresh_events
from gridtide.jobs.holiday_load import load_holidays
from gridtide.jobs.rebuild import rebuild_measurements
from gridtide.jobs.refresh import refresh_store
from gridtide.jobs.report_export import export_all
from gridtide.jobs.retraction import reload_retracted, retract
from gridtide.jobs.series_load import Fetched, load_feed, load_period, load_requests
from gridtide.market import BERLIN, STANDARD_PERIOD, Market, Period
from gridtide.plans import all_plans
from gridtide.session import build_session
from gridtide.sources import holiday_rules
from gridtide.sources.catalog import (
    endpoints_of,
    german_market_catalog,
    require_series,
    select_series,
)
from gridtide.sources.holiday_files import export_holidays, read_holiday_files
from gridtide.sources.remote import RemoteSource
from gridtide.sources.tables import (
    current_table,
    read_table,
    read_tables,
    stored_table,
    stream_table,
    table_location,
)
from gridtide.store.folders import exists, publish_parquet
from gridtide.store.market_store import Store
from gridtide.streaming.chunk_ingest import ChunkIngest
from gridtide.streaming.daily_prices import DailyPriceSummary
from gridtide.streaming.feed_analysis import (
    ForecastErrors,
    HourlyResidualLoad,
    NegativePriceEvents,
)
from gridtide.streaming.feed_health import FeedGaps, FeedMonitor

DEFAULT_REGION = "DE-LU"
FEED_JOBS = {
    "monitor": FeedMonitor,
    "gaps": FeedGaps,
    "residual-load": HourlyResidualLoad,
    "forecast-errors": ForecastErrors,
    "events": NegativePriceEvents,
}

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, show the first result rows and optionally save the full result."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name}: {plan.__doc__}")
        return
    logging.basicConfig()
    logging.getLogger("gridtide").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if args.save is not None:
        result = publish_parquet(result, args.save)
    result.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a folder of tables or a store."""
    plan = all_plans()[args.query]
    if args.keep is None:
        return plan(spark, args.data)
    if "keep_in" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.query} leaves nothing to keep but its result; use --save"
        )
    return plan(spark, args.data, args.keep)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load holidays and all active series, and report the row count of each view."""
    files = _read_holiday_files(spark, args)
    fetched = _get_fetched_data(spark, args)
    return refresh_store(
        _open_store(spark, args),
        files,
        fetched,
        _period_from_args(args),
        _market_from_args(args),
    )


def _load_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the named series for a period."""
    fetched = _get_fetched_data(spark, args, args.series)
    require_series(fetched.catalog, args.series)
    return load_period(
        _open_store(spark, args), fetched, _period_from_args(args), args.series
    )


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the load requests in the data folder."""
    requests = read_table(spark, args.data, "load_requests")
    return load_requests(
        _open_store(spark, args), Fetched.from_tables(spark, args.data), requests
    )


def _load_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new rows from the measurement feed in the data folder."""
    return load_feed(
        _open_store(spark, args), read_table(spark, args.data, "measurement_feed")
    )


def _load_holidays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load holiday CSV files."""
    files = _read_holiday_files(spark, args)
    return load_holidays(
        _open_store(spark, args), files, args.strict, args.date_format
    ).outcomes


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the store's missing hours from the fetched chunks in the data folder."""
    return backfill(_open_store(spark, args), Fetched.from_tables(spark, args.data))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the stored tables by merging small files and purging deleted rows."""
    rows = [
        (name, *counts) for name, counts in _open_store(spark, args).compact().items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, files_before long, files_after long"
    )


def _retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the raw imports listed as retracted in the data folder, and their measurements."""
    return retract(
        _open_store(spark, args), read_table(spark, args.data, "import_retractions")
    )


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete retracted raw imports and reload their chunks from the latest valid fetch."""
    table_names = ("import_retractions", "chunk_documents", "series_catalog")
    tables = read_tables(spark, args.data, *table_names)
    return reload_retracted(_open_store(spark, args), *tables, _period_from_args(args))


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover missing measurements from the store's archived payloads."""
    return rebuild_measurements(_open_store(spark, args), _period_from_args(args))


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which events may be truncated by missing prices or based on invalid data."""
    _open_store(spark, args).publish_views(_market_from_args(args))
    return audit_events(spark)


def _refresh_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored event table and show what changed."""
    return refresh_events(_open_store(spark, args))


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or indefinitely with --every."""
    if args.job == "chunks":
        job = ChunkIngest(
            Store(spark, args.folder), read_table(spark, args.data, "series_catalog")
        )
    elif args.job == "daily-prices":
        job = DailyPriceSummary(
            spark, args.folder, current_table(spark, args.data, "holidays")
        )
    else:
        job = FEED_JOBS[args.job](spark, args.folder)
    if args.compact:
        job.compact()
    if (source_table := stored_table(spark, args.data, job.source_table)) is None:
        job.start(
            stream_table(spark, args.data, job.source_table), args.every
        ).awaitTermination()
    elif args.every is None:
        job.sync(source_table)
    else:
        job.follow(source_table, args.every).awaitTermination()
    return job.result()


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eleven standard reports as CSV."""
    store = _open_store(spark, args)
    tables = store.measurements.read(), store.holidays.read()
    return export_all(*tables, args.folder, _market_from_args(args), args.labels)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the stored tables and views."""
    _open_store(spark, args).publish_views(_market_from_args(args))
    return spark.sql(args.statement)


def _write_calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the German and Luxembourg holidays as a CSV file for loading."""
    rules = holiday_rules.de_lu_rules(spark)
    holidays = holiday_rules.expand_rules(rules, args.first_year, args.last_year)
    return export_holidays(holidays, args.folder)


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.seed)


def _market_from_args(args: Namespace) -> Market:
    return Market(args.region and tuple(args.region), args.time_zone, args.threshold)


def _period_from_args(args: Namespace) -> Period:
    if args.start is None:
        return Period(
            STANDARD_PERIOD.start, args.end or STANDARD_PERIOD.end, args.time_zone
        )
    return Period(args.start, args.end, args.time_zone)


def _read_holiday_files(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.holidays is not None:
        return read_holiday_files(spark, args.holidays)
    if args.data is not None and exists(
        spark, table_location(args.data, "holiday_files")
    ):
        return read_table(spark, args.data, "holiday_files")
    return None


def _get_fetched_data(
    spark: SparkSession, args: Namespace, series: Sequence[str] | None = None
) -> Fetched:
    if args.data is not None:
        fetched = Fetched.from_tables(spark, args.data)
    elif args.landed is not None:
        fetched = Fetched.from_landed_files(args.landed, german_market_catalog(spark))
    else:
        catalog = german_market_catalog(spark)
        regions = args.region or [DEFAULT_REGION]
        endpoints = endpoints_of(
            select_series(catalog, series), args.source_system, regions
        )
        fetched = Fetched.download(
            RemoteSource(args.url), catalog, endpoints, _period_from_args(args)
        )
    return replace(fetched, strict=args.strict)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *groups: Callable[..., None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*groups, _add_output_options):
            add_options(subparser)
        return subparser

    run = add_command("run", _run_query, _add_data_option)
    run.add_argument(
        "query", choices=all_plans(), metavar="query", help="a name from `list`"
    )
    run.add_argument(
        "--keep", metavar="FOLDER", help="keep the query's model or state here"
    )
    refresh = add_command(
        "refresh",
        _refresh,
        _add_store_options,
        _add_source_options,
        _add_market_options,
    )
    refresh.add_argument(
        "--holidays", help="CSV file or folder (else --data's, else DE-LU's)"
    )
    series = add_command(
        "load-series",
        _load_series,
        _add_store_options,
        _add_source_options,
        _add_market_options,
    )
    series.add_argument("series", nargs="+", help="series names from the catalog")
    add_command("load-requests", _load_requests, _add_store_options, _add_data_option)
    add_command("load-feed", _load_feed, _add_store_options, _add_data_option)
    holidays = add_command(
        "load-holidays", _load_holidays, _add_store_options, _add_strict_option
    )
    holidays.add_argument("holidays", help="CSV file or folder")
    holidays.add_argument("--date-format", help="such as dd.MM.yyyy (default: ISO)")
    add_command("backfill", _backfill, _add_store_options, _add_data_option)
    add_command("compact", _compact, _add_store_options)
    add_command("retract", _retract, _add_store_options, _add_data_option)
    add_command(
        "reload",
        _reload,
        _add_store_options,
        _add_data_option,
        _add_period_options,
        _add_time_zone_option,
    )
    add_command(
        "rebuild",
        _rebuild,
        _add_store_options,
        _add_period_options,
        _add_time_zone_option,
    )
    add_command("audit", _audit, _add_store_options, _add_market_options)
    add_command("events", _refresh_events, _add_store_options)
    stream = add_command("stream", _run_stream, _add_data_option)
    stream.add_argument("job", choices=["chunks", "daily-prices", *FEED_JOBS])
    stream.add_argument(
        "folder", help="holds the job's checkpoint and tables; for chunks, a store"
    )
    stream.add_argument("--every", metavar="INTERVAL", help="such as '1 minute'")
    stream.add_argument(
        "--compact", action="store_true", help="first merge the tables' versions"
    )
    export = add_command("export", _export, _add_store_options, _add_market_options)
    export.add_argument("folder")
    export.add_argument(
        "--labels", action="store_true", help="add display texts for charts"
    )
    add_command("sql", _run_sql, _add_store_options, _add_market_options).add_argument(
        "statement"
    )
    calendar = add_command("calendar", _write_calendar)
    calendar.add_argument("folder")
    calendar.add_argument("--first-year", type=int, default=holiday_rules.FIRST_YEAR)
    calendar.add_argument("--last-year", type=int, default=holiday_rules.LAST_YEAR)
    return parser


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also write the whole result as Parquet"
    )


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of Parquet input tables, or a store"
    )


def _add_strict_option(parser: ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="stop at faulty input")


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the store's folder, created if absent"
    )
    parser.add_argument(
        "--seed", help="folder of Parquet tables that a new store starts from"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of Parquet input tables")
    source_group.add_argument(
        "--landed", help="folder tree of JSON files in the source's layout"
    )
    source_group.add_argument("--url", help="base address to download from")
    parser.add_argument(
        "--source-system", default="main", help="name to store downloads under"
    )
    _add_period_options(parser)
    _add_strict_option(parser)


def _add_period_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=datetime.fromisoformat, help="default: 2022 to 2025"
    )
    parser.add_argument(
        "--end", type=datetime.fromisoformat, help="included; open after --start"
    )


def _add_time_zone_option(parser: ArgumentParser) -> None:
    parser.add_argument("--time-zone", default=BERLIN)


def _add_market_options(parser: ArgumentParser) -> None:
    help_text = f"repeatable; by default all zones are analysed and {DEFAULT_REGION} is downloaded"
    parser.add_argument("--region", action="append", help=help_text)
    _add_time_zone_option(parser)
    parser.add_argument(
        "--threshold", type=Decimal, default=0, help="prices below it are negative"
    )
