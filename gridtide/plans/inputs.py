"""Queries that inspect source data before ingestion, without writing to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analysis.periods import filter_by_period
from gridtide.market import STANDARD_PERIOD
from gridtide.operators.unions import union_all
from gridtide.sources import documents, holiday_files, indexes, requests
from gridtide.sources.catalog import label_series
from gridtide.sources.tables import read_table, read_tables
from gridtide.store.scratch import scratch_folder


def chunk_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks currently available for each source endpoint, with their time ranges."""
    return indexes.available_chunks(read_table(spark, data_dir, "chunk_indexes"))


def index_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each known endpoint's index is present, readable and complete."""
    known_endpoints = union_all(
        read_tables(spark, data_dir, "chunk_documents", "raw_imports")
    )
    return indexes.index_health(
        read_table(spark, data_dir, "chunk_indexes"), known_endpoints
    )


def select_overlapping_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available chunks that overlap the standard period."""
    return indexes.chunks_in_period(
        read_table(spark, data_dir, "chunk_indexes"), STANDARD_PERIOD
    )


def normalize_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each load request's period to UTC timestamps, with a validation status."""
    normalized = requests.normalize_requests(
        read_table(spark, data_dir, "load_requests")
    )
    return normalized.select("request_id", "start_utc", "end_utc", "status")


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks required by each load request, with their URLs."""
    load_requests, chunk_indexes = read_tables(
        spark, data_dir, "load_requests", "chunk_indexes"
    )
    return requests.build_manifest(
        load_requests, chunk_indexes, scratch_folder(spark, "rejected-requests")
    )


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid documents, the rejection reason, and whether the chunk has a valid fetch."""
    return documents.invalid_documents(read_table(spark, data_dir, "chunk_documents"))


def raw_import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an archive record, including provenance, for each fetched JSON object."""
    labelled = label_series(
        *read_tables(spark, data_dir, "chunk_documents", "series_catalog")
    )
    return documents.build_archive_records(documents.validate_documents(labelled))


def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp-value pairs of all valid documents as labelled measurement rows."""
    chunk_documents, catalog = read_tables(
        spark, data_dir, "chunk_documents", "series_catalog"
    )
    return documents.labelled_pairs(chunk_documents, catalog)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the extracted measurements to the standard period."""
    return filter_by_period(extract_measurements(spark, data_dir), STANDARD_PERIOD)


def holiday_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all holiday files into typed, trimmed records, with null for unparseable values."""
    parsed = holiday_files.parse_holiday_files(
        read_table(spark, data_dir, "holiday_files")
    )
    return parsed.dropna(subset=["record_index"]).drop("missing_columns")


def holiday_file_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holiday file's validation status and errors."""
    parsed = holiday_files.parse_holiday_files(
        read_table(spark, data_dir, "holiday_files")
    )
    return holiday_files.validate_holiday_files(parsed)
