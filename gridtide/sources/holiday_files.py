"""Parse holiday CSV files using per-file headers, validate each file and export calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    transform,
    when,
)

from gridtide.functions.clock import parse_date
from gridtide.functions.text import csv_cells, split_csv_records, parse_boolean, strip
from gridtide.operators.ranks import with_row_number
from gridtide.schemas import HOLIDAY_KEY
from gridtide.sources.csv_exports import publish_csv, require_complete_export
from gridtide.sources.csv_pieces import LINES_PER_BLOCK, read_csv_splits
from gridtide.store.scratch import stage_with_join_hint

HOLIDAY_COLUMNS = ("holiday_date", "holiday_name", "region", "is_nationwide", "source")

# Validation rules in order of precedence: (non-null column, error count column, file status).
_RECORD_RULES = (
    ("holiday_date", "bad_dates", "bad_date"),
    ("is_nationwide", "bad_booleans", "bad_boolean"),
    ("holiday_name", "blank_names", "blank_name"),
    ("region", "blank_regions", "blank_region"),
)


def read_holiday_files(
    spark: SparkSession, location: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read the CSV files under `location` as a `holiday_files` table, numbered oldest first.

    Large files are split across rows. Each repeats the header and has a `first_record` offset.
    """
    require_complete_export(spark, location)
    splits = read_csv_splits(spark, location, lines_per_block)
    files = splits.filter(col("first_record") == 0).select("modified", "path")
    file_ids = stage_with_join_hint(
        with_row_number(files, files.columns, "file_id").drop("modified")
    )
    return splits.join(file_ids, "path").select(
        "file_id", "file_name", "body", "first_record"
    )


def parse_holiday_files(files: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse files into typed records with `file_id`, `record_index` and `missing_columns`.

    Names and regions are trimmed, and blank or unparseable fields become null. A file with no
    records or with missing columns yields one row with a null `record_index`. Dates must be
    strict ISO unless `date_format` gives a pattern such as 'dd.MM.yyyy'.
    """
    header = col("header")
    records = col("records")
    missing_cols = array_join(array_except(lit(sorted(HOLIDAY_COLUMNS)), header), ", ")
    positions = {
        name: (array_position(header, name) - 1).cast("int") for name in HOLIDAY_COLUMNS
    }
    data_records = when(
        col("missing_columns").isNull(), F.slice(records, 2, array_size(records))
    )

    def get_field(name: str) -> Column:
        return get("cells", col(name))

    if "first_record" not in files.columns:
        files = files.withColumn("first_record", lit(0))
    # Rebalance: CSV text compresses so well that the scan yields too few partitions for parsing.
    return (
        files.hint("rebalance", "file_id", "first_record")
        .withColumn("records", split_csv_records(col("body")))
        .withColumn("header", csv_cells(coalesce(get(records, 0), lit(""))))
        .withColumns({"missing_columns": _null_if_empty(missing_cols), **positions})
        .select(
            "file_id",
            "missing_columns",
            "first_record",
            *positions,
            posexplode_outer(transform(data_records, csv_cells)).alias(
                "record_index", "cells"
            ),
        )
        .filter(isnotnull("record_index") | (col("first_record") == 0))
        .select(
            "file_id",
            "missing_columns",
            (col("first_record") + col("record_index")).alias("record_index"),
            parse_date(get_field("holiday_date"), date_format).alias("holiday_date"),
            _null_if_empty(strip(get_field("holiday_name"))).alias("holiday_name"),
            _null_if_empty(strip(get_field("region"))).alias("region"),
            parse_boolean(get_field("is_nationwide")).alias("is_nationwide"),
            _null_if_empty(get_field("source")).alias("source"),
        )
    )


def validate_holiday_files(parsed: DataFrame) -> DataFrame:
    """Return each file's `status` ('ok' or the first rejection reason) and error count per rule."""
    is_record = col("record_index").isNotNull()
    has_all_columns = col("missing_columns").isNull()
    counts = {"record_count": count_if(is_record)}
    status = when(~has_all_columns, "missing_columns").when(
        col("record_count") == 0, "no_rows"
    )
    for column, count_col, error_status in _RECORD_RULES:
        counts[count_col] = count_if(is_record & col(column).isNull())
        status = status.when(col(count_col) > 0, error_status)
    return (
        parsed.groupBy("file_id", "missing_columns")
        .agg(
            *(
                when(has_all_columns, count).alias(name)
                for name, count in counts.items()
            )
        )
        .select(
            "file_id",
            status.otherwise("ok").alias("status"),
            "missing_columns",
            *counts,
        )
    )


def export_holidays(calendar: DataFrame, folder: str) -> DataFrame:
    """Publish a calendar as sorted CSV in the holiday loader's format, and read it back."""
    exported = publish_csv(
        calendar.select(*HOLIDAY_COLUMNS).orderBy(*HOLIDAY_KEY), folder
    )
    return exported.fillna("", ["holiday_name", "region"])


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
