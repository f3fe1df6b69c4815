"""Audit stored data against table constraints, archived payloads and the latest source data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, unix_date, when

from gridtide.functions.clock import HOUR, to_millis
from gridtide.operators.bitmaps import count_duplicates
from gridtide.operators.dedupe import last_per_key
from gridtide.operators.footprint import Footprint
from gridtide.operators.joins import shuffled
from gridtide.operators.unions import union_all
from gridtide.schemas import (
    CHUNK_MS,
    ENDPOINT,
    MEASUREMENT_KEY,
    ORIGIN_COLUMNS,
    TIME_MS,
)
from gridtide.sources.documents import archived_pairs, valid_pairs

_NULLABLE_COLUMNS = ("value", "source", *ORIGIN_COLUMNS)


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count not-null and key constraint violations, since Parquet does not enforce constraints.

    Args:
        tables: `raw_imports` and any of `measurements`, `holidays` and `measurement_feed`.

    Returns:
        `table_name`, `rule` and `violations` for every rule, including those with no violations.
    """
    violation_counts = (
        count_df.toDF("violations").select(
            lit(table_name).alias("table_name"), lit(rule).alias("rule"), "violations"
        )
        for table_name, df in tables.items()
        for rule, count_df in _count_violations_by_rule(df, tables["raw_imports"])
    )
    return union_all(violation_counts)


def find_unapplied_revisions(
    documents: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Find stored values the source has since 'filled' or 'changed'. Loads do not update these."""
    source_values = (
        valid_pairs(documents, *ENDPOINT)
        .select(
            *MEASUREMENT_KEY,
            "fetch_id",
            "pair_index",
            col("value").alias("latest_value"),
        )
        .filter(col("latest_value").isNotNull())
    )
    latest_values = last_per_key(
        source_values, MEASUREMENT_KEY, ["fetch_id", "pair_index"]
    )
    stored_values = Footprint.of(source_values, ENDPOINT, TIME_MS).select(
        measurements, TIME_MS
    )
    value = col("value")
    return (
        stored_values.select(*MEASUREMENT_KEY, value)
        .join(shuffled(latest_values), list(MEASUREMENT_KEY))
        .filter(~value.eqNullSafe(col("latest_value")))
        .select(
            *ENDPOINT,
            TIME_MS,
            value.alias("stored_value"),
            "latest_value",
            "fetch_id",
            when(value.isNull(), "filled").otherwise("changed").alias("revision"),
        )
    )


def reconcile_archive(raw_imports: DataFrame, measurements: DataFrame) -> DataFrame:
    """Reconcile archived payloads with measurements and return one `finding` per mismatch.

    Findings are 'not_loaded', 'no_raw_import', 'not_in_payload' and 'value_differs'.
    """
    join_keys = ["raw_import_id", TIME_MS]
    # Duplicate timestamps are rare within a payload, so reuse the join's sort to deduplicate.
    is_first = (
        lag("pair_index")
        .over(Window.partitionBy(*join_keys).orderBy("pair_index"))
        .isNull()
    )
    payload_values = (
        archived_pairs(raw_imports)
        .select(
            *join_keys,
            col("value").alias("payload_value"),
            is_first.alias("in_payload"),
        )
        .filter("in_payload")
    )
    stored_values = measurements.select(
        *join_keys,
        col("id").alias("measurement_id"),
        col("value").alias("stored_value"),
    )
    imports = raw_imports.select(
        col("id").alias("raw_import_id"), lit(True).alias("archived")
    )
    not_loaded = col("measurement_id").isNull()
    not_in_payload = col("in_payload").isNull()
    value_differs = ~col("stored_value").eqNullSafe(col("payload_value"))
    finding = (
        when(not_loaded, "not_loaded")
        .when(col("archived").isNull(), "no_raw_import")
        .when(not_in_payload, "not_in_payload")
        .otherwise("value_differs")
    )
    return (
        stored_values.join(payload_values, join_keys, "full")
        .filter(not_loaded | not_in_payload | value_differs)
        .join(imports, "raw_import_id", "left")
        .select(
            *join_keys,
            "measurement_id",
            finding.alias("finding"),
            "stored_value",
            "payload_value",
        )
    )


def _count_violations_by_rule(
    df: DataFrame, raw_imports: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    null_checks = (
        col(name).isNull() for name in df.columns if name not in _NULLABLE_COLUMNS
    )
    yield "not_null", df.agg(count_if(reduce(or_, null_checks)))
    yield "primary_key", count_duplicates(df, (), col(df.columns[0]))
    yield "unique_key", count_duplicates(df, *_natural_key(df))
    if "raw_import_id" in df.columns:
        reference_counts = df.groupBy(col("raw_import_id").alias("id")).count()
        orphans = reference_counts.join(raw_imports.select("id"), "id", "left_anti")
        yield "foreign_key", orphans.agg(coalesce(F.sum("count"), lit(0)))


def _natural_key(df: DataFrame) -> tuple[tuple[str, ...], Column, int]:
    """Return a table's natural key as (string columns, numeric column, typical step size)."""
    if "holiday_date" in df.columns:
        return ("region", "holiday_name"), unix_date("holiday_date"), 1
    return (
        ENDPOINT,
        col(CHUNK_MS if CHUNK_MS in df.columns else TIME_MS),
        to_millis(HOUR),
    )
