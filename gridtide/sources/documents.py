"""Parse and validate chunk documents: JSON objects with a `series` of `[epoch ms, value]` pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    exists,
    get,
    isnotnull,
    posexplode,
    posexplode_outer,
    struct,
    timestamp_millis,
    transform,
    when,
)

from gridtide.functions.addresses import DEFAULT_BASE_URL, chunk_url
from gridtide.functions.json_bodies import (
    parse_array_field,
    has_key,
    is_epoch_ms,
    is_json_object,
    parse_field_strict,
)
from gridtide.functions.numbers import stored_value
from gridtide.market import Period
from gridtide.operators.dedupe import deduplicate_by_id
from gridtide.operators.joins import shuffled
from gridtide.schemas import CHUNK_KEY, CHUNK_MS, ENDPOINT, SERIES_LABELS, TIME, TIME_MS
from gridtide.sources.catalog import label_series
from gridtide.store.scratch import stage

HTTP_OK = 200


def validate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by `fetch_id` and add a rejection `reason`, which is null for valid documents."""
    return _with_rejection_reason(deduplicate_by_id(documents, "fetch_id"))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add parsed series `entries` and validation columns for staging. Does not deduplicate.

    A well-formed body is parsed only once for both. `reason` and `has_stray_time` allow errors to
    be reported without rescanning the entries.
    """
    has_invalid_timestamp = exists("entries", lambda pair: ~is_epoch_ms(get(pair, 0)))
    return documents.withColumn("entries", _parse_entries_if_ok()).withColumns(
        {
            "reason": _rejection_reason(isnotnull("entries")),
            "has_stray_time": has_invalid_timestamp,
        }
    )


def document_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid or partially loadable ('time_out_of_range') fetch."""
    return (
        parsed.filter(~is_valid() | col("has_stray_time"))
        .fillna({"reason": "time_out_of_range"})
        .drop("entries", "pairs", "has_stray_time")
        .dropDuplicates(["fetch_id"])
    )


def is_valid() -> Column:
    """Return a predicate matching documents that passed validation."""
    return col("reason").isNull()


def invalid_documents(documents: DataFrame) -> DataFrame:
    """Return rejected fetches with the reason and whether the same chunk has a valid fetch."""
    validated = stage(
        _with_rejection_reason(documents)
        .select("fetch_id", *CHUNK_KEY, "reason")
        .distinct()
    )
    chunks = validated.groupBy(*CHUNK_KEY).agg(
        bool_or(is_valid()).alias("has_valid_fetch")
    )
    return (
        validated.filter(~is_valid())
        .join(shuffled(chunks), list(CHUNK_KEY))
        .select("fetch_id", *CHUNK_KEY, "reason", "has_valid_fetch")
    )


def series_entries(body: Column) -> Column:
    """Parse the `series` array as exact decimals; null if it is missing or `body` is malformed."""
    return parse_array_field(body, "series", "decimal(38,6)", nested=True)


def explode_pairs(documents: DataFrame) -> DataFrame:
    """Explode `body` or `entries` into index, time and `value` rows, dropping invalid timestamps."""
    other_cols = [name for name in documents.columns if name not in ("body", "entries")]
    entries = (
        "entries" if "entries" in documents.columns else series_entries(col("body"))
    )
    # Use posexplode_outer so Spark doesn't infer a filter that would parse every body again.
    pairs = posexplode_outer(entries).alias("pair_index", "pair")
    return (
        documents.select(*other_cols, pairs)
        .filter(is_epoch_ms(get("pair", 0)))
        .withColumn(TIME_MS, get("pair", 0).cast("long"))
        .select(
            *other_cols,
            "pair_index",
            TIME_MS,
            timestamp_millis(TIME_MS).alias(TIME),
            stored_value(get("pair", 1)).alias("value"),
        )
    )


def pack_pairs(parsed: DataFrame) -> DataFrame:
    """Convert `entries` to a `pairs` array with the same times and values as `explode_pairs`."""

    def to_struct(entry: Column) -> Column:
        time_ms = get(entry, 0).cast("long")
        value = stored_value(get(entry, 1))
        return struct(time_ms.alias(TIME_MS), value.alias("value"))

    valid_entries = when(~col("has_stray_time"), col("entries")).otherwise(
        F.filter("entries", lambda entry: is_epoch_ms(get(entry, 0)))
    )
    return parsed.withColumn("pairs", transform(valid_entries, to_struct)).drop(
        "entries"
    )


def unpack_pairs(documents: DataFrame) -> DataFrame:
    """Explode `pairs` into one row per pair, with the same columns as `explode_pairs`."""
    other_cols = [name for name in documents.columns if name != "pairs"]
    return documents.select(
        *other_cols, posexplode("pairs").alias("pair_index", "pair")
    ).select(
        *other_cols,
        "pair_index",
        f"pair.{TIME_MS}",
        timestamp_millis(f"pair.{TIME_MS}").alias(TIME),
        "pair.value",
    )


def filter_pairs_by_period(documents: DataFrame, period: Period) -> DataFrame:
    """Filter each document's `pairs` array to timestamps within `period`."""
    pairs = col("pairs")
    min_ms = array_min(pairs[TIME_MS])
    max_ms = array_max(pairs[TIME_MS])
    fast_path = when(period.contains(min_ms) & period.contains(max_ms), pairs)
    filtered_pairs = F.filter(pairs, lambda pair: period.contains(pair[TIME_MS]))
    return documents.withColumn("pairs", fast_path.otherwise(filtered_pairs))


def valid_pairs(documents: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate fetches and explode the valid ones into pairs, keeping the given `columns`.

    Only valid documents have entries, so validation needs no separate parse.
    """
    fetches = deduplicate_by_id(documents, "fetch_id")
    return explode_pairs(
        fetches.select("fetch_id", *columns, _parse_entries_if_ok().alias("entries"))
    )


def labelled_pairs(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all pairs from valid documents of catalogued series, keeping duplicates and nulls."""
    pairs = label_series(valid_pairs(documents, *ENDPOINT), catalog)
    return pairs.select(
        "fetch_id", "pair_index", *SERIES_LABELS, TIME_MS, TIME, "value"
    )


def archived_pairs(raw_imports: DataFrame) -> DataFrame:
    """Explode archived payloads into pairs, each with its `raw_import_id`."""
    return explode_pairs(
        raw_imports.select("id", "raw_payload").toDF("raw_import_id", "body")
    )


def build_archive_records(
    validated: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build archive records with provenance metadata from validated, labelled documents.

    Every successfully fetched JSON object is archived, even if it has no `series`.
    """
    return validated.filter(is_valid() | (col("reason") == "missing_series")).select(
        "fetch_id",
        *SERIES_LABELS,
        CHUNK_MS,
        timestamp_millis(CHUNK_MS).alias("chunk_timestamp"),
        "fetched_at",
        chunk_url(base_url).alias("source_url"),
        col("body").alias("raw_payload"),
    )


def _parse_entries_if_ok() -> Column:
    return when(col("http_status") == HTTP_OK, series_entries(col("body")))


def _with_rejection_reason(documents: DataFrame) -> DataFrame:
    series = parse_field_strict(col("body"), "series", "string")
    return documents.withColumn("reason", _rejection_reason(series.isNotNull()))


def _rejection_reason(is_parsed: Column) -> Column:
    """Return the rejection reason, or null if valid. Skips the body checks where `is_parsed`."""
    return (
        when(~col("http_status").eqNullSafe(HTTP_OK), "fetch_failed")
        .when(is_parsed, None)
        .when(~is_json_object(col("body")), "not_json_object")
        .when(~has_key(col("body"), "series"), "missing_series")
    )
