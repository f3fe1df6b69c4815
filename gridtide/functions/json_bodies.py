"""Strict parsing of JSON bodies that may be truncated, HTML or otherwise malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Timestamps are 64-bit microsecond counts; leave a one-day margin for time zone offsets.
_MAX_EPOCH_MS = 2**63 // 1000 - 86_400_000


def is_json_object(body: Column) -> Column:
    """Return whether the body is exactly one well-formed JSON object. Never null."""
    return _parse_single_object(body, "").isNotNull()


def parse_field_strict(body: Column, key: str, data_type: str) -> Column:
    """Extract a top-level field as `data_type`, parsing the body only once.

    Returns null unless the body is a single JSON object and the field has that type. Only null
    results need a second parse to determine the cause.
    """
    return _parse_single_object(body, f"{key} {data_type}")[key]


def is_object_with_key(body: Column, key: str) -> Column:
    """Return whether the body is exactly one JSON object with the top-level key. Never null."""
    return parse_field_strict(body, key, "string").isNotNull() | is_json_object(
        body
    ) & has_key(body, key)


def has_key(body: Column, key: str) -> Column:
    """Return whether a JSON object has the top-level key, even with a null value. Never null."""
    return array_contains(json_object_keys(body), key).eqNullSafe(True)


def parse_array_field(
    body: Column, key: str, number_type: str, nested: bool = False
) -> Column:
    """Parse a top-level field as a numeric array, or an array of numeric arrays if `nested`.

    Returns null if the field is not an array or the body is not exactly one JSON object. Valid
    input is parsed once. The typed parser rejects the whole array if any element is invalid, in
    which case the body is reparsed as a variant so that only that element becomes null. Variants
    reject duplicate keys and very large bodies, so the final fallback parses each element
    individually.
    """

    def cast_elements(values: Column) -> Column:
        return transform(values, lambda value: value.try_cast(number_type))

    def parse_inner_array(element: Column) -> Column:
        return cast_elements(from_json(element, "array<string>", _STRICT_JSON_OPTIONS))

    array_type = f"array<array<{number_type}>>" if nested else f"array<{number_type}>"
    elements = from_json(body, f"{key} array<string>", _STRICT_JSON_OPTIONS)[key]
    fallback = coalesce(
        try_variant_get(try_parse_json(body), f"$.{key}", array_type),
        transform(elements, parse_inner_array) if nested else cast_elements(elements),
    )
    return coalesce(
        parse_field_strict(body, key, array_type), when(is_json_object(body), fallback)
    )


def is_epoch_ms(number: Column) -> Column:
    """Return whether epoch milliseconds fit in a timestamp (about +/-290,000 years)."""
    return number.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)


def _parse_single_object(body: Column, fields: str) -> Column:
    """Parse the given fields, returning null unless the body is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is
    wrapped in an envelope that must parse to exactly its own two keys. The last key is a sentinel
    derived from the body's hash, so the body cannot forge it.
    """
    sentinel_key = xxhash64(body).cast("string")
    wrapped_body = concat(
        lit('{"body":['), body, lit('],"'), sentinel_key, lit('":[]}')
    )

    def unwrap(envelope: Column) -> Column:
        has_expected_keys = map_keys(envelope) == array(lit("body"), sentinel_key)
        return when(
            has_expected_keys & (size(envelope["body"]) == 1), get(envelope["body"], 0)
        )

    # Bind the result to a lambda argument so it is parsed once, however often it is referenced.
    parsed = from_json(
        wrapped_body, f"map<string,array<struct<{fields}>>>", _STRICT_JSON_OPTIONS
    )
    return get(transform(array(parsed), unwrap), 0)
