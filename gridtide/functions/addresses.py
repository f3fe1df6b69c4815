"""Build and parse the URLs and paths of an endpoint's index and chunk files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

from gridtide.schemas import CHUNK_MS, ENDPOINT

# The `{source_system}` placeholder is substituted per row; single-source URLs can omit it.
DEFAULT_BASE_URL = "https://feeds.example/{source_system}"


def index_url(base_url: str = DEFAULT_BASE_URL) -> Column:
    """Build `{base}/{series}/{region}/index_{resolution}.json` from the endpoint columns."""
    return concat(_folder(base_url), format_string("/index_%s.json", "resolution"))


def chunk_url(base_url: str = DEFAULT_BASE_URL) -> Column:
    """Build `{base}/{series}/{region}/{series}_{region}_{resolution}_{ms}.json` for a chunk."""
    file_stem = concat_ws("_", "source_series_id", "region", "resolution", CHUNK_MS)
    return concat(_folder(base_url), format_string("/%s.json", file_stem))


def encode_endpoint_columns() -> dict[str, Column]:
    """Percent-encode each endpoint column as a single safe path segment.

    Leading dots and underscores are also encoded, since they could allow path traversal or make
    Spark treat the path as hidden. An empty string is not a valid segment and is encoded as `~`.
    """
    return {name: _encode_path_segment(col(name)) for name in ENDPOINT}


def chunk_key_from_path(path: Column) -> dict[str, Column]:
    """Parse the chunk key from a percent-encoded path, returning nulls if it doesn't match."""
    pattern = r"/([^/]+)/([^/]+)/([^/]+)/\2_\3_([^/]+)_(-?\d+)\.json\z"
    chunk_ms = regexp_extract(path, pattern, 5).try_cast("long")
    return {**_parse_endpoint(path, pattern), CHUNK_MS: chunk_ms}


def endpoint_from_index_path(path: Column) -> dict[str, Column]:
    """Parse the endpoint from an index file path, returning nulls if it doesn't match."""
    return _parse_endpoint(path, r"/([^/]+)/([^/]+)/([^/]+)/index_([^/]+)\.json\z")


def _parse_endpoint(path: Column, pattern: str) -> dict[str, Column]:
    return {
        name: _decode_path_segment(regexp_extract(path, pattern, group))
        for group, name in enumerate(ENDPOINT, start=1)
    }


def _folder(base_url: str) -> Column:
    base = replace(lit(base_url.rstrip("/")), lit("{source_system}"), "source_system")
    return concat_ws("/", base, "source_series_id", "region")


def _encode_path_segment(text: Column) -> Column:
    encoded = url_encode(text)
    for pattern, escape in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
    ):
        encoded = regexp_replace(encoded, pattern, escape)
    return when(text == "", "~").otherwise(encoded)


def _decode_path_segment(segment: Column) -> Column:
    return when(segment == "~", "").when(segment != "", try_url_decode(segment))
