"""Write fetched pages as WARC 1.1 archives, and read records from any WARC archive.

Records are built and parsed with Spark expressions. Tasks only handle framing, compression (one
gzip member per record) and streaming file I/O.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    map_entries,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    translate,
    when,
)

from gridtide.functions.clock import local_timestamp
from gridtide.llm.batches import BATCH_BYTES, map_tasks
from gridtide.llm.rows import materialize
from gridtide.llm.task_files import create_output_folder, task_file_name, whole_file
from gridtide.operators.joins import sized
from gridtide.operators.ranks import with_row_number
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.sources.landing import open_location

register_pickle_by_value(__name__)

MIN_REVISIT_BYTES = 1000

# The standard WARC profile for a revisit whose payload equals that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_FRAME_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "number": pa.int64(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    fetches: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 1,
) -> None:
    """Write a request, a response and a metadata record per fetch into a new folder.

    `fetches` has `fetch_id`, `url`, `fetched_at`, `content_type`, the binary `payload`, and a
    `metadata` map of fields to record. Payloads of at least `min_revisit_bytes` are deduplicated:
    only the copy with the highest id is stored, and the others become revisit records that refer
    to it. `gzip_level` is the compression level.

    A null payload defaults to empty, a null URL to `about:blank` and a null time to the epoch; a
    null id sorts lowest. Whitespace and control characters in URLs are percent-encoded, and line
    breaks in other fields become spaces. Duplicate rows are written again with the same record ids.
    Payloads are never truncated, other columns are ignored, and empty input writes no records.
    """
    root = create_output_folder(fetches.sparkSession, folder)
    payload = coalesce("payload", lit(b""))
    normalized = fetches.select(
        "fetch_id",
        _escape_uri(coalesce("url", lit("about:blank"))).alias("url"),
        _format_utc_timestamp(coalesce("fetched_at", timestamp_seconds(lit(0)))).alias(
            "date"
        ),
        "content_type",
        "metadata",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("capture", md5(to_json(struct("fetch_id", "url", "date", "digest"))))
    originals = materialize(
        normalized.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.max(struct("fetch_id", "capture")).alias("last"),
        )
        .filter(col("copies") > 1)
        .select("digest", col("last.capture").alias("original"))
    )
    records = normalized.join(sized(originals), "digest", "left").select(
        explode(array(*_build_fetch_records())).alias("record")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = task_file_name(".warc.gz")
        with whole_file(root, file_name) as stream:
            for batch in batches:
                for record in batch["record"].to_numpy(zero_copy_only=False):
                    stream.write(zlib.compress(record, gzip_level, wbits=31))
        yield pa.record_batch({"file": [file_name]})

    map_tasks(records, write_partition, "file string").count()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a folder, one row per record, one task per file.

    Returns the `file` and the record's `number` in it, its `record_id`, `record_type`, `url`,
    `date`, `concurrent_to` ids and `refers_to` id, the full WARC header (`head`), the HTTP header
    if any (`http_head`), and the raw `payload` with its `payload_bytes` and hex `payload_sha1`.
    A truncated or non-WARC file raises an error that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(folder)
    )
    numbered_files = with_row_number(files.select("path"), ["path"], "number")
    frames = map_tasks(
        numbered_files.repartitionById(
            max(files.count(), 1), col("number").cast("int")
        ).select("path"),
        _read_files,
        "file string, number long, head string, http_head string, payload binary",
    )
    return frames.select(
        "file",
        "number",
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        lower(_extract_header_field("WARC-Type")).alias("record_type"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Date").try_cast("timestamp").alias("date"),
        regexp_extract_all(
            "head", lit(_header_field_pattern("WARC-Concurrent-To"))
        ).alias("concurrent_to"),
        _extract_header_field("WARC-Refers-To").alias("refers_to"),
        "head",
        "http_head",
        "payload",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_sha1"),
    )


def _build_fetch_records() -> list[Column]:
    """Build a fetch's three records. The request and metadata records reference the response."""
    url, payload = col("url"), col("payload")
    is_revisit = coalesce(col("original") != col("capture"), lit(False))
    link = {"WARC-Concurrent-To": _record_id(col("capture"), "response")}

    url_pattern = r"^(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)"
    request_line = concat(
        lit("GET /"), regexp_extract(url, url_pattern, 2), lit(" HTTP/1.1")
    )
    request = _format_header(
        request_line, {"Host": regexp_extract(url, url_pattern, 1)}
    )
    response_header = _format_header(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": _replace_newlines(col("content_type")),
            "Content-Length": octet_length(payload),
        },
    )
    metadata_lines = transform(
        map_entries("metadata"),
        lambda entry: _format_header_line(
            _replace_newlines(entry["key"]), _replace_newlines(entry["value"])
        ),
    )
    return [
        _build_record(
            "request",
            {**link, "Content-Type": lit("application/http;msgtype=request")},
            request,
        ),
        _build_record(
            "response",
            {
                "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
                "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
                "WARC-Refers-To": when(
                    is_revisit, _record_id(col("original"), "response")
                ),
                "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
                "Content-Type": lit("application/http;msgtype=response"),
            },
            when(is_revisit, response_header).otherwise(
                concat(response_header, payload)
            ),
        ),
        _build_record(
            "metadata",
            {**link, "Content-Type": lit("application/warc-fields")},
            concat_ws("", metadata_lines).cast("binary"),
        ),
    ]


def _build_record(
    record_type: str, fields: Mapping[str, Column], block: Column
) -> Column:
    header_fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id(col("capture"), record_type),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        **fields,
        "Content-Length": octet_length(block),
    }
    return concat(
        _format_header(lit("WARC/1.1"), header_fields), block, lit(b"\r\n\r\n")
    )


def _format_header(start_line: Column, fields: Mapping[str, Column]) -> Column:
    """Serialize the start line, the non-null fields and a closing blank line to bytes."""
    lines = [_format_header_line(lit(name), value) for name, value in fields.items()]
    return concat_ws("", start_line, lit("\r\n"), *lines, lit("\r\n")).cast("binary")


def _format_header_line(name: Column, value: Column) -> Column:
    return concat(name, lit(": "), value.cast("string"), lit("\r\n"))


def _replace_newlines(text: Column) -> Column:
    return regexp_replace(text, r"[\r\n]", " ")


def _record_id(capture_id: Column, record_type: str) -> Column:
    """Return a name-based UUID, so that a retried task writes the same ids."""
    digest = md5(concat(capture_id, lit(record_type)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F<>]"

    def percent_encode(character: Column) -> Column:
        encoded = concat(lit("%"), F.hex(character))
        return when(character.rlike(unsafe_pattern), encoded).otherwise(character)

    escaped_url = array_join(transform(split(url, ""), percent_encode), "")
    return when(url.rlike(unsafe_pattern), escaped_url).otherwise(url)


def _format_utc_timestamp(timestamp: Column) -> Column:
    utc_string = local_timestamp(timestamp, "UTC").cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def _header_field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*(?:\r?\n[ \t]+)?<?([^\r\n>]*[^\s>])"


def _extract_header_field(name: str) -> Column:
    """Return the first value of a header field, without angle brackets."""
    return nullif(regexp_extract("head", _header_field_pattern(name), 1), lit(""))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        for index, (header, block) in enumerate(_read_file(location)):
            http_header, payload = _split_http(header, block)
            header_text = header.decode(errors="replace")
            rows.append(
                dict(
                    zip(
                        _FRAME_SCHEMA.names,
                        (location, index, header_text, http_header, payload),
                    )
                )
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _FRAME_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _FRAME_SCHEMA)


def _read_file(location: str) -> Iterator[tuple[bytes, bytes]]:
    filesystem, path = open_location(location)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(path), BATCH_BYTES
        ) as stream:
            yield from _iter_frames(stream)
    except (OSError, ValueError) as error:
        raise OSError(f"Could not read {location}: {error}") from error


def _iter_frames(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and content block of each record."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with WARC/")
        lines = [line]
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
        header = b"".join(lines)
        length = _CONTENT_LENGTH.search(header)
        if not length or len(block := stream.read(int(length[1]))) < int(length[1]):
            raise ValueError("a record is incomplete")
        yield header, block


def _split_http(header: bytes, block: bytes) -> tuple[str | None, bytes]:
    if not re.search(rb"\ncontent-type:[ \t]*application/http", header.lower()):
        return None, block
    http_header, *payload = re.split(rb"\n\r?\n", block, maxsplit=1)
    return http_header.rstrip().decode("latin-1"), b"".join(payload)
