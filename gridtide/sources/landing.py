"""Landing zone that mirrors a source's directory layout, with one JSON file per index and chunk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from gridtide.functions import addresses
from gridtide.functions.json_bodies import is_object_with_key
from gridtide.operators.dedupe import last_per_key
from gridtide.operators.ranks import with_row_number
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.schemas import CHUNK_KEY, CHUNK_MS, ENDPOINT
from gridtide.sources.documents import HTTP_OK, series_entries
from gridtide.sources.indexes import latest_indexes
from gridtide.store.folders import hadoop_path, qualify_path

register_pickle_by_value(__name__)

_SOURCE_FOLDER = "{source_system}"


def land_documents(documents: DataFrame, folder: str) -> None:
    """Write each chunk's latest successful, non-empty fetch as one UTF-8 file."""
    fetched = documents.filter((col("http_status") == HTTP_OK) & (col("body") != ""))
    latest = last_per_key(
        fetched.select(*CHUNK_KEY, "fetch_id", "body"), CHUNK_KEY, ["fetch_id"]
    )
    land_files(latest, addresses.chunk_url(_SOURCE_FOLDER), folder)


def land_indexes(indexes: DataFrame, folder: str) -> None:
    """Write each endpoint's latest readable index as one file."""
    body = to_json(struct(col("chunks")[CHUNK_MS].alias("timestamps")))
    latest = latest_indexes(indexes).withColumn("body", body)
    land_files(latest, addresses.index_url(_SOURCE_FOLDER), folder)


def land_files(df: DataFrame, relative_path: Column, folder: str) -> None:
    """Write each row's `body` to a file whose path is built from the escaped endpoint columns."""
    spark = df.sparkSession
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    root = qualify_path(spark, folder)
    contents = df.withColumns(addresses.encode_endpoint_columns()).select(
        relative_path.alias("path"), "body"
    )
    contents.mapInArrow(
        lambda batches: _write_files(batches, root), "path string"
    ).count()


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk file's key, length in characters, validity and series entry count."""
    body = col("body")
    entry_count = coalesce(array_size(series_entries(body)), lit(0)).cast("long")
    return (
        _read_chunk_files(spark, folder)
        .withColumn("is_valid", is_object_with_key(body, "series"))
        .select(
            *CHUNK_KEY,
            length(body).cast("long").alias("payload_length"),
            "is_valid",
            when(col("is_valid"), entry_count).alias("pair_count"),
        )
    )


def read_landed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read chunk files as a `chunk_documents` table, numbered chronologically per endpoint."""
    status = lit(HTTP_OK).alias("http_status")
    files = _read_chunk_files(spark, folder).select(
        *CHUNK_KEY, "fetched_at", status, "body"
    )
    return with_row_number(files, CHUNK_KEY, "fetch_id")


def read_landed_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Read index files as a `chunk_indexes` table."""
    files = (
        read_whole_files(spark, folder, "index_*.json")
        .withColumns(addresses.endpoint_from_index_path(col("path")))
        .dropna(subset=list(ENDPOINT))
    )
    return with_row_number(
        files.select(*ENDPOINT, "fetched_at", "body"), ENDPOINT, "index_id"
    )


def read_whole_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Read each matching, non-empty file under `location` as one row: path, fetched_at, body."""
    files = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(location)
    )
    body = make_valid_utf8(col("content").cast("string"))
    return files.select(
        "path", col("modificationTime").alias("fetched_at"), body.alias("body")
    )


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path, for use on executors."""
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_whole_files(spark, folder, "*.json")
        .withColumns(addresses.chunk_key_from_path(col("path")))
        .filter(col(CHUNK_MS).isNotNull())
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
    filesystem, root = open_location(folder)
    for batch in batches:
        for row in batch.to_pylist():
            target_path = f"{root}/{row['path']}"
            parent = target_path.rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(row["body"].encode())
            filesystem.move(temp_path, target_path)
        yield batch.select(["path"])
