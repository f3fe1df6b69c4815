"""Read input tables from a data directory, each a Parquet file or directory `<table>.parquet`.

A store's root directory is also supported, for the three tables it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.schemas import SCHEMAS
from gridtide.store.folders import VersionedFolder, exists
from gridtide.store.tables import StoredTable

# Limit the micro-batch size so that a large backlog is processed in restartable steps.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3
# By default, Spark skips files over a week older than the newest, such as a restored backfill.
_MAX_FILE_AGE = "365000d"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable | None:
    """Return the named table if `data_dir` is a store, otherwise None. Nothing is created."""
    root = f"{str(data_dir).rstrip('/')}/{name}"
    if not exists(spark, root) or VersionedFolder(spark, root).current() is None:
        return None
    return StoredTable(spark, root, SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if table := stored_table(spark, data_dir, name):
        return table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def current_table(
    spark: SparkSession, data_dir: str, name: str
) -> StoredTable | DataFrame:
    """Return a `StoredTable`, which reflects later loads, or a DataFrame for plain Parquet."""
    return stored_table(spark, data_dir, name) or read_table(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    if not exists(spark, table_location(data_dir, name)):
        raise FileNotFoundError(
            f"There is no table {table_location(data_dir, name)} to follow"
        )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    pattern = table_location(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(pattern)
