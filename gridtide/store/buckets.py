"""Read and write Parquet files bucketed by a key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only through its catalog. The tables created here are external and exist for
a single call, so the default in-memory catalog is sufficient and dropping them preserves the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType


def bucket_id(key_cols: Sequence[str], num_buckets: int) -> Column:
    """Return the ID of the bucket that Spark writes a row to."""
    return pmod(F.hash(*key_cols), lit(num_buckets))


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> None:
    """Write Parquet files to a new directory, bucketed and sorted by `key_cols`."""
    with _temp_table_name(spark) as name:
        writer.bucketBy(num_buckets, *key_cols).sortBy(*key_cols).saveAsTable(
            name, "parquet", path=path
        )


def read_buckets(
    spark: SparkSession, pattern: str, key_schema: StructType, num_buckets: int
) -> DataFrame:
    """Read the key columns from directories matching a glob, with one partition per bucket."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({key_schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(key_schema.names)}) INTO {num_buckets} BUCKETS LOCATION :pattern",
            {"pattern": pattern},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"gridtide_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
