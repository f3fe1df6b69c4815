"""Join strategy selection based on actual row counts.

Spark estimates a join side's size from its size on disk. Time series compress about 30x and JSON
chunks explode into hundreds of rows each, so that estimate can make it broadcast millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(row_count: int) -> bool:
    """Check whether `row_count` narrow rows are within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def shuffled(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data.

    A sort-merge join can spill to disk and split skewed partitions.
    """
    return side.hint("merge")


def sized(side: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a join side with narrow rows if it is small enough, else hint a sort-merge join.

    Unless `row_count` is provided, the side is counted, which triggers a Spark job.
    """
    if row_count is None:
        row_count = side.count()
    return broadcast(side) if fits_broadcast(row_count) else shuffled(side)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions before they fan out.

    Adaptive query execution sizes a stage by its input, and would otherwise coalesce such a small
    input into a single task.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
