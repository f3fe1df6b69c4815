"""Exact row numbers and ntiles in groups of any size.

A window function would process a whole group in one task. Here rows are range-partitioned, so a
large group is distributed across many tasks, and only one count per task and group is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from gridtide.functions.numbers import floor_div
from gridtide.operators.joins import sized
from gridtide.store.scratch import stage


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `group_size` and each row's zero-based `position` per key, sorted by `order_by`."""
    # Range boundaries are sampled, so stage the result to keep them consistent across both reads.
    ordered = stage(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = ordered.groupBy("slice", *keys).agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    window = Window.partitionBy(*keys)
    last_position = F.sum("size").over(window.orderBy("slice")) - 1
    offsets = partition_stats.select(
        "slice",
        *keys,
        (last_position - col("last_serial")).alias("offset"),
        F.sum("size").over(window).alias("group_size"),
    )
    lookup = (
        sized(stage(offsets)) if keys else sized(offsets, len(ordered.inputFiles()))
    )
    return ordered.join(lookup, ["slice", *keys]).select(
        *df.columns, (col("serial") + col("offset")).alias("position"), "group_size"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Prepend `output_col`, a global one-based row number sorted by `order_by`."""
    row_number = (col("position") + 1).alias(output_col)
    return with_position(df, (), order_by).select(row_number, *df.columns)


def with_tile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add `output_col`, equivalent to SQL's `ntile(num_tiles) OVER (ORDER BY order_by)`."""
    pos = col("position")
    row_count = col("group_size")
    base_size = floor_div(row_count, num_tiles)
    remainder = row_count % num_tiles
    tile = when(
        pos < remainder * (base_size + 1), floor_div(pos, base_size + 1)
    ).otherwise(floor_div(pos - remainder, greatest(base_size, lit(1))))
    return with_position(df, (), order_by).select(
        *df.columns, (tile + 1).cast("int").alias(output_col)
    )
