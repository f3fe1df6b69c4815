"""Consecutive runs and adjacent rows in long time series, without one partition per series.

Each series is split into time buckets of a few weeks (the `slab` column), which are processed in
parallel. Only the boundary rows, at most two per bucket, are then grouped by series to resolve
results that span buckets. The input is read once and nothing is joined, so the results can back
lazy views.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from gridtide.functions.clock import (
    explode_time_buckets,
    elapsed_micros,
    to_micros,
    shift_timestamp,
    time_bucket,
)
from gridtide.schemas import TIME

TIME_BUCKET_WIDTH = timedelta(weeks=4)

Aggregate = Callable[[str], Column]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    step: timedelta,
    measures: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Aggregate each key's maximal runs of rows exactly `step` apart into one row per run.

    Args:
        df: Input rows, with timestamps that are unique within a key.
        keys: The columns that identify a series.
        step: The interval between consecutive rows of a run.
        measures: Output name to (aggregate, input column). The aggregate must give the same result
            when applied to its own partial results, as `sum`, `min` and `max` do.

    Returns:
        The keys, `run_start`, `run_last`, `run_length` and the measures.
    """
    bucket_window = _bucket_window(keys, TIME)
    previous_time = lag(TIME).over(bucket_window)
    partial_runs = (
        df.withColumn("slab", time_bucket(TIME, TIME_BUCKET_WIDTH))
        .withColumns(
            {
                "continues": _is_consecutive(previous_time, TIME, step),
                "opens_slab": previous_time.isNull(),
                "closes_slab": lead(TIME).over(bucket_window).isNull(),
            }
        )
        .withColumn("piece_start", _latest_run_start(TIME, bucket_window))
        .groupBy(*keys, "slab", "piece_start")
        .agg(
            F.max(TIME).alias("run_last"),
            count("*").alias("run_length"),
            bool_or("opens_slab").alias("opens_slab"),
            bool_or("closes_slab").alias("closes_slab"),
            *(
                aggregate(column).alias(name)
                for name, (aggregate, column) in measures.items()
            ),
        )
    )
    boundary_window = _boundary_window(keys, "piece_start")
    continues_run = _is_consecutive(
        lag("run_last").over(boundary_window), "piece_start", step
    )
    return (
        partial_runs.withColumn(
            "seam", _boundary_key(col("opens_slab") | col("closes_slab"))
        )
        .withColumn("continues", col("opens_slab") & continues_run)
        .withColumn("run_start", _latest_run_start("piece_start", boundary_window))
        .groupBy(*keys, "seam", "run_start")
        .agg(
            F.max("run_last").alias("run_last"),
            F.sum("run_length").alias("run_length"),
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items()),
        )
        .drop("seam")
    )


def label_runs(df: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Add `run_id` (1, 2, ... per key, in time order) and `run_position` (from 1 in each run).

    Runs are defined as in `collapse_runs`. Rows are numbered within their bucket. Offsets from
    earlier buckets are then computed on each bucket's last row and applied to the whole bucket.
    """
    bucket_window = _bucket_window(keys, TIME)
    numbered_df = (
        df.withColumn("slab", time_bucket(TIME, TIME_BUCKET_WIDTH))
        .withColumns(
            {
                "continues": _is_consecutive(lag(TIME).over(bucket_window), TIME, step),
                "closes_slab": lead(TIME).over(bucket_window).isNull(),
                "slab_start": F.min(TIME).over(_cumulative_window(bucket_window)),
                "slab_row": row_number().over(bucket_window),
            }
        )
        .withColumns(
            {
                "slab_run": count_if(~col("continues")).over(
                    _cumulative_window(bucket_window)
                ),
                "start_row": _latest_run_start("slab_row", bucket_window),
            }
        )
    )
    full_bucket_window = Window.partitionBy("slab", *keys)
    runs_before, carried_rows = (
        F.max(when(col("closes_slab"), col(name))).over(full_bucket_window)
        for name in ("runs_before", "carried_rows")
    )
    position_offset = when(col("slab_run") == 1, carried_rows).otherwise(0)
    return _with_bucket_offsets(numbered_df, keys, step).select(
        *df.columns,
        (runs_before + col("slab_run")).alias("run_id"),
        (position_offset + col("slab_row") - col("start_row") + 1).alias(
            "run_position"
        ),
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    predicate: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Pair each row with the previous row in its series, regardless of the time between them.

    Args:
        df: The input time series.
        keys: The columns that identify a series.
        columns: The columns to include, timestamp first; rows are ordered by all of them.
        predicate: A filter on the two rows. It is applied before the boundary rows are combined,
            so a selective filter reduces the size of the second shuffle.

    Returns:
        The keys and the structs `earlier` and `later`.
    """
    earlier, later = col("earlier"), col("later")
    pair_filter = earlier.isNotNull() & (
        lit(True) if predicate is None else predicate(earlier, later)
    )
    bucket_window = _bucket_window(keys, *columns)
    return (
        df.withColumns(
            {
                "slab": time_bucket(columns[0], TIME_BUCKET_WIDTH),
                "later": struct(*columns),
            }
        )
        .withColumns(
            {
                "earlier": lag(later).over(bucket_window),
                "closes_slab": lead(columns[0]).over(bucket_window).isNull(),
            }
        )
        .withColumn("seam", _boundary_key(earlier.isNull() | col("closes_slab")))
        .filter(col("seam").isNull() | pair_filter)
        .select(
            *keys,
            coalesce(earlier, lag(later).over(_boundary_window(keys, "later"))).alias(
                "earlier"
            ),
            later,
        )
        .filter(pair_filter)
    )


def with_overlapping_buckets(
    df: DataFrame,
    timestamp: Column,
    reach: timedelta,
    width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add the bucket column `slab` for a window that looks `reach` ahead (or back, if negative).

    Rows near a boundary are duplicated into the adjacent bucket that needs them, with `is_own`
    false. Partition the window by the series keys and `slab`, then filter on `is_own`.
    """
    overlap_bound = shift_timestamp(timestamp, -reach)
    first, last = (
        (overlap_bound, timestamp)
        if reach > timedelta()
        else (timestamp, overlap_bound)
    )
    return df.withColumn("slab", explode_time_buckets(first, last, width)).withColumn(
        "is_own", col("slab") == time_bucket(timestamp, width)
    )


def _with_bucket_offsets(
    numbered_df: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Add the offsets `runs_before` and `carried_rows` to each bucket's last row.

    `runs_before` counts the runs that ended before the bucket. `carried_rows` counts the rows that
    the bucket's first run has in earlier buckets. Neither value is meaningful on other rows.
    """
    boundary_window = _boundary_window(keys, TIME)
    continues_run = col("carries")
    run_count = col("slab_run")
    row_count = col("slab_row")
    last_run_start = when(
        ~continues_run | (run_count > 1), col("rows_before") + col("start_row")
    )
    previous_run_start = F.max(last_run_start).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_rows = when(
        continues_run, col("rows_before") - previous_run_start + 1
    ).otherwise(0)
    return (
        numbered_df.withColumn("seam", _boundary_key(col("closes_slab")))
        .withColumns(
            {
                "carries": _is_consecutive(
                    lag(TIME).over(boundary_window), "slab_start", step
                ),
                "rows_before": F.sum(row_count).over(
                    _cumulative_window(boundary_window)
                )
                - row_count,
            }
        )
        .withColumns(
            {
                "runs_before": F.sum(run_count - continues_run.cast("int")).over(
                    _cumulative_window(boundary_window)
                )
                - run_count,
                "carried_rows": carried_rows,
            }
        )
    )


def _bucket_window(keys: Sequence[str], *order_by: str) -> WindowSpec:
    return Window.partitionBy("slab", *keys).orderBy(*order_by)


def _boundary_key(is_boundary: Column) -> Column:
    """Return a partition key: null for boundary rows, to group them per series, else the bucket."""
    return when(~is_boundary, col("slab"))


def _boundary_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return Window.partitionBy("seam", *keys).orderBy(order_by)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_consecutive(earlier: Column, later: str, step: timedelta) -> Column:
    return elapsed_micros(earlier, later).eqNullSafe(to_micros(step))


def _latest_run_start(column: str, window: WindowSpec) -> Column:
    return F.max(when(~col("continues"), col(column))).over(_cumulative_window(window))
