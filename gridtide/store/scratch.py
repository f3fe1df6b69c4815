"""Working space for jobs, in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gridtide.operators.joins import sized
from gridtide.store.folders import hadoop_path

# (file system, path) of each scratch directory created in the current `short_lived_scratch` scope.
_short_lived: ContextVar[list[tuple]] = ContextVar("short_lived")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory accessible to all executors that is deleted on application exit."""
    location = (
        f"{_shared_root(spark).rstrip('/')}/gridtide-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _short_lived.get([]).append((fs, path))
    return location


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created in a `with` block or decorated job when it exits."""
    created_dirs: list[tuple] = []
    token = _short_lived.set(created_dirs)
    try:
        yield
    finally:
        _short_lived.reset(token)
        for fs, path in created_dirs:
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def stage(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch directory for reuse by downstream steps.

    Unlike a cache, the result survives executor loss, has no lineage, and lets each reader
    prune columns.
    """
    spark = rows.sparkSession
    location = f"{scratch_folder(spark, 'stage')}/rows"
    rows.write.options(**parquet_options).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def stage_observed(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect aggregate metrics during the write, without an extra Spark job."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage(rows.observe(observation, *metric_exprs)), observation.get


def stage_with_join_hint(df: DataFrame) -> DataFrame:
    """Stage a narrow join input and add a broadcast or shuffle hint based on its row count."""
    staged_df, metrics = stage_observed(df, rows=count("*"))
    return sized(staged_df, metrics["rows"])


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{Path(tempfile.gettempdir()).as_posix()}"
