"""Build a SparkSession with the recommended configuration for these jobs.

The library also works with any caller-provided session: results do not depend on the session time
zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Time series compress about 30x, so even a file of a few MB is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Loads and micro-batches repeat the same few dozen plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("gridtide")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_child_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temp views and the parent's checkpoint and shuffle settings."""
    child = spark.newSession()
    for key in ("spark.checkpoint.dir", "spark.sql.shuffle.partitions"):
        if (value := spark.conf.get(key, None)) not in (
            None,
            child.conf.get(key, None),
        ):
            child.conf.set(key, value)
    return child
