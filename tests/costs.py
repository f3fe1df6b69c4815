"""Helpers for measuring execution cost from Spark stage metrics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def rows_per_shuffle(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the number of shuffle records written by each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]
