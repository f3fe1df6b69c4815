"""Write file formats that Spark has no writer for, from tasks that may fail or be retried."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from gridtide.operators.shipping import register_pickle_by_value
from gridtide.sources.landing import open_location
from gridtide.store.folders import hadoop_path, qualify_path

register_pickle_by_value(__name__)

_BUFFER_BYTES = 1024**2


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the task output folder and return its qualified path. It must be new or empty."""
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    if fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def task_file_name(suffix: str) -> str:
    """Return a file name that is unique to this partition and stable across task retries."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, renamed to `name` on success and deleted on failure."""
    fs, root = open_location(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{root}/{name}")
