"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_VERSION_NAME = re.compile(r"version=(\d+)")
_MANIFEST = "_manifest.json"


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified form of `location`, with its scheme and absolute path."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    fs, path = hadoop_path(spark, directory)
    statuses = fs.listStatus(path) if fs.exists(path) else ()
    return [status.getPath().getName() for status in statuses]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def disk_usage(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes."""
    fs, path = hadoop_path(spark, directory)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


class VersionedFolder:
    """An output directory that is updated by writing a new `version=N` subdirectory.

    A version is committed once its manifest exists, so an interrupted job leaves the previous
    version current. Nothing is ever overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._files, self._path = hadoop_path(spark, self.root)
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, list_folder(spark, self.root))
        )
        self._last_seen = max((int(match[1]) for match in matches), default=0)

    def location(self, version: int) -> str:
        """Return the directory of the given version."""
        return f"{self.root}/version={version}"

    def current(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version = self._current_version()
        return None if version is None else self.location(version)

    def manifest(self) -> dict[str, Any] | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        version = self._current_version()
        if version is None:
            return None
        with closing(self._files.open(self._manifest_path(version))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def next_version(self) -> int:
        """Return the next number not used by any committed or uncommitted version."""
        # Version numbers are contiguous, so a long-running job need not list the directory again.
        while self._files.exists(self._manifest_path(self._last_seen + 1).getParent()):
            self._last_seen += 1
        return self._last_seen + 1

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a version by writing its manifest to a temporary file and renaming it."""
        manifest_path = self._manifest_path(version)
        temp_path = manifest_path.suffix(".draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        if not self._files.rename(temp_path, manifest_path):
            raise OSError(f"Could not commit {self.location(version)}")

    def publish(self, write: Callable[[str], None]) -> str:
        """Call `write` with the next version's path, commit the version and return the path."""
        version = self.next_version()
        write(self.location(version))
        self.commit(version, {})
        return self.location(version)

    def publish_parquet(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and return a DataFrame over the written files."""
        return df.sparkSession.read.schema(df.schema).parquet(
            self.publish(df.write.parquet)
        )

    def _current_version(self) -> int | None:
        newest_first = range(self.next_version() - 1, 0, -1)
        return next(
            (v for v in newest_first if self._files.exists(self._manifest_path(v))),
            None,
        )

    def _manifest_path(self, version: int) -> Any:
        return self._path.suffix(f"/version={version}/{_MANIFEST}")


def publish_parquet(df: DataFrame, directory: str) -> DataFrame:
    """Write `df` as the next version of `directory` and return a DataFrame over its files."""
    return VersionedFolder(df.sparkSession, directory).publish_parquet(df)
