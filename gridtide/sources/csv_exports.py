"""Publish standard CSV exports, replacing the previous export as a unit.

A new export is written to a staging path and renamed to `_next` once complete. Old and new files
can only be swapped one at a time, so the folder is renamed to a hidden path during the swap.
Readers see the complete old export, no folder, or the complete new export. The path names alone
record progress, so `finish_export` can resume an interrupted swap from any step.

A folder that also contains unrelated files is never renamed. In that case, this library's readers
reject a partially swapped export, and other tools can detect it by the missing `_SUCCESS` file.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide.store.folders import exists, list_folder, qualify_path, rename

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PARTS, _MARKER = "part-*.csv", "_SUCCESS"
_HISTORY = "_history"
_NEXT = "_next"
_ARRIVING = "_arriving"


def publish_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Publish `rows` to `folder` as UTF-8 CSV files with headers, and read them back.

    The previous export is archived under `_history`, which readers of the folder ignore.
    All values round-trip unchanged, except that empty strings are read back as null.
    """
    spark = rows.sparkSession
    finish_export(spark, folder)
    staging_path = _new_history_path(folder)
    rows.write.options(**_CSV_OPTIONS).csv(staging_path)
    rename(spark, staging_path, f"{folder}/{_NEXT}")
    finish_export(spark, folder)
    return read_export(spark, folder, rows.schema)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the CSV export in `folder`, failing if it is incomplete."""
    require_complete_export(spark, folder)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder, pathGlobFilter=_PARTS)


def require_complete_export(spark: SparkSession, folder: str) -> None:
    """Raise an OSError if the export in `folder` has an unfinished file swap."""
    if _is_swap_in_progress(spark, folder) or exists(spark, _swap_path(spark, folder)):
        raise OSError(
            f"The export to {folder} is unfinished; run it again or call finish_export"
        )


def finish_export(spark: SparkSession, folder: str) -> None:
    """Commit a fully written pending export, if any, resuming an interrupted swap."""
    swap_path = _swap_path(spark, folder)
    if _is_swap_in_progress(spark, folder) and all(
        map(_is_export_entry, list_folder(spark, folder))
    ):
        rename(spark, folder, swap_path)
    work_dir = swap_path if exists(spark, swap_path) else folder
    if exists(spark, f"{work_dir}/{_NEXT}"):
        for name in _list_export_files(spark, work_dir):
            rename(spark, f"{work_dir}/{name}", f"{work_dir}/{_NEXT}/replaced/{name}")
        rename(spark, f"{work_dir}/{_NEXT}", f"{work_dir}/{_ARRIVING}")
    if exists(spark, f"{work_dir}/{_ARRIVING}"):
        for name in reversed(_list_export_files(spark, f"{work_dir}/{_ARRIVING}")):
            rename(spark, f"{work_dir}/{_ARRIVING}/{name}", f"{work_dir}/{name}")
        rename(spark, f"{work_dir}/{_ARRIVING}", _new_history_path(work_dir))
    if work_dir == swap_path:
        rename(spark, swap_path, folder)


def _list_export_files(spark: SparkSession, folder: str) -> list[str]:
    """List `_SUCCESS` before the part files, so that a swap removes it first and adds it last."""
    names = sorted(list_folder(spark, folder))
    return [name for name in names if name == _MARKER or fnmatch(name, _PARTS)]


def _is_export_entry(name: str) -> bool:
    return name in (_MARKER, _HISTORY, _NEXT, _ARRIVING) or fnmatch(name, _PARTS)


def _is_swap_in_progress(spark: SparkSession, folder: str) -> bool:
    return any(name in (_NEXT, _ARRIVING) for name in list_folder(spark, folder))


def _swap_path(spark: SparkSession, folder: str) -> str:
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return f"{parent}/_{name}.exchanging"


def _new_history_path(folder: str) -> str:
    return (
        f"{folder}/{_HISTORY}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
