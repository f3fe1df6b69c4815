"""Tests for splitting large CSV files on record boundaries and replacing exports atomically."""

from itertools import count
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, substring_index

from gridtide.jobs.holiday_load import load_holidays
from gridtide.sources import csv_exports
from gridtide.sources.csv_exports import finish_export, publish_csv, read_export
from gridtide.sources.holiday_files import (
    validate_holiday_files,
    parse_holiday_files,
    read_holiday_files,
)
from gridtide.store.folders import rename
from gridtide.store.market_store import Store
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records
from tests.rows import HOLIDAY_HEADER

# Synthetic fragments used to build deliberately malformed CSV files.
CSV_FRAGMENTS = (
    "2025-01-01,",
    "DE,1,",
    "é😀",
    '"',
    '""',
    ',"',
    '",',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    " ",
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_split_files_parse_and_validate_like_whole_files(
    spark, tmp_path, lines_per_block
):
    rng = Random(lines_per_block)
    headers = [
        f"{HOLIDAY_HEADER}\n",
        f'\n\r\n\n"x\n\ny",{HOLIDAY_HEADER}\r\n',
        "region\n",
        "",
    ]
    bodies = ["\n\n", HOLIDAY_HEADER, f'{HOLIDAY_HEADER}\n2025-01-01,A,DE,1,"open\nend']
    bodies += [
        header + "".join(rng.choices(CSV_FRAGMENTS, k=60)) for header in headers * 15
    ]
    for file_id, body in enumerate(bodies):
        (tmp_path / f"{file_id}.csv").write_bytes(
            body.encode(rng.choice(["utf-8", "utf-8-sig"]))
        )

    split_df = read_holiday_files(spark, str(tmp_path), lines_per_block)
    split_df = split_df.withColumn(
        "file_id", substring_index("file_name", ".", 1).cast("long")
    )
    whole_df = rows.table(spark, "file_id long, body string", [*enumerate(bodies)])
    actual_df, expected_df = (
        parse_holiday_files(files_df).withColumn(
            "record_index", col("record_index").cast("long")
        )
        for files_df in (split_df, whole_df)
    )
    assert split_df.count() > 2 * len(bodies)
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        validate_holiday_files(actual_df), validate_holiday_files(expected_df)
    )


def test_large_file_is_parsed_in_parallel_preserving_order(
    spark, tmp_path, small_splits
):
    lines = [
        f'2025-01-01,"A\n2025-01-02,B,DE,1,",DE,1,{index}' for index in range(1500)
    ]
    csv_path = tmp_path / "large.csv"
    csv_path.write_text("\n".join([HOLIDAY_HEADER, *lines]))
    files_df = read_holiday_files(spark, str(csv_path), lines_per_block=50)
    assert files_df.agg(F.max(length("body"))).first()[0] < 1500
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parsed = (
        parse_holiday_files(files_df).withColumn("task", spark_partition_id()).toArrow()
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(set(records(parsed, "task"))) == 8
    assert sorted_records(parsed, "record_index", "source") == [
        (n, str(n)) for n in range(1500)
    ]
    result = load_holidays(Store(spark, str(tmp_path / "store")), files_df)
    assert (result.record_count, records(result.outcomes, "source")) == (
        1500,
        [("1499",)],
    )


def test_invalid_record_in_later_split_rejects_whole_file_once(spark, tmp_path):
    lines = [HOLIDAY_HEADER, *["2025-01-01,A,DE,1,"] * 9, "soon,A,DE,1,"]
    (tmp_path / "late fault.csv").write_text("\n".join(lines))
    files_df = read_holiday_files(spark, str(tmp_path), lines_per_block=2)
    result = load_holidays(Store(spark, str(tmp_path / "store")), files_df)
    assert records(result.rejected_files, "status", "record_count") == [
        ("bad_date", 10)
    ]
    assert result.outcomes.isEmpty()


@pytest.mark.parametrize("has_other_files", [False, True])
def test_interrupted_export_prevents_partial_reads_and_is_resumable(
    spark, tmp_path, monkeypatch, has_other_files
):
    export_dir = tmp_path / "report"
    old_ids = [0, 1, 2]
    new_ids = [5, 6, 7, 8]
    publish_csv(spark.range(0, 3, 1, 3), str(export_dir))
    if has_other_files:
        (export_dir / "notes.txt").write_text("kept")

    def rename_and_interrupt(*args):
        rename(*args)
        raise InterruptedError

    monkeypatch.setattr(csv_exports, "rename", rename_and_interrupt)
    with pytest.raises(InterruptedError):
        publish_csv(spark.range(5, 9, 1, 2), str(export_dir))
    for attempt in count():
        parts = export_dir.glob("*.csv")
        visible_ids = sorted(
            int(line) for part in parts for line in part.read_text().split()[1:]
        )
        if visible_ids not in (old_ids, new_ids):
            assert (
                export_dir.exists() == has_other_files
                and not (export_dir / "_SUCCESS").exists()
            )
            with pytest.raises(OSError, match="unfinished"):
                read_holiday_files(spark, str(export_dir))
        try:
            finish_export(spark, str(export_dir))
            break
        except InterruptedError:
            continue
    assert attempt > len(old_ids) + 2 and [
        path.name for path in tmp_path.iterdir()
    ] == ["report"]
    assert sorted_records(read_export(spark, str(export_dir), "id long")) == [
        (n,) for n in new_ids
    ]
    assert (export_dir / "notes.txt").exists() == has_other_files
    assert len([*export_dir.glob("_history/*/replaced/*.csv")]) == len(old_ids)
