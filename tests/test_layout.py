"""Test that deletes, compactions and large inserts process and modify only the affected data."""

import re
from random import Random
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from gridtide.operators import joins
from gridtide.operators.footprint import Weeks
from gridtide.store import layout
from gridtide.store.folders import VersionedFolder
from gridtide.store.layout import Part, weeks_to_compact
from gridtide.store.tables import StoredTable
from tests import rows
from tests.comparing import physical_plan, sorted_records

SCHEMA = "id long, region string, ms long"
WEEK_HOURS = 168
# A Monday that falls on a partition boundary for every span, and its week index.
MONDAY = rows.to_epoch_ms("2023-12-18")
FIRST_WEEK = 2816


def hourly_rows(hours, region="A", first_id=0):
    return [(first_id + hour, region, MONDAY + hour * 3_600_000) for hour in hours]


@pytest.fixture
def frame(spark):
    return lambda data: rows.table(spark, SCHEMA, data)


@pytest.fixture
def table_of(spark, tmp_path, frame):
    def create_table(seed_rows=None, **options):
        if seed_rows is not None:
            frame(seed_rows).write.parquet(str(tmp_path / "seed"))
            options["seed"] = str(tmp_path / "seed")
        root = str(tmp_path / "a table")
        return StoredTable(
            spark, root, SCHEMA, time_ms="ms", series=["region"], **options
        )

    return create_table


def insert(table, batch_df):
    return table.insert_unseen(batch_df, ["id"], table.footprint_of(batch_df))


def delete(table, *ids, **options):
    return table.delete(
        rows.table(table.spark, "id long", [(id_,) for id_ in ids]), **options
    )


def count_last_written_rows(table):
    reader = table.spark.read.schema(SCHEMA)
    return reader.parquet(f"{table.root}/version={table.state.version}").count()


@pytest.mark.parametrize("is_compacted", [False, True])
def test_deleting_one_row_rewrites_only_its_week(table_of, is_compacted):
    stored_rows = hourly_rows(range(70 * WEEK_HOURS))
    table = table_of(stored_rows)
    if is_compacted:
        table.compact()
    assert sorted_records(delete(table, 5000)) == [stored_rows.pop(5000)]
    assert count_last_written_rows(table) == WEEK_HOURS - 1
    assert (
        sorted_records(StoredTable(table.spark, table.root, SCHEMA).read())
        == stored_rows
    )


def test_delete_skips_unaffected_parts_and_weeks_outside_filter(table_of, frame):
    table = table_of()
    table.append(frame(hourly_rows(range(400))))
    table.append(frame(hourly_rows([0, 1, 200], "B", first_id=1000)))
    assert delete(table, 1000, 1200, within=Weeks(frozenset([FIRST_WEEK]))).count() == 1
    assert (count_last_written_rows(table), table.read().count()) == (1, 402)
    version = table.state.version
    assert delete(table, -1, None).isEmpty() and table.state.version == version


@pytest.mark.parametrize(
    ("rows_per_file", "folders"), [(100, 16), (1000, 2), (10_000, 1)]
)
def test_partition_granularity_adapts_to_rows_per_file(
    table_of, frame, rows_per_file, folders
):
    table = table_of(rows_per_file=rows_per_file)
    insert(table, frame(hourly_rows(range(16 * WEEK_HOURS))))
    week_df = table.read(Weeks(frozenset([FIRST_WEEK + 3])))
    assert (len(table.read().inputFiles()), len(week_df.inputFiles())) == (folders, 1)
    assert sorted_records(week_df) == hourly_rows(range(3 * WEEK_HOURS, 4 * WEEK_HOURS))


def test_compaction_merges_only_fragmented_partitions_and_is_idempotent(
    table_of, frame
):
    table = table_of(hourly_rows(range(0, 130 * WEEK_HOURS, 24)))
    table.compact()
    old_files = set(table.read().inputFiles())
    for hour in (1, 2, 3):
        table.append(frame(hourly_rows([hour])))
    expected = sorted_records(table.read())
    old_version = table.state.version
    table.compact()
    files = set(table.read().inputFiles())
    version = table.state.version
    assert (len(files), len(files & old_files), sorted_records(table.read())) == (
        3,
        2,
        expected,
    )
    table.compact()
    assert table.state.version == version
    changes = table.changes_since(old_version)
    assert changes.rows.isEmpty() and not changes.thinned
    assert (3,) in sorted_records(table.changes_since(old_version - 1).rows, "id")


def test_compaction_purges_deleted_rows_from_active_files(spark, table_of, frame):
    table = table_of()
    table.append(frame(hourly_rows(range(400))))
    delete(table, 7)
    table.compact()
    assert spark.read.parquet(*map(unquote, table.read().inputFiles())).count() == 399


def test_compaction_skips_large_files_without_retired_rows():
    parts = [
        Part(1, span=1, buckets=0, newest=1, weeks=[0, 1, 9]),
        Part(2, span=8, buckets=0, newest=2, weeks=[8], retired=[9]),
        Part(3, span=8, buckets=0, newest=3, weeks=[1, 2, 30]),
        Part(4, span=1, buckets=0, newest=4, weeks=[5, 40]),
    ]

    def get_disk_usage(path):
        return 1, layout.SMALL_FILE_BYTES if path < "version=3" else 10

    assert weeks_to_compact(parts, get_disk_usage, has_seed=False) == {
        2: {8},
        3: {1, 2},
        4: {5},
    }


@pytest.mark.parametrize(
    "change", [StoredTable.compact, lambda table: delete(table, 1)]
)
def test_rewrite_interrupted_before_commit_leaves_table_unchanged(
    table_of, monkeypatch, change
):
    def fail_commit(*args):
        raise InterruptedError

    table = table_of(hourly_rows(range(400)))
    monkeypatch.setattr(VersionedFolder, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        change(table)
    assert sorted_records(table.read()) == hourly_rows(range(400))


def test_large_insert_does_not_shuffle_existing_keys(
    spark, table_of, frame, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    table = table_of(hourly_rows(range(0, 900, 3)))
    assert insert(table, frame(hourly_rows(range(0, 600, 2)))).count() == 200

    plans, original_add = [], StoredTable._add

    def capture_plan_and_add(self, state, batch_df, part):
        plans.append(physical_plan(batch_df))
        return original_add(self, state, batch_df, part)

    monkeypatch.setattr(StoredTable, "_add", capture_plan_and_add)
    inserted_df = insert(table, frame(hourly_rows(range(600)) * 2))
    assert sorted_records(inserted_df) == hourly_rows(
        h for h in range(600) if h % 2 and h % 3
    )
    (plan,) = plans
    assert plan.count("Bucketed: true") == 2
    assert len(re.findall(r"^\(\d+\) \w*Exchange", plan, re.MULTILINE)) == 1
    assert spark.sql("SHOW TABLES LIKE 'gridtide*'").isEmpty()


@pytest.mark.parametrize("seed", [0, 1])
def test_table_and_change_feed_match_reference_model_after_random_writes(
    table_of, frame, monkeypatch, seed
):
    rng = Random(seed)
    hours = range(-30 * WEEK_HOURS, 30 * WEEK_HOURS, 97)
    expected = {row[2]: row for row in hourly_rows(rng.sample(hours, 30))}
    table = table_of([*expected.values()], rows_per_file=4)
    replica = set(expected.values())
    synced_version = table.state.version
    operations = ["small", "large", "delete"] * 2 + ["compact"]
    for step, operation in enumerate(rng.sample(operations, len(operations)), start=1):
        monkeypatch.setattr(
            joins, "MAX_BROADCAST_ROWS", 0 if operation == "large" else 1000
        )
        if operation == "compact":
            table.compact()
        elif operation == "delete":
            delete(
                table, *(expected.pop(ms)[0] for ms in rng.sample(sorted(expected), 4))
            )
        else:
            batch = hourly_rows(rng.sample(hours, 20), first_id=step * 100_000)
            insert(table, frame(batch))
            expected = {row[2]: row for row in batch} | expected
        assert sorted_records(table.read()) == sorted(expected.values())
        if step % 2:
            changes = table.changes_since(synced_version)
            synced_version = table.state.version
            retained_df = frame([*replica]).filter(~changes.thinned.contain(col("ms")))
            replica = set(sorted_records(retained_df.union(changes.rows)))
            assert replica == set(expected.values())


def test_rejects_legacy_table_layout(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).commit(
        1, {"version": 1, "parts": [1], "retired": []}
    )
    with pytest.raises(ValueError, match="laid out by year"):
        StoredTable(spark, str(tmp_path), SCHEMA)
