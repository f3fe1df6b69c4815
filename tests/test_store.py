"""Tests for stored tables: atomic writes, seed data immutability, pruning and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when
from gridtide.operators.changes import diff_by_key
from gridtide.store import scratch
from gridtide.store.tables import PARTS_PER_MERGE, KeyedTable, StoredTable
from tests import rows
from tests.comparing import records, sorted_records


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2))
    failing_expr = when(col("id") == 50, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        table.append(spark.range(100).withColumn("id", failing_expr))
    spark.range(70, 80).write.parquet(str(tmp_path / "version=4"))
    table.append(spark.range(2, 3))
    assert sorted_records(StoredTable(spark, str(tmp_path), "id long").read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_write_is_rejected_when_concurrent_writer_commits_first(
    spark, tmp_path, monkeypatch
):
    table, concurrent_table = (
        StoredTable(spark, str(tmp_path), "id long") for _ in range(2)
    )
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_commit(writer, path):
        original_write(writer, path)
        monkeypatch.undo()
        concurrent_table.append(spark.range(1))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another writer"):
        table.append(spark.range(5, 6))
    assert records(table.read()) == [(0,)]


def test_delete_rewrites_only_affected_parts_and_preserves_seed_files(spark, tmp_path):
    seed_dir = tmp_path / "old data 100%ü"
    spark.range(0, 9, 1, 3).write.parquet(str(seed_dir))
    seed_snapshot = {path: path.read_bytes() for path in seed_dir.iterdir()}
    table = StoredTable(
        spark, str(tmp_path / "new table"), "id long", seed=str(seed_dir)
    )
    table.append(spark.range(9, 11))
    table.delete(spark.range(4, 5))
    versions_by_id = dict(records(table.read_with_versions()))
    assert versions_by_id == {**dict.fromkeys([0, 1, 2, 3, 5, 6, 7, 8], 3), 9: 2, 10: 2}
    table.delete(spark.range(5, 10))
    assert sorted_records(table.read()) == [(0,), (1,), (2,), (3,), (10,)]
    table.compact()
    assert (table.read().count(), len(table.read().inputFiles())) == (5, 1)
    assert {path: path.read_bytes() for path in seed_dir.iterdir()} == seed_snapshot


def test_small_appends_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, turn int", ["id"])
    table.upsert(spark.range(50_000).withColumn("turn", lit(0)))
    table.merge(
        diff_by_key(table.read().filter("id = 9"), table.read().limit(0), ["id"])
    )
    for batch in range(1, 25):
        table.upsert(spark.range(batch % 3).withColumn("turn", lit(batch)))
        parts = table.log.state.parts
        assert len(parts) <= PARTS_PER_MERGE + 3 and parts[0].version == 2
    assert sorted_records(table.read().filter("turn > 0 OR id = 9")) == [
        (0, 23),
        (1, 23),
    ]


def test_generated_ids_are_not_reused_after_delete(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long", first_id=100)
    null_ids_df = spark.range(3).select(lit(None).alias("id"))
    first_batch_df = table.append(null_ids_df)
    table.delete(first_batch_df)
    ids = sorted_records(first_batch_df) + sorted_records(table.append(null_ids_df))
    assert ids == [(n,) for n in range(100, 106)]


def test_keyed_table_returns_latest_record_per_key(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for batch, snapshot in enumerate(
        [[(1, 1), (2, 2)], [(2, None), (3, 3)], [(1, 5), (2, None)]]
    ):
        table.merge(
            diff_by_key(table.read(), rows.table(spark, schema, snapshot), ["key"]),
            batch,
        )
        assert sorted_records(table.read()) == snapshot
    table.compact()
    assert (table.log.read().count(), table.log.state.bookmark) == (2, 2)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    (staged_file,) = scratch.stage(spark.range(0, 1, 1, 1)).inputFiles()
    assert staged_file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")
