"""Tests for batch jobs: conflict resolution, reruns and failure recovery."""

import csv
from dataclasses import replace

import pytest
from gridtide.analysis.audits import count_constraint_violations
from gridtide.analysis.events import find_price_events
from gridtide.analysis.history import build_version_history
from gridtide.jobs.backfill import backfill
from gridtide.jobs.event_table import refresh_events
from gridtide.jobs.holiday_load import load_holidays
from gridtide.jobs.refresh import refresh_store
from gridtide.store.market_store import Store
from tests import rows
from tests.awkward_tables import write_tables
from tests.comparing import records, sorted_records
from tests.rows import at, holiday_file, payload

COUNTS = ("selected_chunk_count", "processed_chunk_count", "measurement_row_count")


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: Store(
        spark, str(tmp_path / "store"), write_tables(tmp_path, tables)
    )


def raise_interrupted(*args):
    raise InterruptedError


def read_store_tables(store):
    tables = {
        name: getattr(store, name)
        for name in ("raw_imports", "measurements", "holidays")
    }
    return {name: table.read() for name, table in tables.items()}


def test_holiday_upsert_keeps_last_record_and_preserves_existing_ids(spark, store_of):
    existing = [
        rows.holiday("2025-01-01", "A", source="gazette"),
        rows.holiday("2025-01-01", "B"),
    ]
    store = store_of(holidays=existing)
    files = [
        holiday_file(
            "2025-01-01,A,DE,true,x", "2025-01-01,A,DE,false,", "2025-01-01,a,DE,1,"
        )
    ]
    files.append(holiday_file("2025-01-01,A,DE,true,x", "soon,C,DE,true,"))
    result = load_holidays(store, rows.table(spark, "holiday_files", files))
    assert (result.record_count, records(result.rejected_files, "status")) == (
        3,
        [("bad_date",)],
    )
    assert sorted_records(
        result.outcomes, "holiday_name", "is_nationwide", "source", "outcome"
    ) == [
        ("A", False, None, "updated"),
        ("B", True, None, "kept"),
        ("a", True, None, "inserted"),
    ]
    ids = [existing[0]["id"], existing[1]["id"], existing[1]["id"] + 1]
    assert sorted_records(store.holidays.read(), "holiday_name", "id") == [
        *zip("ABa", ids)
    ]
