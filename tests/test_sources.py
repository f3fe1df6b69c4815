"""Tests for reading indexes, documents, holiday files, landing directories and remote sources."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from gridtide.sources import documents, holiday_files, indexes, remote, transports
from gridtide.sources.holiday_rules import de_lu_rules, expand_rules
from gridtide.sources.requests import normalize_requests
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records
from tests.rows import at, holiday_file, to_epoch_ms, payload


def test_holiday_parsing_trims_and_casts_all_fields_except_source(spark):
    files = [holiday_file("2025-01-01,\t New Year's Day ,DE,true, gazette ")]
    parsed_df = holiday_files.parse_holiday_files(
        rows.table(spark, "holiday_files", files)
    )
    actual = records(parsed_df, *holiday_files.HOLIDAY_COLUMNS)
    assert actual == [(date(2025, 1, 1), "New Year's Day", "DE", True, " gazette ")]


@pytest.mark.parametrize(
    ("date_format", "read"), [(None, None), ("dd.MM.yyyy", date(2025, 10, 3))]
)
def test_holiday_date_format_defaults_to_iso_and_can_be_overridden(
    spark, date_format, read
):
    files_df = rows.table(
        spark, "holiday_files", [holiday_file("03.10.2025,Unity,DE,1,")]
    )
    parsed_df = holiday_files.parse_holiday_files(files_df, date_format)
    assert records(parsed_df, "holiday_date") == [(read,)]


def test_holiday_file_status_reports_first_failed_check(spark):
    lines = ["soon,,,on,", "2025-01-01,,,on,", "2025-01-01, ,,1,", "2025-01-01,A,\t,1"]
    files = [holiday_file(header="holiday_date,holiday_name"), holiday_file()]
    files += [holiday_file("2025-01-02,B,DE,0,", line) for line in [*lines, ""]]
    parsed_df = holiday_files.parse_holiday_files(
        rows.table(spark, "holiday_files", files)
    )
    status_df = (
        holiday_files.validate_holiday_files(parsed_df)
        .orderBy("file_id")
        .drop("file_id")
    )
    assert records(status_df) == [
        ("missing_columns", "is_nationwide, region, source", *[None] * 5),
        ("no_rows", None, 0, 0, 0, 0, 0),
        ("bad_date", None, 2, 1, 1, 1, 1),
        ("bad_boolean", None, 2, 0, 1, 1, 1),
        ("blank_name", None, 2, 0, 0, 1, 1),
        ("blank_region", None, 2, 0, 0, 0, 1),
        ("ok", None, 1, 0, 0, 0, 0),
    ]


def test_holiday_export_is_sorted_overwrites_previous_output_and_round_trips(
    spark, tmp_path
):
    holiday_files.export_holidays(expand_rules(de_lu_rules(spark)), str(tmp_path))
    calendar_df = expand_rules(de_lu_rules(spark), 2024, 2024)
    assert_same_rows(
        holiday_files.export_holidays(calendar_df, str(tmp_path)), calendar_df
    )
    assert spark.read.csv(str(tmp_path), header=True).count() == calendar_df.count()
    files_df = holiday_files.read_holiday_files(spark, str(tmp_path))
    parsed_df = holiday_files.parse_holiday_files(files_df).orderBy(
        "file_id", "record_index"
    )
    sort_columns = ("holiday_date", "region", "holiday_name")
    assert records(parsed_df, *sort_columns) == sorted_records(
        calendar_df, *sort_columns
    )


def test_http_transport_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(opener, url, timeout):
        raise HTTPError(url, 503, "busy", None, io.BytesIO(b"later"))

    monkeypatch.setattr("urllib.request.OpenerDirector.open", raise_http_error)
    assert transports.http_transport("https://feeds.example/x", 20) == (503, b"later")
