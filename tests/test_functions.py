"""Test column expressions against Python reference implementations and hand-computed cases."""

import csv
import io
import json
from contextlib import suppress
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from gridtide.functions import calendar, clock, json_bodies, labels, numbers, text
from gridtide.market import BERLIN, Period
from tests import rows
from tests.comparing import records, utc


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, value_type="string"):
        input_df = rows.table(
            spark, f"value {value_type}", [(value,) for value in values]
        )
        return [
            result for (result,) in records(input_df.select(column_fn(F.col("value"))))
        ]

    return evaluate


def test_parse_instant_defaults_to_berlin_time_without_offset(apply):
    cases = {
        "2025-01-01T01:00:00": "2025-01-01 00:00",
        "2025-07-01 01:00:00": "2025-06-30 23:00",
        "2024-03-31 02:30:00": "2024-03-31 01:30",
        "2024-10-27 02:30:00": "2024-10-27 00:30",
        "2025-01-01T01:00:00Z": "2025-01-01 01:00",
        "2025-01-01 01:00:00-03:30": "2025-01-01 04:30",
        "2025-01-01 18:00:00+18:00": "2025-01-01 00:00",
    }
    assert apply(lambda col: clock.parse_instant(col, BERLIN), cases) == [
        *map(utc, cases.values())
    ]


def test_parse_instant_returns_null_for_invalid_or_malformed_timestamps(apply):
    texts = [
        None,
        "",
        "2025-01-01",
        "2025-01-01 01:00",
        "2025-02-29 01:00:00",
        "2025-1-1 01:00:00",
    ]
    times = [
        "24:00:00",
        "01:00:60",
        "01:00:00.5",
        "01:00:00+18:01",
        "01:00:00\n",
        "01:00:00z",
    ]
    texts += [f"2025-01-01T{time}" for time in times]
    assert set(apply(lambda col: clock.parse_instant(col, BERLIN), texts)) == {None}


def test_parse_date_accepts_only_valid_iso_dates(apply):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01T",
        "0000-01-01",
    ]
    assert apply(clock.parse_date, texts) == [date(2024, 2, 29)] + [None] * 5


def test_period_localizes_naive_bounds_to_berlin_and_rejects_reversed_bounds():
    period = Period(
        datetime(2025, 1, 1, 1), datetime(2025, 1, 1, 3, tzinfo=timezone(timedelta()))
    )
    assert (period.start_ms, period.end_ms) == (
        rows.to_epoch_ms(0),
        rows.to_epoch_ms(3),
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period(datetime(2025, 1, 2), datetime(2025, 1, 1))


def test_easter_sunday_matches_dateutil(apply):
    years = range(1600, 4000)
    assert apply(calendar.easter_sunday, years, "int") == [
        easter(year) for year in years
    ]


def test_floor_division_is_exact_for_large_and_negative_numbers(apply):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert apply(lambda col: numbers.floor_div(col, 7), values, "long") == [
        n // 7 for n in values
    ]


def test_stored_value_rounds_half_away_from_zero_or_returns_null(apply):
    values = [1.0000005, -1.0000005, float("nan"), float("inf"), 1e12]
    expected = [Decimal("1.000001"), Decimal("-1.000001"), None, None, None]
    assert apply(numbers.stored_value, values, "double") == expected


def test_parse_boolean_accepts_common_spellings(apply):
    texts = [
        "true",
        "yes",
        "1",
        " Y\t",
        "T",
        "false",
        "no",
        "0",
        "\u00a0N",
        "F",
        "on",
        "",
        None,
    ]
    assert apply(text.parse_boolean, texts) == [True] * 5 + [False] * 5 + [None] * 3


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    inner = "a" + " " * 200_000 + "b"
    assert apply(text.strip, [f"\t\u00a0 {inner}\u3000\n", " "]) == [inner, ""]


def test_csv_splitting_matches_csv_module(apply):
    rng = Random(0)
    fragments = ["a", "ü", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    documents = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
    ]
    documents.append('"' + 'long ""cell"",\n' * 5000 + '",x')
    expected = [
        [r for r in csv.reader(io.StringIO(d, newline="")) if r] for d in documents
    ]
    assert (
        apply(
            lambda col: transform(text.split_csv_records(col), text.csv_cells),
            documents,
        )
        == expected
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(apply):
    # Synthetic payloads, most of them deliberately malformed.
    valid = [
        "{}",
        ' {"a" : [1, {"b": null}]}\n',
        '{"a":1,"a":2}',
        '{"broken":1,"complete":false}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        "[]",
        "[{}]",
        "{} x",
        "{},{}",
        "{}}",
        "{}]",
        "{'a':1}",
    ]
    body = json.dumps({"meta": {"note": 'a "b" [c]'}, "series": [[1, 2.5], [2, None]]})
    invalid += [body[:end] for end in range(len(body))] + [
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
    ]
    invalid += [
        '{"series":[[1000,1]]}],"x":[1',
        '{}],"body":[{}',
        '1],"body":[{}',
        "{}]} x",
        '""',
    ]
    assert apply(json_bodies.is_json_object, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_is_json_object_matches_json_module_on_corrupted_payloads(apply):
    def is_object(body):
        with suppress(ValueError):
            return isinstance(json.loads(body), dict)
        return False

    # Synthetic payloads, each with one random mutation.
    rng = Random(0)
    original = '{"body": [{"a": "x"}, {}], "series": [[1, 2.5], [2, null]]}'
    edits = ((rng.randrange(len(original) + 1), rng.randrange(4)) for _ in range(3000))
    fragments = [*'[]{},:" 1', "", "],", "}]", '"body":[']
    bodies = [
        original[:pos] + rng.choice(fragments) + original[pos + n :] for pos, n in edits
    ]
    assert apply(json_bodies.is_json_object, bodies) == list(map(is_object, bodies))


def test_label_formatting(apply):
    assert apply(labels.percent_label, [12.34, 0.25, None], "double") == [
        "12.3%",
        "0.2%",
        None,
    ]
    assert apply(labels.share_label, [0.42], "double") == ["42%"]
    assert apply(labels.hours_label, [4.5, 5.0], "double") == ["4.5 h", "5.0 h"]
    assert apply(labels.runtime_label, [2], "int") == ["2 h minimum runtime"]
