"""Test the generic operators against brute-force implementations on skewed data."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise
from random import Random
from statistics import quantiles

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtide.functions.clock import HOUR
from gridtide.operators import bitmaps, joins, ranks, runs, spans
from gridtide.operators.changes import diff_by_key
from gridtide.operators.components import connected_components
from gridtide.operators.dedupe import first_per_key, last_per_key
from gridtide.operators.footprint import MAX_PUSHED_RANGES, Footprint
from gridtide.operators.quartiles import (
    find_iqr_outliers,
    quartiles,
    low_cardinality_quartiles,
)
from gridtide.schemas import TIME
from tests import rows
from tests.comparing import physical_plan, records, sorted_records

TIME_BUCKET_HOURS = runs.TIME_BUCKET_WIDTH // HOUR


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def series():
    """Sorted timestamps per key: a multi-bucket run, plus dense, sparse and off-grid series."""
    rng = Random(0)
    hours = {
        "unbroken": range(4 * TIME_BUCKET_HOURS),
        "dense": [h for h in range(20 * TIME_BUCKET_HOURS) if rng.random() < 0.8],
        "sparse": rng.sample(range(-700 * TIME_BUCKET_HOURS, 0), 40),
        "off_grid": [
            h / 2
            for h in range(12 * TIME_BUCKET_HOURS)
            if rng.random() < (0.9, 0.2)[h % 2]
        ],
        "single": [5],
    }
    return {key: sorted(map(rows.at, values)) for key, values in hours.items()}


@pytest.fixture(scope="module")
def series_table(spark, series):
    data = [
        (key, ts, ts.day) for key, timestamps in series.items() for ts in timestamps
    ]
    return rows.table(spark, f"key string, {TIME} timestamp, day long", data)


def split_into_runs(timestamps):
    hourly_runs = [[timestamps[0]]]
    for earlier, later in pairwise(timestamps):
        if later - earlier != HOUR:
            hourly_runs.append([])
        hourly_runs[-1].append(later)
    return hourly_runs


def test_collapse_runs(series, series_table):
    runs_df = runs.collapse_runs(series_table, ["key"], HOUR, {"days": (F.sum, "day")})
    assert sorted_records(runs_df) == sorted(
        (key, run[0], run[-1], len(run), sum(ts.day for ts in run))
        for key, timestamps in series.items()
        for run in split_into_runs(timestamps)
    )


def test_label_runs(series, series_table):
    assert sorted_records(
        runs.label_runs(series_table, ["key"], HOUR).drop("day")
    ) == sorted(
        (key, ts, run_id, position)
        for key, timestamps in series.items()
        for run_id, run in enumerate(split_into_runs(timestamps), start=1)
        for position, ts in enumerate(run, start=1)
    )


@pytest.mark.parametrize(
    "keep", [None, lambda earlier, later: earlier.day != later.day]
)
def test_consecutive_pairs(series, series_table, keep):
    pairs_df = runs.consecutive_pairs(series_table, ["key"], [TIME, "day"], keep)
    actual_df = pairs_df.select("key", col("earlier")[TIME], col("later")[TIME])
    assert sorted_records(actual_df) == sorted(
        (key, *pair)
        for key, timestamps in series.items()
        for pair in pairwise(timestamps)
        if keep is None or keep(*pair)
    )


def test_find_gaps(series, series_table):
    duplicated_df = series_table.union(series_table)
    gaps_df = spans.find_gaps(
        spans.spans_per_bucket(duplicated_df, ["key"], HOUR), ["key"], HOUR
    )
    assert sorted_records(gaps_df) == sorted(
        (key, earlier, later)
        for key, timestamps in series.items()
        for earlier, later in pairwise(timestamps)
        if later - earlier > HOUR
    )


@pytest.fixture(scope="module")
def grouped_values():
    rng = Random(1)
    sizes = {"hot": 3000, "one": 1, "two": 2, **{f"key{n}": 20 + n for n in range(8)}}

    def generate_value():
        return rng.choice([Decimal(7), Decimal(f"{rng.gauss(0, 1) ** 5:.6f}")])

    return {
        key: sorted(generate_value() for _ in range(size))
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def values_table(spark, grouped_values):
    data = [(key, value) for key, values in grouped_values.items() for value in values]
    return rows.table(
        spark, "key string, value decimal(18,6)", Random(2).sample(data, len(data))
    )


def exact_quartiles(values):
    return quantiles(values, method="inclusive") if len(values) > 1 else values * 3


def test_positions_and_quartiles_across_partitions(
    many_tasks, grouped_values, values_table
):
    ranked_df = ranks.with_position(values_table, ["key"], ["value"])
    assert sorted_records(ranked_df) == sorted(
        (key, value, position, len(values))
        for key, values in grouped_values.items()
        for position, value in enumerate(values)
    )
    assert sorted_records(quartiles(ranked_df, ["key"], "value")) == sorted(
        (key, len(values), values[0], *exact_quartiles(values), values[-1])
        for key, values in grouped_values.items()
    )


@pytest.mark.parametrize("buckets", [3, 8192])
def test_low_cardinality_quartiles_are_exact(
    grouped_values, values_table, monkeypatch, buckets
):
    monkeypatch.setattr("gridtide.operators.quartiles.BUCKETS_PER_SCAN", buckets)
    assert low_cardinality_quartiles(values_table, "key", "value") == {
        key: [values[0], *exact_quartiles(values), values[-1]]
        for key, values in grouped_values.items()
    }


@pytest.mark.parametrize("max_array_rows", [0, 100, 10_000])
def test_iqr_outliers_are_independent_of_large_group_threshold(
    many_tasks, grouped_values, values_table, max_array_rows
):
    expected = []
    for key, values in grouped_values.items():
        q1, _, q3 = exact_quartiles(values)
        lower, upper = q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)
        expected += [
            (key, value, q1, q3) for value in values if not lower <= value <= upper
        ]
    outliers_df = find_iqr_outliers(values_table, ["key"], "value", 2, max_array_rows)
    assert expected and sorted_records(
        outliers_df, "key", "value", "q1", "q3"
    ) == sorted(expected)


@pytest.mark.parametrize("counts", [[1] * 3, [3] * 3 + [2] * 7, [5] * 10])
def test_with_tile_assigns_remainder_rows_to_first_tiles(many_tasks, spark, counts):
    tiled_df = ranks.with_tile(spark.range(sum(counts)), ["id"], 10, "tile")
    expected_tiles = [
        tile for tile, count in enumerate(counts, start=1) for _ in range(count)
    ]
    assert sorted_records(tiled_df) == list(enumerate(expected_tiles))


def test_row_numbers_are_dense_and_stable(many_tasks, spark):
    numbered_df = ranks.with_row_number(spark.range(999, -1, -1, 7), ["id"], "number")
    assert sorted_records(numbered_df) == [(n + 1, n) for n in range(1000)]
    assert sorted_records(numbered_df.filter("id > 997")) == [(999, 998), (1000, 999)]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = rows.table(
        spark, "key int, turn int, n int", [(1, 2, 5), (1, 1, None), (1, 3, None)]
    )
    assert records(first_per_key(df, ["key"], ["turn"])) == [(1, 1, None)]
    assert records(last_per_key(df, ["key"], ["turn"])) == [(1, 3, None)]


def test_count_duplicates_is_exact_for_null_negative_and_large_values(spark):
    rng = Random(3)
    numbers = [None, -(2**62), 2**62, *range(-700, 700, 3)]
    data = [
        (rng.choice(["a", "a", "b", None]), rng.choice(numbers)) for _ in range(4000)
    ]
    df = rows.table(spark, "key string, number long", data)
    duplicate_count_df = bitmaps.count_duplicates(df, ["key"], col("number"), stride=2)
    assert records(duplicate_count_df) == [(len(data) - len(set(data)),)]


def test_connected_components_across_partitions(many_tasks, spark):
    rng = Random(4)
    edges = [*pairwise(rng.sample(range(600), 600))]
    edges += [(1000, leaf) for leaf in range(700, 1000)]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ]
    components = defaultdict(set)
    for edge in edges:
        merged = components[edge[0]] | components[edge[1]] | set(edge)
        components.update(dict.fromkeys(merged, merged))
    edge_rows = [(*edge, rng.randrange(50)) for edge in edges]
    edges_df = rows.table(spark, "node long, other long, place long", edge_rows)
    actual_df = connected_components(edges_df, links_per_block=50)
    assert sorted_records(actual_df) == sorted(
        (node, min(ids)) for node, ids in components.items()
    )


def test_footprint_selects_only_affected_days_with_bounded_pushdown_ranges(spark):
    schema = "key string, ms long"
    stored_rows = [
        (key, rows.to_epoch_ms(hour)) for key in "ab" for hour in range(-9000, 9000, 6)
    ]
    batch = Random(5).sample(stored_rows, 40)
    footprint = Footprint.of(rows.table(spark, schema, batch), ["key"], "ms")
    affected_days = Counter((key, ms // 86_400_000) for key, ms in batch)
    assert len(footprint.day_ranges) == MAX_PUSHED_RANGES
    assert sorted_records(
        footprint.select(rows.table(spark, schema, stored_rows), "ms")
    ) == [(key, ms) for key, ms in stored_rows if affected_days[key, ms // 86_400_000]]


def test_broadcast_join_is_used_only_within_row_limit(spark):
    def get_join_plan(row_count):
        return physical_plan(
            spark.range(10).join(joins.sized(spark.range(row_count)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(joins.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(joins.MAX_BROADCAST_ROWS + 1)


def test_diff_by_key_distinguishes_null_values_from_missing_rows(spark):
    old_df = rows.table(spark, "key int, value int", [(1, None), (2, None), (3, None)])
    new_df = rows.table(spark, "key int, value int", [(2, None), (3, 1), (4, None)])
    actual = sorted_records(diff_by_key(old_df, new_df, ["key"]), "key", "change_type")
    assert actual == [(1, "removed"), (3, "changed"), (4, "added")]
