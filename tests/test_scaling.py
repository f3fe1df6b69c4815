"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id
from gridtide.operators.dedupe import deduplicate_by_id
from gridtide.plans import all_plans
from gridtide.store.market_store import Store
from gridtide.store.scratch import stage
from tests.comparing import physical_plan, records

WINDOW_PLANS = [
    "negative_price_events",
    "event_duration_distribution",
    "quarter_hour_price_events",
    "low_price_threshold_sweep",
    "usable_event_waiting_times",
    "cheapest_runtime_windows",
    "rolling_negative_share",
    "measurement_gap_blocks",
]
JOIN_PLANS = [
    "publish_views",
    "month_hour_matrix",
    "chunk_manifest",
    "backfill_manifest",
    "requested_period_totals",
    "integrity_audit",
    "archive_reconciliation",
    "neighbour_price_coincidence",
    "event_onset_profile",
]


@pytest.fixture
def plan_of(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: physical_plan(all_plans()[name](spark, data_dir))


def test_price_reports_push_down_filters_and_prune_columns(plan_of):
    plan = plan_of("negative_hours_per_year")
    assert (
        "EqualTo(series_name,day_ahead_price)" in plan
        and "EqualTo(resolution,hour)" in plan
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert len(re.findall(r"\w+:", read_schema)) == 5


@pytest.mark.parametrize("name", ["negative_price_events", "hidden_negative_quarters"])
def test_measurements_are_scanned_once(plan_of, name):
    assert len(re.findall(r"Location: .*measurements", plan_of(name))) == 1


@pytest.mark.parametrize("name", WINDOW_PLANS)
def test_window_partitions_do_not_span_entire_series(plan_of, name):
    leading_keys = re.findall(r"windowspecdefinition\((\w+)", plan_of(name))
    assert leading_keys and set(leading_keys) <= {"slab", "seam"}


@pytest.mark.parametrize("name", JOIN_PLANS)
def test_plans_use_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


@pytest.mark.parametrize("name", ["deepest_events_per_year", "price_group_sample"])
def test_rank_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_hourly_grid_partitions_are_balanced(spark, data_dir):
    grid_df = all_plans()["expected_hourly_grid"](spark, data_dir)
    sizes = [
        size
        for (size,) in records(grid_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


def test_cheapest_windows_sort_one_row_per_hour_across_all_partitions(plan_of):
    plan = plan_of("cheapest_runtime_windows")
    sort_inputs = re.findall(r"^\(\d+\) Sort\n(Input.*)", plan, re.MULTILINE)
    assert sort_inputs and not any(
        "runtime_hours" in columns for columns in sort_inputs
    )
    assert re.search(r"hashpartitioning\(slab.*, 8\), REPARTITION_BY_NUM", plan)


def test_period_totals_join_keys_include_week_or_request_id(plan_of):
    join_keys = re.findall(r"Left keys.*", plan_of("requested_period_totals"))
    assert join_keys and all(
        "week" in keys or "request_id" in keys for keys in join_keys
    )


def count_jobs(spark, action):
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def test_publish_views_triggers_no_spark_jobs(spark, data_dir):
    assert (
        count_jobs(spark, lambda: Store.scratch(spark, data_dir).publish_views()) == 0
    )


@pytest.mark.parametrize(
    ("name", "limit"), [("ingest_series_batch", 40), ("measurements_insert_new", 10)]
)
def test_loads_collect_row_counts_without_extra_jobs(spark, data_dir, name, limit):
    assert (
        count_jobs(spark, lambda: all_plans()[name](spark, data_dir).toArrow()) <= limit
    )


def test_extraction_has_one_typed_parse_and_shuffles_only_duplicate_fetches(
    spark, plan_of
):
    plan = plan_of("extract_measurements")
    num_dedupe_branches = 2
    assert (
        len(re.findall(r"from_json\(MapType\S*DecimalType", plan))
        == num_dedupe_branches
    )

    fetches_df = spark.range(0, 1000, 1, 1).union(spark.range(0, 3, 1, 1))
    deduplicated_df = deduplicate_by_id(stage(fetches_df.coalesce(1)), "id")
    partition_counts_df = deduplicated_df.groupBy(spark_partition_id()).count()
    assert sorted(records(partition_counts_df, "count")) == [(3,), (997,)]
