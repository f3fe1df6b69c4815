"""Compare sketches and samples with exact results, using enough rows to force approximation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_millis, when, xxhash64

from gridtide.analysis import estimates
from gridtide.analysis.hours import FORECAST_RESIDUAL_LOAD
from gridtide.market import DEFAULT_MARKET, PRICE
from gridtide.schemas import SUM_TYPE, TIME, VALUE_TYPE
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records


@pytest.fixture(scope="module")
def forecast_hours(spark):
    """Synthetic forecasts with a load trend, many tied prices, a rare region and some null loads."""
    row_id = col("id")
    noise = pmod(xxhash64("id"), lit(10_000))
    return spark.range(200_000).select(
        when(row_id < 3, "rare").otherwise("common").alias("region"),
        timestamp_millis(rows.to_epoch_ms("2023-12-30") + row_id * 60_000).alias(TIME),
        when(row_id % 3 == 0, 0)
        .otherwise(noise / 50 - 10)
        .cast(VALUE_TYPE)
        .alias(PRICE),
        when(row_id % 50 != 7, row_id + noise)
        .cast(SUM_TYPE)
        .alias(FORECAST_RESIDUAL_LOAD),
    )


def sorted_values(df, keys, value_col):
    pdf = df.select(*keys, col(value_col).cast("double")).dropna().toArrow().to_pandas()
    return {
        key: np.sort(group) for key, group in pdf.groupby(list(pdf)[:-1])[value_col]
    }


def is_within_a_percent_of_rank(estimate, values, percentile):
    min_rank = max(math.floor((percentile - 1) * len(values) / 100), 1)
    max_rank = min(math.ceil((percentile + 1) * len(values) / 100) + 1, len(values))
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_load_quantiles_are_within_rank_tolerance(forecast_hours):
    keys = ["region", DEFAULT_MARKET.price_group()]
    exact = sorted_values(forecast_hours, keys, FORECAST_RESIDUAL_LOAD)
    actual = sorted_records(estimates.estimate_load_quantiles(forecast_hours))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in exact.items()
    ]
    for row in actual:
        for percentile, estimate in zip(estimates.LOAD_PERCENTILES, row[3:]):
            assert is_within_a_percent_of_rank(estimate, exact[row[:2]], percentile)


def test_price_duration_curves_from_small_monthly_sketches(forecast_hours):
    exact = sorted_values(forecast_hours, [DEFAULT_MARKET.year()], PRICE)
    sketches_df = estimates.build_monthly_price_sketches(forecast_hours)
    curves = sorted_records(estimates.estimate_price_duration_curves(sketches_df))
    assert all(len(sketch) < 60_000 for (sketch,) in records(sketches_df, "sketch"))
    assert [row[:2] for row in curves] == [
        (y, p) for y in (2023, 2024) for p in range(1, 100)
    ]
    assert curves == sorted(curves, key=lambda row: (row[0], row[3]))
    for year, percentile, count, price in curves:
        assert count == len(exact[year,])
        assert is_within_a_percent_of_rank(price, exact[year,], percentile)


def test_stratified_sample_is_representative_deterministic_and_keeps_small_strata(
    forecast_hours,
):
    keys = [DEFAULT_MARKET.year(), DEFAULT_MARKET.price_group()]
    sample_df = estimates.stratified_sample(forecast_hours)
    sampled = sorted_values(sample_df, keys, FORECAST_RESIDUAL_LOAD)
    strata = sorted_values(forecast_hours, keys, FORECAST_RESIDUAL_LOAD)
    assert min(map(len, strata.values())) < 500
    assert sorted_records(sample_df, "year", "price_group", "draw", "group_hours") == [
        (*key, draw + 1, len(loads))
        for key, loads in strata.items()
        for draw in range(min(500, len(loads)))
    ]
    for key, loads in strata.items():
        ecdfs = (
            np.searchsorted(arr, loads, "right") / len(arr)
            for arr in (sampled[key], loads)
        )
        assert np.abs(np.subtract(*ecdfs)).max() <= 0.12
    assert sample_df.select(forecast_hours.columns).exceptAll(forecast_hours).isEmpty()
    assert_same_rows(
        estimates.stratified_sample(forecast_hours.repartition(5)), sample_df
    )
