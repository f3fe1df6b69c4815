"""Validate the models against brute-force baselines and holdout data."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, when
from gridtide.analysis.hours import FORECAST_COLUMNS
from gridtide.market import DEFAULT_MARKET, PRICE
from gridtide.models import classifier, day_shapes, load_imputation
from gridtide.plans.common import read_forecast_hours, read_measurements, read_prices
from gridtide.schemas import TIME
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records


def least_absolute_error(load, price):
    """Return the minimum mean absolute error of a linear fit.

    At least one optimal line passes through two data points, so checking all pairs is sufficient.
    """
    pairs = ((i, j) for i, j in combinations(range(len(load)), 2) if load[i] != load[j])
    lines = ((i, (price[j] - price[i]) / (load[j] - load[i])) for i, j in pairs)
    return min(
        np.abs(price - price[i] - slope * (load - load[i])).mean() for i, slope in lines
    )


def converged_k_means_cost(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if distances.min(axis=1).sum() >= cost:
            return cost
        cost, labels = distances.min(axis=1).sum(), distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == c].mean(axis=0) for c in np.unique(labels)]
        )


def test_day_clustering_is_near_optimal_and_deterministic(spark, data_dir):
    shapes_df = day_shapes.compute_day_shapes(read_prices(spark, data_dir))
    clusters = day_shapes.cluster_days(shapes_df)
    days_pdf = (
        clusters.days.join(shapes_df, ["region", "local_date"]).toArrow().to_pandas()
    )
    points = np.stack(days_pdf["shape"])
    rng = np.random.default_rng(2)
    means = np.array(
        [points[days_pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points - means[days_pdf.cluster_id]) ** 2).sum(axis=1)
    actual_means = [shape for *_, shape in sorted_records(clusters.mean_shapes)]
    assert np.allclose(days_pdf.squared_distance, distances) and np.allclose(
        actual_means, means
    )
    assert distances.sum() <= 1.05 * min(
        converged_k_means_cost(points, rng) for _ in range(10)
    )
    assert_same_rows(
        day_shapes.cluster_days(shapes_df.repartition(5)).days, clusters.days
    )


def test_day_clustering_detects_rare_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(4)
    labels = np.append(np.arange(40_000) % 3, [3, 3, 3])
    points = rng.normal(rng.normal(0, 1, (4, 24))[labels], 0.004).round(9)
    schema = "region string, local_date date, shape array<double>"
    days = [(f"zone {n}", rows.START.date(), shape) for n, shape in enumerate(points)]
    clustered_df = day_shapes.cluster_days(rows.table(spark, schema, days)).days
    optimal_cost = sum(
        points[labels == c].var(axis=0).sum() * sum(labels == c) for c in range(4)
    )
    assert (
        clustered_df.agg(F.sum("squared_distance")).first()[0] <= 1.001 * optimal_cost
    )


def test_classifier_predicts_holdout_period_without_target_leakage(
    spark, data_dir, tmp_path
):
    df = read_forecast_hours(spark, data_dir)
    is_holdout = DEFAULT_MARKET.year() >= 2025
    scored = (
        classifier.backtest(df, str(tmp_path))
        .orderBy("region", TIME)
        .toArrow()
        .to_pandas()
    )
    labels = scored.is_negative.to_numpy()
    probability = scored.probability.to_numpy()
    base_rate = np.mean(
        records(classifier.build_examples(df.where(~is_holdout)), "is_negative")
    )
    assert (probability[labels, None] > probability[~labels]).mean() >= 0.95
    assert np.mean((probability - labels) ** 2) <= 0.6 * np.mean(
        (base_rate - labels) ** 2
    )

    perturbed_df = df.withColumn(
        PRICE, when(is_holdout, -col(PRICE)).otherwise(col(PRICE))
    )
    rerun_df = classifier.backtest(perturbed_df.repartition(5), str(tmp_path)).orderBy(
        "region", TIME
    )
    assert rerun_df.toArrow()["probability"].to_pylist() == probability.tolist()


def test_load_imputation_beats_actual_load_baseline_without_holdout_leakage(
    spark, data_dir
):
    measurements_df = read_measurements(spark, data_dir)
    estimates_df = load_imputation.impute_load_forecasts(measurements_df)
    loads_df = load_imputation.classify_load_hours(measurements_df).select(
        "region", TIME, "load"
    )
    holdout_df = estimates_df.where("hour_kind = 'holdout'").join(
        loads_df, ["region", TIME]
    )
    columns = ("known_forecast", "estimate", "load")
    forecast, estimate, load = np.array(records(holdout_df, *columns), float).T
    assert np.median(np.abs(estimate - forecast)) <= 0.6 * np.median(
        np.abs(load - forecast)
    )

    value = col("value")
    day = dayofmonth(DEFAULT_MARKET.date())
    is_holdout = (col("series_name") == "forecasted_grid_load") & day.isin(1, 11, 21)
    perturbed_df = measurements_df.withColumn(
        "value", when(is_holdout, -value).otherwise(value)
    )
    rerun_df = load_imputation.impute_load_forecasts(perturbed_df.repartition(5))
    assert_same_rows(
        rerun_df.drop("known_forecast"), estimates_df.drop("known_forecast")
    )
