"""Cluster days by the shape of their price curve, e.g. solar dips, windy nights, ordinary days."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    count_if,
    forall,
    get,
    isnotnull,
    lit,
    rint,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridtide.functions.numbers import exact_mean
from gridtide.market import DEFAULT_MARKET, PRICE, Market
from gridtide.models.k_means import FIXED_POINT_SCALE, fit_k_means
from gridtide.store.scratch import stage

HOURS = range(24)


@dataclass(frozen=True)
class DayClusters:
    """The days with their `cluster_id` and `squared_distance`, and each cluster's mean shape."""

    days: DataFrame
    mean_shapes: DataFrame


def compute_day_shapes(prices: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compute the standardised price curve (`shape`) for each region and day.

    Only days with exactly one price per local hour and a non-constant price are included.
    """
    hourly_prices = array(
        *(F.max(when(col("local_hour") == h, col(PRICE))) for h in HOURS)
    )
    deviations = transform("curve", lambda price: price.cast("double") - col("mean"))
    stddev = sqrt(_sum_of_squares(col("deviations")) / len(HOURS))
    return (
        prices.select("region", PRICE, market.date(), market.hour())
        .groupBy("region", "local_date")
        .agg(
            ((count("*") == len(HOURS)) & (F.min(PRICE) < F.max(PRICE))).alias(
                "is_usable"
            ),
            count_if(market.is_negative()).alias("negative_hours"),
            exact_mean(PRICE).alias("mean"),
            hourly_prices.alias("curve"),
        )
        .filter(col("is_usable") & forall("curve", isnotnull))
        .withColumn("deviations", deviations)
        .withColumn("spread", stddev)
        .select(
            "region",
            "local_date",
            "negative_hours",
            transform("deviations", lambda d: _quantize(d / col("spread"))).alias(
                "shape"
            ),
        )
    )


def cluster_days(shapes: DataFrame, num_clusters: int = 4) -> DayClusters:
    """Group days into `num_clusters` non-empty clusters, or one per distinct shape if fewer."""
    shapes = stage(shapes)
    points = shapes.select(col("shape").alias("point"), _day_hash().alias("lot"))
    model = fit_k_means(points, len(HOURS), num_clusters)
    assigned = shapes.withColumn("cluster_id", _nearest_cluster_id(model.centres))
    mean_shape = get(_matrix_literal(model.means), col("cluster_id"))
    return DayClusters(
        days=assigned.withColumn(
            "squared_distance", _squared_distance_to(mean_shape)
        ).drop("shape"),
        mean_shapes=assigned.groupBy("cluster_id").agg(
            count("*").alias("days"), mean_shape.alias("mean_shape")
        ),
    )


def _day_hash() -> Column:
    return xxhash64("region", "local_date")


def _matrix_literal(matrix: np.ndarray) -> Column:
    return array(*map(lit, matrix)).cast("array<array<double>>")


def _nearest_cluster_id(centres: np.ndarray) -> Column:
    def to_candidate(centre: Column, index: Column) -> Column:
        return struct(
            _squared_distance_to(centre).alias("distance"), index.alias("cluster_id")
        )

    return array_min(transform(_matrix_literal(centres), to_candidate))["cluster_id"]


def _squared_distance_to(centre: Column) -> Column:
    return _sum_of_squares(zip_with("shape", centre, lambda x, y: x - y))


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def _quantize(value: Column) -> Column:
    return rint(value * FIXED_POINT_SCALE) / FIXED_POINT_SCALE
