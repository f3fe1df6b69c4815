"""Impute missing grid load forecasts from the typical forecast bias.

A forecast is modelled as the actual load times a factor per region and local hour. Factors are
medians, which are robust to spikes, and are shrunk towards the global daily profile where a region
has little data. Estimates are returned separately and are never written to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    percentile,
    rint,
    when,
    zeroifnull,
)

from gridtide.analysis.hours import pivot_selected_series
from gridtide.functions.numbers import explode_literals, ratio
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.joins import sized
from gridtide.schemas import TIME
from gridtide.store.scratch import stage

# Days of the month whose forecasts are held out of training for model evaluation.
HOLDOUT_DAYS = (1, 11, 21)
MIN_TRAINING_HOURS = 48
# Weight of the global profile, as an equivalent number of a region's own training hours.
PROFILE_WEIGHT = 4
# Factors are quantized to 0.001 and capped at 10, so an exact median needs at most 10,001 counters.
_STEPS, _MAX_FACTOR = 1000, 10


def classify_load_hours(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return hours with a positive load, labelled by `hour_kind`: missing, holdout or training."""
    columns = {"load": "grid_load", "known_forecast": "forecasted_grid_load"}
    hour_kind = (
        when(col("known_forecast").isNull(), "missing")
        .when(dayofmonth(market.date()).isin(*HOLDOUT_DAYS), "holdout")
        .otherwise("training")
    )
    return (
        pivot_selected_series(measurements, columns, market)
        .filter(col("load") > 0)
        .select("*", market.hour(), hour_kind.alias("hour_kind"))
    )


def fit_hourly_factors(training: DataFrame) -> DataFrame:
    """Fit a `factor` for all 24 local hours in each region that has enough training hours."""
    factor = ratio(col("known_forecast"), col("load"))
    scaled_factor = rint(least(greatest(factor, lit(0)), lit(_MAX_FACTOR)) * _STEPS)
    stats = stage(
        training.groupBy("region", "local_hour").agg(
            count("*").alias("hours"), F.median(scaled_factor).alias("own")
        )
    )
    median = col("own")
    hours = zeroifnull("hours")
    profile = stats.groupBy("local_hour").agg(
        percentile(median, 0.5, hours).alias("shared")
    )
    window = Window.partitionBy("region")
    region_offset = percentile(median - col("shared"), 0.5).over(window)
    prior = coalesce(
        col("shared") + region_offset, percentile(median, 0.5).over(window)
    )
    smoothed = (zeroifnull(median) * hours + prior * PROFILE_WEIGHT) / (
        hours + PROFILE_WEIGHT
    )
    return (
        stats.groupBy("region")
        .agg(F.sum("hours").alias("training_hours"))
        .filter(col("training_hours") >= MIN_TRAINING_HOURS)
        .select("region", explode_literals(range(24)).alias("local_hour"))
        .join(stats, ["region", "local_hour"], "left")
        .join(sized(profile, row_count=24), "local_hour", "left")
        .select("region", "local_hour", (smoothed / _STEPS).alias("factor"))
    )


def impute_load_forecasts(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return an `estimate` for every missing or holdout hour, with the known forecast if any."""
    hours = stage(classify_load_hours(measurements, market))
    is_training = col("hour_kind") == "training"
    factors = stage(fit_hourly_factors(hours.filter(is_training)))
    estimate = col("load").cast("double") * col("factor")
    return (
        hours.filter(~is_training)
        .join(sized(factors), ["region", "local_hour"])
        .select(
            "region", TIME, "hour_kind", "known_forecast", estimate.alias("estimate")
        )
    )
