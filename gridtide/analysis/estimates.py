"""Approximate statistics from bounded-size sketches and samples, when exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from gridtide.analysis.hours import FORECAST_RESIDUAL_LOAD, filter_complete_forecasts
from gridtide.market import DEFAULT_MARKET, PRICE, Market
from gridtide.schemas import MEASUREMENT_KEY, TIME
from gridtide.store.scratch import stage

LOAD_PERCENTILES = (10, 25, 50, 75, 90)
# Rank error is at most 0.1%.
QUANTILE_ACCURACY = 1000
# Rank error is about 0.15%, at roughly 50 kB per sketch.
KLL_SKETCH_SIZE = 2048
# Exact up to 16,384 keys, with a standard error of 0.8% above that.
THETA_LOG_SIZE = 14


def estimate_load_quantiles(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Estimate percentiles of forecast residual load per region and price group."""
    quantiles = percentile_approx(
        col(FORECAST_RESIDUAL_LOAD).cast("double"),
        [percentile / 100 for percentile in LOAD_PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        filter_complete_forecasts(forecast_hours)
        .groupBy("region", market.price_group())
        .agg(
            count("*").alias("total_hours"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(LOAD_PERCENTILES)
            ),
        )
    )


def build_monthly_price_sketches(
    prices: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build one mergeable KLL sketch of hourly prices per local month, across all regions."""
    return prices.groupBy(market.year(), market.month()).agg(
        count("*").alias("priced_hours"),
        kll_sketch_agg_double(col(PRICE).cast("double"), KLL_SKETCH_SIZE).alias(
            "sketch"
        ),
    )


def estimate_price_duration_curves(sketches: DataFrame) -> DataFrame:
    """Estimate each year's price percentiles 1 to 99 by merging its monthly sketches."""
    ranks = lit([percentile / 100 for percentile in range(1, 100)])
    curve = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", KLL_SKETCH_SIZE), ranks
    )
    return (
        sketches.groupBy("year")
        .agg(F.sum("priced_hours").alias("priced_hours"), curve.alias("curve"))
        .select("year", "priced_hours", posexplode("curve").alias("place", "price"))
        .select("year", (col("place") + 1).alias("percentile"), "priced_hours", "price")
    )


def estimate_feed_key_counts(feed: DataFrame) -> DataFrame:
    """Count a feed's rows and estimate its distinct keys per region, per series and overall.

    A theta sketch keeps the smallest key hashes, so duplicates and row order do not affect it.
    """
    partial_sketches = feed.groupBy("region", "series_name").agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64(*MEASUREMENT_KEY), THETA_LOG_SIZE).alias("sketch"),
    )
    grouped_by = (
        when(grouping("region") == 0, "region")
        .when(grouping("series_name") == 0, "series")
        .otherwise("all")
    )
    distinct_keys = theta_sketch_estimate(theta_union_agg("sketch", THETA_LOG_SIZE))
    return (
        partial_sketches.groupingSets(
            [["region"], ["series_name"], []], "region", "series_name"
        )
        .agg(
            grouped_by.alias("grouped_by"),
            coalesce("region", "series_name", lit("all")).alias("group_name"),
            F.sum("rows").alias("row_count"),
            distinct_keys.alias("distinct_keys"),
        )
        .drop("region", "series_name")
    )


def stratified_sample(
    forecast_hours: DataFrame,
    market: Market = DEFAULT_MARKET,
    sample_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `sample_size` hours per year and price group.

    Stratifying keeps rare negative-price hours represented. Taking the smallest hashes makes the
    sample reproducible and uniform within each stratum, and each task shuffles only its local top
    `sample_size` rows per stratum.
    """
    strata_keys = ["year", "price_group"]
    columns = ("region", TIME, PRICE, FORECAST_RESIDUAL_LOAD)
    population = stage(
        filter_complete_forecasts(forecast_hours).select(
            market.year(), market.price_group(), *columns
        )
    )
    hash_window = Window.partitionBy(*strata_keys).orderBy(
        xxhash64(lit(seed), "region", TIME), "region", TIME
    )
    sample = population.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    strata_counts = population.groupBy(*strata_keys).agg(
        count("*").alias("group_hours")
    )
    return sample.join(strata_counts, strata_keys).select(
        *strata_keys, "draw", "group_hours", *columns
    )
