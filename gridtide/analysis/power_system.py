"""Analysis of load, generation and their forecasts in relation to prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    lit,
    posexplode,
    rank,
    sqrt,
    var_pop,
    when,
)

from gridtide.analysis import hours
from gridtide.analysis.hours import FORECAST_MEASURES, FORECAST_RESIDUAL_LOAD
from gridtide.functions.numbers import exact_mean, ratio
from gridtide.market import DEFAULT_MARKET, PRICE, Market
from gridtide.schemas import VALUE_TYPE

WIND_AND_SOLAR_SERIES = (
    "onshore_wind_generation",
    "offshore_wind_generation",
    "photovoltaics_generation",
)


def compute_forecast_accuracy(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute bias, MAE, RMSE and maximum absolute error per region, month and measure."""
    error = col("error")
    error_cols = (
        hours.forecast_error(measure).alias(measure) for measure in FORECAST_MEASURES
    )
    series_by_column = {**hours.ACTUAL_COLUMNS, **hours.FORECAST_COLUMNS}
    return (
        hours.pivot_selected_series(measurements, series_by_column, market)
        .select("region", market.year(), market.month(), *error_cols)
        .unpivot(["region", "year", "month"], None, "measure", "error")
        .filter(error.isNotNull())
        .groupBy("region", "year", "month", "measure")
        .agg(
            count("*").alias("compared_hours"),
            exact_mean(error).alias("bias"),
            exact_mean(F.abs(error)).alias("mae"),
            sqrt(avg(error.cast("double") ** 2)).alias("rmse"),
            F.max(F.abs(error)).alias("max_abs_error"),
        )
    )


def compute_generation_mix(
    measurements: DataFrame, catalog: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute each generation type's output and share of total per region, year and price group."""
    generation_series = catalog.filter(col("category") == "actual_generation").select(
        "series_name"
    )
    # The pivot needs its column names up front; there are only about a dozen types to collect.
    series_names = sorted(
        row.series_name for row in generation_series.distinct().collect()
    )
    mix_window = Window.partitionBy("region", "year", "price_group")
    return (
        _get_output_with_prices(measurements, series_names, market)
        .groupBy("region", "year", market.price_group(), "series_name")
        .agg(
            count("*").alias("total_hours"),
            F.sum("output").alias("generation_mwh"),
            exact_mean("output").alias("avg_generation_mwh"),
        )
        .withColumn(
            "mix_share",
            ratio(col("generation_mwh"), F.sum("generation_mwh").over(mix_window)),
        )
    )


def compute_capture_prices(
    measurements: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the generation-weighted average price per region, year and wind or solar series."""
    output = col("output")
    revenue = F.sum(output.cast("double") * col(PRICE))
    return (
        _get_output_with_prices(measurements, WIND_AND_SOLAR_SERIES, market)
        .groupBy("region", "year", "series_name")
        .agg(
            F.sum(output).alias("generation_mwh"),
            F.sum(when(market.is_negative(), output).otherwise(0)).alias(
                "negative_price_mwh"
            ),
            exact_mean(PRICE).alias("avg_price"),
            ratio(revenue, F.sum(output)).alias("capture_price"),
        )
    )


def compute_price_load_correlation(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute Pearson and Spearman correlations of price and residual load per region and year.

    The input is already deduplicated across sources, so each ranking partition holds at most one
    year of hourly rows regardless of table size.
    """
    price = col(PRICE)
    load = col(FORECAST_RESIDUAL_LOAD)
    has_variance = (F.min(price) < F.max(price)) & (F.min(load) < F.max(load))
    return (
        hours.filter_complete_forecasts(forecast_hours)
        .select("region", market.year(), price, load)
        .withColumns({"price_rank": _mean_rank(price), "load_rank": _mean_rank(load)})
        .groupBy("region", "year")
        .agg(
            count("*").alias("total_hours"),
            when(has_variance, _correlation(price, load)).alias("pearson"),
            when(has_variance, _correlation(col("price_rank"), col("load_rank"))).alias(
                "spearman"
            ),
        )
    )


def _get_output_with_prices(
    measurements: DataFrame, series_names: Sequence[str], market: Market
) -> DataFrame:
    """Return each series' hourly `output` with that hour's price, using one shuffle and no join."""
    output_columns = {
        f"output_{index}": name for index, name in enumerate(series_names)
    }
    name_array = lit(list(series_names)).cast("array<string>")
    value_array = array(*output_columns).cast(f"array<{VALUE_TYPE}>")
    return (
        hours.pivot_selected_series(
            measurements, {**hours.PRICE_COLUMN, **output_columns}, market
        )
        .filter(col(PRICE).isNotNull())
        .select("region", market.year(), PRICE, *output_columns)
        .select(
            "region", "year", PRICE, posexplode(value_array).alias("place", "output")
        )
        .filter(col("output").isNotNull())
        .withColumn("series_name", get(name_array, col("place")))
    )


def _mean_rank(value: Column) -> Column:
    rank_window = Window.partitionBy("region", "year").orderBy(value)
    return (rank().over(rank_window) + count("*").over(rank_window)) / 2


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant column (`corr` fails in ANSI mode)."""
    return ratio(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
