"""Predict the probability of a negative price in each hour from day-ahead information.

The model is a logistic regression on time features and the forecast wind and solar share of load.
Shares are comparable across large and small zones, so it can also score zones unseen in training.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, greatest, least, lit, sin

from gridtide.analysis import hours
from gridtide.functions.calendar import is_weekend
from gridtide.functions.numbers import ratio
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.schemas import TIME
from gridtide.store.folders import VersionedFolder
from gridtide.store.scratch import stage

FIRST_SCORED_YEAR = 2025
# Cap on the share of load: higher values add no signal and are usually data errors.
MAX_COVER = 1.5


def build_examples(
    forecast_hours: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build `is_negative` and the model `inputs` for hours with all forecasts and positive load."""
    load = hours.grid_load("forecasted")
    wind = hours.wind("forecasted")
    solar = hours.solar("forecasted")
    hour_angle = market.hour() * (2 * math.pi / 24)

    def compute_load_share(generation: Column) -> Column:
        return least(greatest(ratio(generation, load), lit(0.0)), lit(MAX_COVER))

    features = array(
        compute_load_share(wind + solar),
        compute_load_share(solar),
        sin(hour_angle),
        cos(hour_angle),
        is_weekend(market.date()).cast("double"),
    )
    return (
        hours.filter_complete_forecasts(forecast_hours)
        .filter(load > 0)
        .select(
            "region",
            TIME,
            market.is_negative().alias("is_negative"),
            features.alias("inputs"),
        )
    )


def train(examples: DataFrame, model_folder: str) -> None:
    """Fit the model on the output of `build_examples` and save it as the folder's next version."""
    labelled = examples.select(
        col("is_negative").cast("double").alias("label"),
        array_to_vector("inputs").alias("features"),
    )
    model = LogisticRegression(family="binomial", regParam=1e-5, tol=1e-5).fit(labelled)
    VersionedFolder(examples.sparkSession, model_folder).publish(model.save)


def score(examples: DataFrame, model_folder: str) -> DataFrame:
    """Replace `inputs` in the output of `build_examples` with the saved model's `probability`."""
    model_path = VersionedFolder(examples.sparkSession, model_folder).current()
    if model_path is None:
        raise FileNotFoundError(f"No model has been saved in {model_folder}")
    with_features = examples.withColumn("features", array_to_vector("inputs"))
    # Round because later digits depend on the order in which task gradients were summed.
    probability = F.round(vector_to_array("probability")[1], 6)
    return (
        LogisticRegressionModel.load(model_path)
        .transform(with_features)
        .select("region", TIME, "is_negative", probability.alias("probability"))
    )


def backtest(
    forecast_hours: DataFrame,
    model_folder: str,
    market: Market = DEFAULT_MARKET,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train on hours before the local `first_scored_year` and score the rest.

    Returns an empty DataFrame if there is no training data.
    """
    examples = stage(build_examples(forecast_hours, market))
    is_holdout = market.year() >= first_scored_year
    if examples.filter(~is_holdout).isEmpty():
        return (
            examples.limit(0)
            .drop("inputs")
            .withColumn("probability", lit(None).cast("double"))
        )
    train(examples.filter(~is_holdout), model_folder)
    return score(examples.filter(is_holdout), model_folder)
