"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

They apply the library's operators to the tables with the default settings. Queries that write use
a scratch copy, so the input directory is never modified. Queries that persist a model, sketches or
streaming state take an additional output directory, `keep_in`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridtide.plans import (
    inputs,
    loads,
    markets,
    models,
    quality,
    reports,
    streams,
    views,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in (views, reports, inputs, loads, quality, markets, models, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
