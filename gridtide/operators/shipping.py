"""Serialization helpers for running this package's code on executors where it isn't installed."""

from __future__ import annotations

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which a plain broadcast only references."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue:
    """Wrapper around pickled bytes that deserializes to the original object."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
