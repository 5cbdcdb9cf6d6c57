"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Serializes an object together with its class definition, and unpickles as that object."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))
