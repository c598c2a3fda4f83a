"""Broadcast instances of classes defined in this package."""

from __future__ import annotations

import pickle
from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastValue:
    """A bounded-size value, serialized with its class definitions and fetched once per executor."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._pickled.value)
