"""Broadcast a model of bounded size once to each executor."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast that also serialises the value's class, so the class need not be installed on executors."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The broadcast value, deserialised once per worker process and cached across its tasks."""
        payload = self._broadcast.value
        if "unpacked" not in payload:
            payload["unpacked"] = cloudpickle.loads(payload["pickled"])
        return payload["unpacked"]
