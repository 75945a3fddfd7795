"""Mergeable aggregates that allow a skewed group to be split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when


class Measure(NamedTuple):
    """An aggregate of ``value`` whose partial results are merged with ``combine``.

    For ``sum``, ``min`` and ``max``, ``combine`` also aggregates the input rows. For a sketch, set
    ``from_rows`` to the aggregate function that builds it.
    """

    combine: Callable[[Column | str], Column]
    value: Column | str
    from_rows: Callable[[Column | str], Column] | None = None


def row_count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    return Measure(
        F.sum, lit(1) if condition is None else when(condition, 1).otherwise(0)
    )


def partial_aggs(measures: Mapping[str, Measure]) -> list[Column]:
    """Return the expressions that compute each measure's partial aggregate from the input rows."""
    return [
        (measure.from_rows or measure.combine)(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_aggs(measures: Mapping[str, Measure]) -> list[Column]:
    """Return the expressions that merge each measure's partial aggregates."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]
