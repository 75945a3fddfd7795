"""Small helpers for aliasing and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, when


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(col).alias(name) for name, col in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression to block predicate pushdown.

    Catalyst inlines an expression into every filter pushed past it, but stops at a generator.
    """
    return explode(array(expr))


def is_finite(number: Column | str) -> Column:
    """Return whether the number is finite, or null for null input. Spark sorts NaN above infinity."""
    return F.abs(number) < float("inf")


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def finite_or_zero(number: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(number), as_column(number)).otherwise(0.0)


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"
