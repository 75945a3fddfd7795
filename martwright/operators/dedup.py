"""Deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row that sorts last by ``order_by`` for each key; nulls sort first.

    Only exact duplicates may tie. Partial aggregation reduces hot keys before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(payload, struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_value_aggs(value_cols: Sequence[str], time_col: str) -> list[Column]:
    """Build aggregates that take each column from the group's row with the latest non-null ``time_col``.

    Faster than ``latest_per_key`` on large numeric tables: fixed-width aggregates need no sort,
    and columns unused downstream are pruned from the scan.
    """
    return [max_by(name, time_col).alias(name) for name in value_cols]
