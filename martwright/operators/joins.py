"""Skew-aware joins that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.operators.measures import Measure, partial_aggs
from martwright.operators.sizes import fits_broadcast

# A key is hot if it accounts for at least this fraction of the rows, so at most 1,000 keys can be hot.
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 1024


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on any key including null, to a lookup with few rows per key.

    ``lookup_df`` is broadcast if it fits the broadcast threshold. Otherwise, one pass detects the hot
    keys, their rows are salted with a hash of ``spread_by``, and only the matching lookup rows are
    replicated. If ``df`` is expensive to compute, pass its source table as ``keys_from`` to detect
    hot keys there instead. ``how`` must be left, inner, left_semi or left_anti.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        joined_df = df.join(broadcast(lookup_df), join_key, how)
    else:
        is_hot = _is_hot_key(df if keys_from is None else keys_from, join_key)
        max_salt = when(is_hot, _salt_count(df) - 1).otherwise(0)
        salted_df = df.withColumn(
            "_salt", when(is_hot, _salt(df, spread_by)).otherwise(0)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        joined_df = salted_df.join(replicated_df, [join_key, "_salt"], how).drop(
            "_salt"
        )
    return joined_df.select(
        *df.columns, *(name for name in joined_df.columns if name not in df.columns)
    )


def with_group_measures(
    df: DataFrame,
    group_key: str,
    measures: Mapping[str, Measure],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row, treating null keys as one group.

    Equivalent to an unbounded window, but handles groups too large for one task. Rows are pre-aggregated
    by key and salt, a window merges the partial aggregates, and the totals are joined back on key and salt.
    """
    salted_df = df.withColumn("_salt", _salt(df, spread_by))
    group_window = Window.partitionBy(group_key)
    partials_df = salted_df.groupBy(group_key, "_salt").agg(*partial_aggs(measures))
    totals_df = partials_df.select(
        col(group_key).alias("_part_key"),
        col("_salt").alias("_part_salt"),
        *(
            measure.combine(name).over(group_window).alias(name)
            for name, measure in measures.items()
        ),
    )
    join_condition = col(group_key).eqNullSafe(col("_part_key")) & (
        col("_salt") == col("_part_salt")
    )
    return salted_df.join(totals_df, join_condition, "left").drop(
        "_salt", "_part_key", "_part_salt"
    )


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching the hot keys of ``df``. Compares hashes to support nulls and any key type."""
    hot_hashes = (
        df.select(xxhash64(key).alias("hash"))
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    return (
        expr(f"xxhash64(`{key}`) IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else lit(False)
    )


def _salt_count(df: DataFrame) -> int:
    return min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )


def _salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Derive a salt from the row's values so that it is deterministic across task retries."""
    return pmod(xxhash64(*spread_by), lit(_salt_count(df))).cast("int")
