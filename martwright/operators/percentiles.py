"""Exact percentiles for groups that are too large for one task.

Spark's ``percentile`` holds all values of a group in one task's memory. This module range-partitions the
distinct values instead, locates each target rank from per-range counts, and sorts only the ranges needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from martwright.functions.columns import any_of, as_column
from martwright.operators.measures import Measure, merge_aggs, partial_aggs
from martwright.operators.ranges import RANGE_COLUMN, partition_by_range


def grouped_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: Column | str,
    percentiles: Mapping[str, float],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per group with its measures and the named percentiles (given as fractions) of ``value_col``.

    Percentiles use linear interpolation, ignore nulls and are null for a group with no non-null
    values. Null keys are grouped like any other key.

    Rows are shuffled by ``value_col``, so it must be bit-for-bit deterministic across task retries.
    Floating-point sums are not; round them to their exact unit first.
    """
    value_col = as_column(value_col).cast("double")
    value_counts_df = df.groupBy(
        struct(*group_keys).alias("_group"), value_col.alias("_value")
    ).agg(count(value_col).alias("_copies"), *partial_aggs(measures))
    partitioned_df = partition_by_range(value_counts_df, "_group", "_value")
    target_ranks = {
        name: (col("_count") - 1) * fraction for name, fraction in percentiles.items()
    }

    range_window = Window.partitionBy("_group", RANGE_COLUMN).orderBy("_value")
    ranked_df = (
        partitioned_df.drop(*measures)
        .join(
            _find_percentile_ranges(
                partitioned_df, list(target_ranks.values()), measures
            ),
            ["_group", RANGE_COLUMN],
        )
        .withColumn("_end", col("_before") + F.sum("_copies").over(range_window))
    )
    return (
        ranked_df.groupBy("_group", "_count", *measures)
        .agg(*(_interpolate(rank).alias(name) for name, rank in target_ranks.items()))
        .select("_group.*", *measures, *percentiles)
    )


def _find_percentile_ranges(
    df: DataFrame, target_ranks: Sequence[Column], measures: Mapping[str, Measure]
) -> DataFrame:
    """Return the ranges containing the floor or ceiling of a target rank, with their offsets and group totals."""
    cumulative_window = Window.partitionBy("_group").orderBy(RANGE_COLUMN)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_stats_df = (
        df.groupBy("_group", RANGE_COLUMN)
        .agg(F.sum("_copies").alias("_size"), *merge_aggs(measures))
        .withColumns(
            {
                "_before": F.sum("_size").over(cumulative_window) - col("_size"),
                "_count": F.sum("_size").over(group_window),
                **{
                    name: measure.combine(name).over(group_window)
                    for name, measure in measures.items()
                },
            }
        )
    )
    start = col("_before")
    end = col("_before") + col("_size")
    contains_target_rank = any_of(
        (ceil(rank) >= start) & (floor(rank) < end) for rank in target_ranks
    )
    return range_stats_df.filter(contains_target_rank | (col("_count") == 0))


def _interpolate(rank: Column) -> Column:
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (rank - floor(rank))
    )


def _value_at_rank(rank: Column) -> Column:
    end = col("_end")
    return F.max(when((end - col("_copies") <= rank) & (rank < end), col("_value")))
