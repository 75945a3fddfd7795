"""As-of joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.operators.ranges import RANGE_COLUMN, partition_by_range
from martwright.operators.unions import union_by_name


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the earliest right row with the same keys and ``right_time`` > ``left_time``.

    Ties are broken by the right side's remaining columns, ascending. The added columns are null for
    unmatched rows, and null keys or times never match.

    Both sides are unioned into one timeline and range-partitioned evenly by key and time, so a
    hot key spans many tasks even if all of its rows have the same time. A left row matches the next
    right row for its key in the same range, falling back to the first one in a later range.
    """
    key = struct(*keys)
    payload = struct(
        right_time, *(name for name in right.columns if name not in (*keys, right_time))
    )
    left_rows = left.select(
        alias_columns(_key=key, _time=left_time, _row=struct(*left.columns))
    )
    right_rows = (
        right.dropna(subset=[*keys, right_time])
        .groupBy(alias_columns(_key=key, _time=right_time))
        .agg(F.min(payload).alias("_match"))
    )

    # Left rows sort after right rows with the same timestamp, which excludes exact matches.
    is_left = isnotnull("_row")
    timeline = partition_by_range(
        union_by_name([left_rows, right_rows]),
        "_key",
        "_time",
        is_left,
        xxhash64("_row"),
    )

    later_rows_window = (
        Window.partitionBy(RANGE_COLUMN, "_key")
        .orderBy(desc("_time"), is_left.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.withColumn("_within", F.min("_match").over(later_rows_window))
        .filter(is_left)
        .join(
            broadcast(_find_cross_range_matches(timeline)),
            [RANGE_COLUMN, "_key"],
            "left",
        )
        .withColumn("_found", when(isnotnull("_time"), coalesce("_within", "_beyond")))
        .select("_row.*", "_found.*")
    )


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys and ``right_time`` < ``left_time``.

    Calls ``asof_join_forward`` on negated timestamps, so ties and nulls are handled the same way.
    """
    left_rows = left.withColumn("_asked", -unix_micros(left_time))
    right_rows = right.withColumn("_at", -unix_micros(right_time))
    return asof_join_forward(left_rows, right_rows, keys, "_asked", "_at").drop(
        "_asked", "_at"
    )


def _find_cross_range_matches(timeline: DataFrame) -> DataFrame:
    """Return each range's last key and its first match in a later range; no other key can extend past the range."""
    first_candidate = F.min(when(isnotnull("_match"), struct("_key", "_match")))
    last_key = struct(alias_columns(_key=F.max("_key"), _match=lit(None)))
    boundaries = timeline.groupBy(RANGE_COLUMN).agg(
        array(first_candidate, last_key).alias("_edges")
    )
    later_ranges_window = (
        Window.partitionBy("_key")
        .orderBy(desc(RANGE_COLUMN))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundaries.select(RANGE_COLUMN, inline("_edges"))
        .withColumn("_beyond", F.min("_match").over(later_ranges_window))
        .filter(isnotnull("_key") & isnull("_match"))
        .drop("_match")
    )
