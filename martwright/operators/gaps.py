"""Gap-based clustering (sessionization) of events per key.

Sorting a key's events in one task fails on hot keys such as a crawler or a shared address. Events in
the same time bucket always share a cluster if the bucket is no wider than the gap, so they are
pre-aggregated to one span per key and bucket. Only the spans are sorted, and their count is bounded
by the time range regardless of how many events a key has.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, when

from martwright.functions.dates import MICROSECOND, micros_between, time_bucket
from martwright.operators.measures import Measure, merge_aggs, partial_aggs


def cluster_by_gap(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per cluster of a key's events, where consecutive events are at most ``max_gap`` apart.

    Columns: the key, ``cluster_number`` (from 1), ``started_at``, ``ended_at``, ``is_latest`` and
    the measures. Event times must not be null.
    """
    return merge_spans(
        aggregate_event_spans(events, key, time_col, max_gap, measures),
        key,
        max_gap,
        measures,
    )


def aggregate_event_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate events into spans (key, ``started_at``, ``ended_at``, measures), each within a single cluster."""
    return (
        events.groupBy(key, time_bucket(time_col, max_gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *partial_aggs(measures),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart. Existing clusters are also valid input spans."""
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(max_previous_end, "started_at") <= max_gap // MICROSECOND
    )
    flags = {
        "_opens": when(is_within_gap, 0).otherwise(1),
        "is_latest": lead("started_at").over(window).isNull(),
    }
    return (
        spans.withColumns(flags)
        .withColumn("cluster_number", F.sum("_opens").over(window))
        .groupBy(key, "cluster_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("is_latest").alias("is_latest"),
            *merge_aggs(measures),
        )
    )
