"""Streaming deduplication and aggregation of the web event export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, trunc

from martwright.functions.dates import utc_date
from martwright.functions.text import get_text_parameter
from martwright.marts.content import blog_performance, dim_blog_posts
from martwright.operators.merge import merge_into, find_new_rows
from martwright.sources.landing import stream_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import Transaction, open_store
from martwright.staging.content import stage_page_views
from martwright.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_to_completion

DISTINCT_EVENTS = "distinct_web_events"
BLOG_PERFORMANCE = "blog_performance"


def select_event_keys(events: DataFrame) -> DataFrame:
    """Select the four columns that form an event's deduplication key."""
    page_location = get_text_parameter("event_params", "page_location").alias(
        "page_location"
    )
    return events.select(
        "user_pseudo_id", "event_timestamp", "event_name", page_location
    )


def append_new_events(change: Transaction, identities: DataFrame) -> None:
    """Append events not already in the table. Duplicates share a timestamp, so only that date's shard is scanned."""
    date_shard = utc_date(timestamp_micros("event_timestamp")).cast("string")
    change.append(
        DISTINCT_EVENTS,
        find_new_rows(change.store, DISTINCT_EVENTS, identities, date_shard),
        date_shard,
    )


def add_page_views(
    change: Transaction, page_views: DataFrame, posts: DataFrame
) -> None:
    """Merge a batch's page views into the counts for their event dates, however late they arrive."""

    def sum_sessions(counts: DataFrame) -> DataFrame:
        return counts.groupBy("date", "post_id", "slug", "source_medium").agg(
            F.sum("sessions").alias("sessions")
        )

    batch_counts = materialise(blog_performance(page_views, posts))
    merge_into(
        change, BLOG_PERFORMANCE, batch_counts, _week_shard(col("date")), sum_sessions
    )


def stream_dedup_web_events(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally deduplicate web events, however late the duplicates arrive, and return the table."""
    event_keys = select_event_keys(
        stream_feed(spark, landing, "web_events", pace.files_per_batch)
    )
    return run_to_completion(
        DISTINCT_EVENTS,
        event_keys,
        open_store(spark, target),
        append_new_events,
        pace.every,
    )


def stream_blog_performance(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily page views per post and traffic source, and return the table."""
    page_views = stage_page_views(
        stream_feed(spark, landing, "web_events", pace.files_per_batch)
    )
    apply_batch = partial(add_page_views, posts=dim_blog_posts(spark, landing))
    return run_to_completion(
        BLOG_PERFORMANCE, page_views, open_store(spark, target), apply_batch, pace.every
    )


def _week_shard(date_col: Column) -> Column:
    return coalesce(trunc(date_col, "week").cast("string"), lit("undated"))
