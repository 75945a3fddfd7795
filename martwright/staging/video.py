"""Staging models for video metrics, channel metrics, metadata and playlists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_date

from martwright.functions.columns import finite_or_zero, null_to_zero
from martwright.functions.dates import iso_date
from martwright.ingest.video_catalog import build_video_records
from martwright.operators.dedup import latest_value_aggs, latest_per_key
from martwright.sources.landing import read_feed


def stage_video_daily(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics per video and valid date, with nulls filled with 0 and watch time in hours."""
    valid_metrics = metrics.withColumn("date", iso_date("date")).filter(
        col("date").isNotNull()
    )
    metric_aggs = latest_value_aggs(
        valid_metrics.drop("video_id", "date").columns, "loaded_at"
    )
    latest_metrics = valid_metrics.groupBy("video_id", "date").agg(*metric_aggs)
    return latest_metrics.select(
        "video_id",
        "date",
        *_zero_filled_counts("views"),
        _watch_hours(),
        finite_or_zero("estimated_revenue").alias("estimated_revenue"),
        *_zero_filled_counts("subscribers_gained", "likes", "comments", "shares"),
        finite_or_zero("average_view_duration").alias("average_view_duration_seconds"),
        finite_or_zero("average_view_percentage").alias("average_view_percentage"),
    )


def stage_channel_daily(reports: DataFrame) -> DataFrame:
    """Return channel-level metrics from the latest report for each date, with nulls filled with 0."""
    return latest_per_key(
        reports, ["date"], ["loaded_at", "response_id", "row_index"]
    ).select(
        "date",
        *_zero_filled_counts("views"),
        _watch_hours(),
        *_zero_filled_counts(
            "subscribers_gained", "subscribers_lost", "subscribers_net"
        ),
        null_to_zero("estimated_revenue").alias("estimated_revenue"),
        *_zero_filled_counts("likes", "comments", "shares"),
    )


def stage_video_metadata(records: DataFrame) -> DataFrame:
    """Deduplicate by video, keeping the record with the earliest publish date (nulls first)."""
    publish_date = iso_date("publish_date").alias("publish_date")
    parsed_records = records.select(
        "video_id", "title", publish_date, "duration_iso", "tags", "loaded_at"
    )
    order_by = [isnull("publish_date"), -unix_date("publish_date"), "loaded_at"]
    return latest_per_key(parsed_records, ["video_id"], order_by).drop("loaded_at")


def stage_video_playlists(memberships: DataFrame) -> DataFrame:
    """Return the distinct video-to-playlist mappings."""
    return memberships.select("video_id", "playlist_id", "playlist_title").distinct()


def stg_video_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest metrics per video and date."""
    return stage_video_daily(read_feed(spark, landing, "video_daily"))


def stg_video_metadata(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per video with its parsed publish date."""
    return stage_video_metadata(
        build_video_records(read_feed(spark, landing, "videos"))
    )


def stg_video_playlists(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct playlist memberships."""
    return stage_video_playlists(read_feed(spark, landing, "playlist_items"))


def _zero_filled_counts(*names: str) -> list[Column]:
    return [null_to_zero(name).alias(name) for name in names]


def _watch_hours() -> Column:
    return (null_to_zero("estimated_minutes_watched") / 60).alias("watch_hours")
