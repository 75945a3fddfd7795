"""The video dimension and the daily and monthly fact tables built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, trunc, when, year

from martwright.functions.dates import year_month
from martwright.ingest.channel import channel_rows
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.staging.video import (
    stage_channel_daily,
    stg_video_daily,
    stg_video_metadata,
    stg_video_playlists,
)

EXERCISE, OTHER = "exercise", "other"
DAILY_METRICS = (
    "watch_hours",
    "views",
    "estimated_revenue",
    "subscribers_gained",
    "likes",
    "comments",
    "shares",
)


def classify_videos(
    metadata: DataFrame, playlists: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each video's content type and category from its playlist memberships.

    A video in the parent playlist is classified as an exercise. Its category is the first of its
    other playlists sorted by title, whether or not it is an exercise.
    """
    is_parent = col("playlist_title") == settings.exercise_playlist
    memberships = (
        playlists.filter(~col("video_id").isin(*settings.non_exercise_videos))
        .groupBy("video_id")
        .agg(
            bool_or(is_parent).alias("is_exercise"),
            F.min(when(~is_parent, col("playlist_title"))).alias("exercise_category"),
        )
    )
    content_type = (
        when(col("is_exercise"), EXERCISE).otherwise(OTHER).alias("content_type")
    )
    return metadata.join(memberships, "video_id", "left").select(
        *metadata.columns, content_type, "exercise_category"
    )


def label_video_days(video_daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the video's title, type and category to daily metrics; unmatched videos get null labels.

    Each video has only one row per day, so this join has no hot keys.
    """
    labelled = video_daily.join(videos, "video_id", "left")
    return labelled.select(
        "date", "video_id", "title", "content_type", "exercise_category", *DAILY_METRICS
    )


def video_calendar(video_daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Return labelled daily metrics without the title, which does not fit in a calendar view."""
    return label_video_days(video_daily, videos).drop("title")


def monthly_watch_hours(video_days: DataFrame) -> DataFrame:
    """Sum watch hours per calendar month and content type, with a numeric sort key for the month."""
    month = col("month")
    return (
        video_days.filter(col("content_type").isNotNull())
        .groupBy(trunc("date", "month").alias("month"), "content_type")
        .agg(F.sum("watch_hours").alias("watch_hours"))
        .select(
            year_month(month).alias("year_month"),
            (year(month) * 100 + F.month(month)).alias("year_month_sort"),
            "content_type",
            "watch_hours",
        )
    )


def dim_videos(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the video dimension: one row per video, with its content type and exercise category."""
    return classify_videos(
        stg_video_metadata(spark, landing),
        stg_video_playlists(spark, landing),
        settings,
    )


def fct_video_daily(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily video fact table: one row per video and day, with the video's labels."""
    return label_video_days(
        stg_video_daily(spark, landing), dim_videos(spark, landing, settings)
    )


def fct_video_calendar(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the video calendar: one row per video and day, filterable by content type and category."""
    return video_calendar(
        stg_video_daily(spark, landing), dim_videos(spark, landing, settings)
    )


def fct_monthly_watch_hours(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly watch hours fact table, with one row per month and content type (exercise or other)."""
    return monthly_watch_hours(fct_video_daily(spark, landing, settings))


def fct_channel_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Build the channel fact table: one row per day, from the latest report covering that day."""
    return stage_channel_daily(channel_rows(read_feed(spark, landing, "api_responses")))
