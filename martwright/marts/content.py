"""Content marts: the publication calendar and blog post traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from martwright.functions.columns import as_column, alias_columns
from martwright.functions.dates import utc_date
from martwright.marts.video import dim_videos
from martwright.operators.containment import aggregate_by_slug
from martwright.operators.measures import row_count
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.staging.content import (
    source_medium,
    stg_episodes,
    stg_page_views,
    stg_posts,
)

# Maps each content type in the calendar to its publishing platform.
PLATFORMS = {
    "youtube_video": "YouTube",
    "blog_post": "WordPress",
    "podcast_episode": "Spotify",
}


def content_calendar(
    videos: DataFrame, posts: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Union videos, posts and episodes into one schema. Drop undated videos but keep undated posts and episodes."""
    dated_videos = videos.filter(isnotnull("publish_date"))
    return union_by_name(
        [
            dated_videos.select(
                _calendar_entry_columns("youtube_video", "video_id", "publish_date")
            ),
            posts.select(
                _calendar_entry_columns(
                    "blog_post", "post_id", utc_date("published_at")
                )
            ),
            episodes.select(
                *_calendar_entry_columns(
                    "podcast_episode", "episode_id", "release_date"
                ),
                "podcast",
            ),
        ]
    )


def blog_performance(page_views: DataFrame, posts: DataFrame) -> DataFrame:
    """Count page views per day, post and traffic source.

    A view is attributed to every post whose slug follows a slash anywhere in its URL, so a view of
    ``/a-b-c`` also counts for the post ``a-b``.
    """
    views = page_views.withColumn("source_medium", source_medium("source", "medium"))
    counts = aggregate_by_slug(
        views,
        "page_location",
        posts,
        ["date", "source_medium"],
        {"sessions": row_count()},
    )
    attributed = counts.join(posts.select("post_id", "slug"), "slug")
    return attributed.select("date", "post_id", "slug", "source_medium", "sessions")


def dim_blog_posts(spark: SparkSession, landing: str) -> DataFrame:
    """Build the blog post dimension: one row per published post, with the slug used to match page views."""
    return stg_posts(spark, landing)


def fct_content_calendar(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the content calendar, with one row per published video, post and episode."""
    videos = dim_videos(spark, landing, settings)
    episodes = stg_episodes(spark, landing, settings)
    return content_calendar(videos, dim_blog_posts(spark, landing), episodes)


def fct_blog_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Build the blog traffic fact table: one row per day, post and traffic source with at least one view."""
    return blog_performance(
        stg_page_views(spark, landing), dim_blog_posts(spark, landing)
    )


def _calendar_entry_columns(
    content_type: str, id_col: str, publish_date: Column | str
) -> list[Column]:
    return alias_columns(
        content_id=col(id_col).cast("string"),
        title="title",
        published_at=as_column(publish_date),
        content_type=lit(content_type),
        platform=lit(PLATFORMS[content_type]),
    )
