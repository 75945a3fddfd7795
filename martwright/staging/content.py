"""Staging models for blog posts, podcast episodes and page views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, try_element_at

from martwright.functions.columns import alias_columns
from martwright.functions.dates import compact_date, iso_date
from martwright.functions.json_text import typed_literal
from martwright.functions.text import get_text_parameter
from martwright.ingest.blog import build_post_records
from martwright.ingest.podcasts import build_episode_records
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed


def is_page_view() -> Column:
    """Return a predicate that matches page view events."""
    return col("event_name") == "page_view"


def source_medium(source: Column | str, medium: Column | str) -> Column:
    """Build a traffic source label such as ``newsletter / email``, or null if either part is null."""
    return concat(source, lit(" / "), medium)


def stage_page_views(events: DataFrame, *carried: str) -> DataFrame:
    """Return the date, URL and traffic source of each page view, passing through any ``carried`` columns."""
    return events.filter(is_page_view()).select(
        compact_date("event_date").alias("date"),
        *(
            get_text_parameter("event_params", key).alias(key)
            for key in ("page_location", "source", "medium")
        ),
        *carried,
    )


def stage_posts(posts: DataFrame) -> DataFrame:
    """Return metadata for published posts, excluding the post body."""
    return posts.select(
        alias_columns(
            post_id="id",
            slug="slug",
            title="title__rendered",
            published_at="date",
            modified_at="modified",
            url="link",
        )
    )


def stage_episodes(episodes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return episodes of all shows with their podcast tag. Release dates without a day component become null."""
    tags_by_show_id = typed_literal(dict(settings.podcasts), "map<string, string>")
    return episodes.select(
        alias_columns(
            podcast=try_element_at(tags_by_show_id, "show_id"),
            episode_id="id",
            title="name",
            description="description",
            release_date=iso_date("release_date"),
            duration_minutes=col("duration_ms") / 60_000,
            spotify_url="external_urls__spotify",
        )
    )


def stg_page_views(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per page view, including duplicate events."""
    return stage_page_views(read_feed(spark, landing, "web_events"))


def stg_posts(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per published blog post."""
    return stage_posts(build_post_records(read_feed(spark, landing, "posts")))


def stg_episodes(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per podcast and episode."""
    return stage_episodes(
        build_episode_records(read_feed(spark, landing, "api_responses"), settings),
        settings,
    )
