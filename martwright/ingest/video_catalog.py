"""Ingest video metadata and playlist memberships, and discover video ids from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    countDistinct,
    substring,
    when,
)

from martwright.functions.columns import (
    with_pushdown_barrier,
    alias_columns,
    null_to_zero,
)
from martwright.functions.json_text import json_list, parse_json
from martwright.functions.text import is_non_empty
from martwright.ingest.responses import explode_page_entries, usable
from martwright.operators.numbering import number_rows
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store

DESCRIPTION_LENGTH = 500


def build_video_records(videos: DataFrame) -> DataFrame:
    """Build warehouse video records with a publish date, a truncated description and comma-separated tags."""
    return videos.select(
        "video_id",
        "loaded_at",
        "title",
        substring("published_at", 1, 10).alias("publish_date"),
        "channel_title",
        when(
            is_non_empty("description"), substring("description", 1, DESCRIPTION_LENGTH)
        ).alias("description"),
        "duration_iso",
        concat_ws(",", "tags").alias("tags"),
    )


def load_video_catalog(
    store: TableStore, videos: DataFrame, playlist_items: DataFrame
) -> None:
    """Overwrite the metadata (one row per video and load) and playlist memberships in one transaction."""
    metadata = build_video_records(videos).dropDuplicates(["video_id", "loaded_at"])
    store.replace(
        {"video_metadata": metadata, "video_playlists": playlist_items.distinct()}
    )


def discover_videos(responses: DataFrame) -> DataFrame:
    """Return the distinct video ids across all uploads and search responses, numbered in fetch order.

    Neither feed is complete. ``is_orphan`` flags videos that appear only in search.
    """
    is_upload = col("feed") == "uploads"
    pages = usable(responses.filter(col("feed").isin("uploads", "search")))
    upload_details = parse_json("entry", "contentDetails struct<videoId: string>")[
        "contentDetails"
    ]
    search_details = parse_json("entry", "id struct<videoId: string>")["id"]
    videos = (
        explode_page_entries(pages, json_list("body", "items"))
        .withColumn(
            "video_id",
            with_pushdown_barrier(
                when(is_upload, upload_details).otherwise(search_details)["videoId"]
            ),
        )
        .filter(is_non_empty("video_id"))
        .groupBy("video_id")
        .agg(
            *alias_columns(in_uploads=bool_or(is_upload), in_search=bool_or(~is_upload))
        )
        .withColumn("is_orphan", ~col("in_uploads"))
    )
    return number_rows(videos, "video_id", "fetch_order")


def ingest_video_catalog(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the catalogue and return the stored metadata with each video's playlist count."""
    store = open_store(spark, target)
    load_video_catalog(
        store,
        read_feed(spark, landing, "videos"),
        read_feed(spark, landing, "playlist_items"),
    )
    playlist_counts = (
        store.read("video_playlists")
        .groupBy("video_id")
        .agg(countDistinct("playlist_id").alias("n"))
    )
    joined = store.read("video_metadata").join(playlist_counts, "video_id", "left")
    return joined.withColumn("playlist_count", null_to_zero("n")).drop("n")


def discover_channel_videos(spark: SparkSession, landing: str) -> DataFrame:
    """Return all channel videos found in the stored uploads and search pages."""
    return discover_videos(read_feed(spark, landing, "api_responses"))
