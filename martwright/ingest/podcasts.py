"""Ingest podcast episodes from paginated JSON responses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.columns import with_pushdown_barrier
from martwright.functions.json_text import json_list, parse_json
from martwright.functions.text import is_non_empty
from martwright.ingest.responses import (
    deduplicate_entries,
    filter_latest_load,
    explode_page_entries,
    split_valid_responses,
)
from martwright.operators.nested import flatten
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store

FEED = "episodes"
EPISODE_SCHEMA = """
    id string, name string, description string, release_date string, duration_ms bigint,
    explicit boolean, external_urls struct<spotify: string>
"""


def build_episode_records(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated episodes, with their ``show_id``, from each show's latest load with a valid page."""
    pages, _ = split_valid_responses(responses.filter(col("feed") == FEED))
    return _get_latest_episodes(pages, settings.podcasts)


def load_podcast_episodes(
    store: TableStore, responses: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Overwrite each show's episode table and quarantine invalid responses."""
    pages, rejected = split_valid_responses(responses.filter(col("feed") == FEED))
    tables = {
        f"{FEED}_{show_id}": _get_latest_episodes(pages, [show_id])
        for show_id in settings.podcasts
    }
    store.replace({**tables, f"{FEED}_unusable_responses": rejected})


def read_stored_episodes(store: TableStore, settings: Settings = DEFAULTS) -> DataFrame:
    """Read and union the episode tables of all configured shows."""
    return union_by_name(
        store.read(f"{FEED}_{show_id}") for show_id in settings.podcasts
    )


def ingest_podcast_episodes(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the podcasts and return the stored episodes of all shows."""
    store = open_store(spark, target)
    load_podcast_episodes(store, read_feed(spark, landing, "api_responses"), settings)
    return read_stored_episodes(store, settings)


def _get_latest_episodes(pages: DataFrame, show_ids: Collection[str]) -> DataFrame:
    episodes = (
        explode_page_entries(
            filter_latest_load(pages, "show_id", show_ids), json_list("body", "items")
        )
        .withColumn(
            "episode", with_pushdown_barrier(parse_json("entry", EPISODE_SCHEMA))
        )
        .select("show_id", "episode.*", "response_id", "entry_index")
        .filter(is_non_empty("id"))
    )
    return deduplicate_entries(flatten(episodes), "show_id", "id")
