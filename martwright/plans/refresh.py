"""Daily refresh: load every source, then build every mart from the raw tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.ingest.blog import load_blog_posts, read_post_terms
from martwright.ingest.channel import load_channel_daily
from martwright.ingest.commerce import load_card_charges, load_shop_orders
from martwright.ingest.forms import load_form_submissions, read_stored_submissions
from martwright.ingest.mailing import load_mailing_list, filter_sent_campaigns
from martwright.ingest.podcasts import load_podcast_episodes, read_stored_episodes
from martwright.ingest.video_catalog import load_video_catalog
from martwright.ingest.video_metrics import load_video_metrics
from martwright.operators.unions import count_table_rows
from martwright.plans.build import build_marts
from martwright.plans.models import MARTS
from martwright.plans.warehouse import warehouse_from_raw_tables
from martwright.session import run_concurrently
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store

log = logging.getLogger(__name__)


def run_loads(
    landing: str, raw_store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Run the nine loads concurrently. A failed load does not block the others, but fails the run."""
    read_source = partial(read_feed, raw_store.spark, landing)
    loaders = {
        "video metrics": lambda: load_video_metrics(
            raw_store, read_source("video_daily"), settings
        ),
        "mailing list": lambda: load_mailing_list(
            raw_store,
            read_source("members"),
            read_source("campaigns"),
            read_source("email_activity"),
        ),
        "channel figures": lambda: load_channel_daily(
            raw_store, read_source("api_responses")
        ),
        "podcast episodes": lambda: load_podcast_episodes(
            raw_store, read_source("api_responses"), settings
        ),
        "video catalogue": lambda: load_video_catalog(
            raw_store, read_source("videos"), read_source("playlist_items")
        ),
        "shop orders": lambda: load_shop_orders(raw_store, read_source("shop_orders")),
        "form submissions": lambda: load_form_submissions(
            raw_store, read_source("submissions"), settings
        ),
        "blog posts": lambda: load_blog_posts(raw_store, read_source("posts")),
        "card charges": lambda: load_card_charges(
            raw_store, read_source("charges"), settings
        ),
    }

    def run_load(name: str) -> None:
        try:
            loaders[name]()
        except Exception as error:
            log.error("the load of %s failed: %s", name, error)
            raise

    run_concurrently(raw_store.spark, run_load, loaders)


def count_rows_by_stage(
    raw_store: TableStore, mart_store: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per load and per mart with the row count of its query against the stores."""
    stages = {
        "ingest_video_metrics": raw_store["video_daily"],
        "ingest_channel_daily": raw_store["channel_daily"],
        "ingest_video_catalog": raw_store["video_metadata"],
        "ingest_mailing_list": filter_sent_campaigns(raw_store["campaigns"]),
        "ingest_card_charges": raw_store["charges"],
        "ingest_shop_orders": raw_store["shop_orders__line_items"],
        "ingest_form_submissions": read_stored_submissions(raw_store, settings),
        "ingest_blog_posts": read_post_terms(raw_store),
        "ingest_podcast_episodes": read_stored_episodes(raw_store, settings),
        **{name: mart_store[name] for name in MARTS},
    }
    layer = when(col("stage").isin(*MARTS), "mart").otherwise("raw")
    return count_table_rows(raw_store.spark, stages, "stage").select(
        "stage", layer.alias("layer"), "row_count"
    )


def daily_refresh(
    spark: SparkSession,
    landing: str,
    raw_target: str | None = None,
    mart_target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all sources, rebuild the marts only if every load succeeds, and return row counts per stage.

    Every step is idempotent (an overwrite or a merge by key), so an interrupted run can safely be rerun.
    """
    raw_store = open_store(spark, raw_target)
    mart_store = open_store(spark, mart_target)
    run_loads(landing, raw_store, settings)
    build_marts(
        warehouse_from_raw_tables(
            raw_store, read_feed(spark, landing, "web_events"), settings
        ),
        mart_store,
    )
    return count_rows_by_stage(raw_store, mart_store, settings)
