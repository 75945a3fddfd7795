"""Look up warehouse relations by name, backed by either the landing feeds or the stored raw tables."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.blog import build_post_records
from martwright.ingest.channel import channel_rows
from martwright.ingest.commerce import build_charge_records
from martwright.ingest.forms import read_stored_submissions, build_submission_records
from martwright.ingest.podcasts import build_episode_records, read_stored_episodes
from martwright.ingest.video_catalog import build_video_records
from martwright.operators.nested import flatten, join_children
from martwright.plans.models import MODELS, STAGING
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore
from martwright.staging.audience import unnest_activity
from martwright.staging.commerce import unnest_orders


class Warehouse:
    """A thread-safe registry of sources, staging views and marts, each built lazily on first access."""

    def __init__(
        self,
        sources: Mapping[str, Callable[[], DataFrame]],
        settings: Settings = DEFAULTS,
    ) -> None:
        self._sources = sources
        self._settings = settings
        self._relations: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in (*sources, *MODELS)}

    def __contains__(self, name: str) -> bool:
        return name in self._locks

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._relations:
                self._relations[name] = (
                    self._sources[name]()
                    if name in self._sources
                    else self.compose(name)
                )
            return self._relations[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override the relation with ``rows``, such as a stored table, for subsequent lookups."""
        with self._locks[name]:
            self._relations[name] = rows

    def compose(self, name: str) -> DataFrame:
        """Build a new DataFrame for the model from its current input relations."""
        model = MODELS[name]
        input_dfs = [self[upstream] for upstream in model.inputs]
        return (
            model.build(*input_dfs, self._settings)
            if model.with_settings
            else model.build(*input_dfs)
        )

    def register_views(self, names: Iterable[str] = STAGING) -> None:
        """Register relations as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    @contextmanager
    def sharing_staging(
        self, marts: Iterable[str], also: Iterable[str] = ()
    ) -> Iterator[None]:
        """Cache the staging views read by more than one of ``marts``, plus ``also``, until the context exits."""
        consumer_counts = Counter(
            upstream for mart in marts for upstream in MODELS[mart].inputs
        )
        names = [*(name for name in STAGING if consumer_counts[name] > 1), *also]
        cached_dfs = [self[name].persist() for name in names]
        try:
            yield
        finally:
            for df in cached_dfs:
                df.unpersist()


def warehouse_from_landing(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> Warehouse:
    """Create a warehouse directly over the landing feeds, applying the ingest transformations on read."""
    read_source = partial(read_feed, spark, landing)
    sources = {
        "web_events": lambda: read_source("web_events"),
        "submissions": lambda: build_submission_records(
            read_source("submissions"), settings
        ),
        "members": lambda: flatten(read_source("members")),
        "campaigns": lambda: flatten(read_source("campaigns")),
        "email_activity": lambda: unnest_activity(
            read_source("email_activity"), read_source("campaigns")
        ),
        "charges": lambda: build_charge_records(read_source("charges"), settings),
        "shop_orders": lambda: unnest_orders(read_source("shop_orders")),
        "posts": lambda: build_post_records(read_source("posts")),
        "episodes": lambda: build_episode_records(
            read_source("api_responses"), settings
        ),
        "video_daily": lambda: read_source("video_daily"),
        "channel_daily": lambda: channel_rows(read_source("api_responses")),
        "video_metadata": lambda: build_video_records(read_source("videos")),
        "video_playlists": lambda: read_source("playlist_items"),
    }
    return Warehouse(sources, settings)


def warehouse_from_raw_tables(
    raw_store: TableStore, web_events_df: DataFrame, settings: Settings = DEFAULTS
) -> Warehouse:
    """Create a warehouse over the stored raw tables. Web events arrive as an export and need no load step."""

    def read_with_children(
        table: str, array_col: str, struct_col: str, how: str
    ) -> DataFrame:
        return join_children(
            raw_store[table], raw_store[f"{table}__{array_col}"], "id", struct_col, how
        )

    passthrough_tables = "members campaigns charges posts video_daily channel_daily video_metadata video_playlists".split()
    sources = {
        **{table: partial(raw_store.read, table) for table in passthrough_tables},
        "web_events": lambda: web_events_df,
        "submissions": lambda: read_stored_submissions(raw_store, settings),
        "email_activity": lambda: read_with_children(
            "email_activity", "activity", "entry", "inner"
        ),
        "shop_orders": lambda: read_with_children(
            "shop_orders", "line_items", "line", "left"
        ),
        "episodes": lambda: read_stored_episodes(raw_store, settings),
    }
    return Warehouse(sources, settings)
