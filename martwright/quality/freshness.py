"""Freshness checks for sources (last load time) and stores (last publish time)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from martwright.functions.dates import day_start
from martwright.ingest.responses import is_successful
from martwright.operators.unions import create_literal_df, union_by_name
from martwright.session import run_concurrently
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store

log = logging.getLogger(__name__)

REPORT_TIME_OF_DAY = timedelta(hours=11)
MAX_AGE = timedelta(hours=24)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Source(NamedTuple):
    """A source's landed feeds and its feed names in the stored HTTP responses."""

    feeds: Sequence[str] = ()
    responses: Sequence[str] = ()


SOURCES = {
    "video": Source(
        ("video_daily", "videos", "playlist_items"),
        ("channel_report", "uploads", "search"),
    ),
    "podcast": Source(responses=("episodes",)),
    "mailing": Source(("members", "campaigns", "email_activity")),
    "payments": Source(("charges",)),
    "shop": Source(("shop_orders",)),
    "forms": Source(("submissions",)),
    "blog": Source(("posts",)),
    "web": Source(("web_events",)),
}


def get_last_load_time(
    spark: SparkSession, landing: str, source: Source
) -> datetime | None:
    """Return the latest ``loaded_at`` across the source's landed rows and successful responses, if any."""
    dfs = [read_feed(spark, landing, feed) for feed in source.feeds]
    if source.responses:
        responses = read_feed(spark, landing, "api_responses")
        dfs.append(
            responses.filter(is_successful() & col("feed").isin(*source.responses))
        )
    micros = (
        union_by_name(df.select("loaded_at") for df in dfs)
        .agg(unix_micros(F.max("loaded_at")))
        .first()[0]
    )
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def check_source_freshness(
    spark: SparkSession,
    landing: str,
    now: datetime,
    sources: Mapping[str, Source] = SOURCES,
) -> DataFrame:
    """Return one freshness row per source, based on the load times of its landed rows."""
    return _build_freshness_report(
        spark,
        sources,
        lambda name: get_last_load_time(spark, landing, sources[name]),
        now,
    )


def check_store_freshness(
    spark: SparkSession, roots: Sequence[str], now: datetime
) -> DataFrame:
    """Return one freshness row per store (e.g. the raw layer or the marts), reading only its manifest."""

    def get_last_publish_time(root: str) -> datetime | None:
        store = TableStore(spark, root)
        return max(map(store.published_at, store.tables()), default=None)

    return _build_freshness_report(spark, roots, get_last_publish_time, now)


def freshness_report(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite and return the source freshness report as of ``REPORT_TIME_OF_DAY`` on the run day."""
    store = open_store(spark, target)
    now = day_start(settings.run_day) + REPORT_TIME_OF_DAY
    store.replace({"freshness": check_source_freshness(spark, landing, now)})
    return store["freshness"]


def _build_freshness_report(
    spark: SparkSession,
    names: Iterable[str],
    get_loaded_at: Callable[[str], datetime | None],
    now: datetime,
) -> DataFrame:
    """Build one row per name. Lookups are independent, so a read error affects only its own row."""

    def build_row(name: str) -> dict[str, object]:
        try:
            loaded_at = get_loaded_at(name)
            label = f"{loaded_at:%Y-%m-%d %H:%M}" if loaded_at else "no tables"
        except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
            log.warning("%s cannot be read: %s", name, error)
            loaded_at, label = None, "unreadable"
        return {
            "source": name,
            "last_loaded_at": loaded_at and loaded_at.isoformat(),
            "last_loaded": label,
            "is_stale": loaded_at is None or now - loaded_at > MAX_AGE,
        }

    schema = (
        "source string, last_loaded_at timestamp, last_loaded string, is_stale boolean"
    )
    return create_literal_df(spark, run_concurrently(spark, build_row, names), schema)
