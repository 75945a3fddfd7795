"""Last-modified times of stored datasets, used to detect marts that are older than their sources."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.forms import TABLE_PREFIX
from martwright.operators.nested import SEPARATOR
from martwright.operators.unions import create_literal_df
from martwright.plans.models import MARTS
from martwright.settings import DEFAULTS, Settings
from martwright.sources.store import TableStore

log = logging.getLogger(__name__)

TABLE = "dataset_freshness"

_FIELDS = """
    dataset string, status string, last_modified_at timestamp, last_modified string, newer_than_marts boolean,
    reported_at timestamp
"""


def get_raw_datasets(settings: Settings = DEFAULTS) -> dict[str, list[str]]:
    """Map each source to the parent tables its loads write, excluding reject and other bookkeeping tables."""
    return {
        "video": ["video_daily", "channel_daily", "video_metadata", "video_playlists"],
        "mailing": ["members", "campaigns", "email_activity"],
        "payments": ["charges"],
        "shop": ["shop_orders"],
        "forms": [TABLE_PREFIX + form for form in settings.forms],
        "blog": ["posts"],
        "podcast": [f"episodes_{show}" for show in settings.podcasts],
    }


def report_dataset_freshness(
    raw_root: str, marts_root: str, target: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite and return the freshness report: one row per source in ``raw_root`` and one for ``marts_root``.

    ``last_modified_at`` is the latest wall-clock publish time across the dataset's tables. Only manifests
    are read. ``status`` is ``ok``, ``no tables`` or ``unreadable``; an error in one dataset does not affect
    the other rows. The stored table also includes a ``reported_at`` timestamp.
    """
    freshness = {
        name: _get_last_modified(target.spark, raw_root, tables)
        for name, tables in get_raw_datasets(settings).items()
    }
    _, built_at = freshness["marts"] = _get_last_modified(
        target.spark, marts_root, list(MARTS)
    )
    now = datetime.now(UTC)
    rows = [
        {
            "dataset": name,
            "status": status,
            "last_modified_at": modified_at and modified_at.isoformat(),
            "last_modified": f"{modified_at:%Y-%m-%d %H:%M}" if modified_at else status,
            "newer_than_marts": bool(
                modified_at and built_at and modified_at > built_at
            ),
            "reported_at": now.isoformat(),
        }
        for name, (status, modified_at) in freshness.items()
    ]
    target.replace({TABLE: create_literal_df(target.spark, rows, _FIELDS)})
    return target[TABLE].drop("reported_at")


def _get_last_modified(
    spark: SparkSession, root: str, parent_tables: list[str]
) -> tuple[str, datetime | None]:
    try:
        store = TableStore(spark, root)
        publish_times = [
            store.published_at(table)
            for table in store.tables()
            if table.partition(SEPARATOR)[0] in parent_tables
        ]
    except (OSError, ValueError, LookupError, PySparkException, Py4JJavaError) as error:
        log.warning("%s cannot be read: %s", root, error)
        return "unreadable", None
    return ("ok", max(publish_times)) if publish_times else ("no tables", None)
