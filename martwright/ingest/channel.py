"""Ingestion of daily channel-level metrics, which arrive as positional rows in report bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    try_subtract,
    when,
)

from martwright.functions.columns import with_pushdown_barrier, alias_columns
from martwright.functions.dates import iso_date
from martwright.functions.json_text import json_list, parse_json
from martwright.ingest.guard import require_non_empty
from martwright.ingest.responses import (
    explode_page_entries,
    split_valid_responses,
    usable,
)
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store

FEED = "channel_report"
TABLE = "channel_daily"

# A string followed by ten numbers or nulls. Matched on the raw JSON, where 12 and "12" still differ.
_ROW_PATTERN = r'\A\[\s*"[^"]*"(\s*,\s*(null|[-+.0-9eE]+)){10}\s*\]\z'


def channel_rows(responses: DataFrame) -> DataFrame:
    """Return one typed row per valid report entry. Dates are not deduplicated across reports."""
    return _cast_valid_rows(
        _explode_report_entries(usable(responses.filter(col("feed") == FEED)))
    )


def load_channel_daily(store: TableStore, responses: DataFrame) -> None:
    """Replace the channel table. An empty load fails and leaves it unchanged, but still writes the rejects.

    Entries that are not arrays, too short, undated or non-numeric are rejected and stored as JSON strings.
    """
    valid_responses, invalid_responses = split_valid_responses(
        responses.filter(col("feed") == FEED)
    )
    entries = materialise(_explode_report_entries(valid_responses))
    rejected_entries = entries.filter(isnull("date")).select(
        "response_id", "row_index", "entry", "loaded_at"
    )
    store.replace(
        {
            f"{TABLE}_unusable_responses": invalid_responses,
            f"{TABLE}_rejected_entries": rejected_entries,
        }
    )
    daily_metrics = _cast_valid_rows(entries)
    require_non_empty(daily_metrics, "the channel report")
    store.replace({TABLE: daily_metrics})


def ingest_channel_daily(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the channel reports and return the stored daily metrics table."""
    store = open_store(spark, target)
    load_channel_daily(store, read_feed(spark, landing, "api_responses"))
    return store.read(TABLE)


def _explode_report_entries(reports: DataFrame) -> DataFrame:
    """Explode valid reports into entries with parsed ``values``; ``date`` is null for invalid entries."""
    entries = explode_page_entries(
        reports, json_list("body", "rows")
    ).withColumnRenamed("entry_index", "row_index")
    values = when(
        col("entry").rlike(_ROW_PATTERN), parse_json("entry", "array<string>")
    )
    return entries.withColumn("values", with_pushdown_barrier(values)).withColumn(
        "date", iso_date(get("values", 0))
    )


def _cast_valid_rows(entries: DataFrame) -> DataFrame:
    gained, lost = _count(3), _count(4)
    return entries.filter(isnotnull("date")).select(
        "response_id",
        "row_index",
        "date",
        *alias_columns(
            views=_count(1),
            estimated_minutes_watched=_count(2),
            subscribers_gained=gained,
            subscribers_lost=lost,
            subscribers_net=try_subtract(gained, lost),
            estimated_revenue=_metric_at(5),
            average_view_duration=_metric_at(6),
            average_view_percentage=_metric_at(7),
            likes=_count(8),
            comments=_count(9),
            shares=_count(10),
        ),
        "loaded_at",
    )


def _metric_at(index: int) -> Column:
    return get("values", index).try_cast("double")


def _count(index: int) -> Column:
    """Cast the value at ``index`` to a long, keeping integers exact and truncating fractions."""
    return coalesce(
        get("values", index).try_cast("long"), _metric_at(index).try_cast("long")
    )
