"""Ingest per-video daily metrics, the only feed that is upserted rather than overwritten."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    datediff,
    floor,
    inline,
    lit,
    substring,
    when,
)

from martwright.functions.columns import null_to_zero
from martwright.functions.dates import day_start, iso_date
from martwright.functions.json_text import typed_literal
from martwright.ingest.guard import require_non_empty
from martwright.operators.dedup import latest_value_aggs
from martwright.operators.deltas import KeyedTable
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import Transaction, TableStore, open_store

TABLE = "video_daily"
KEY = ("video_id", "date")
CHUNK_DAYS = 366


def _month_partition() -> Column:
    return when(iso_date("date").isNotNull(), substring("date", 1, 7)).otherwise(
        "undated"
    )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    metric_aggs = latest_value_aggs(
        rows.drop(*KEY, "first_loaded_at").columns, "loaded_at"
    )
    return rows.groupBy(*KEY).agg(
        *metric_aggs, F.min("first_loaded_at").alias("first_loaded_at")
    )


# The row with the latest loaded_at is kept, so upserts are idempotent and order-independent.
METRICS = KeyedTable(TABLE, KEY, _month_partition, _deduplicate_by_key)


def with_first_loaded_at(landed: DataFrame) -> DataFrame:
    """Add ``first_loaded_at``, which ``METRICS`` uses to track when each video and date was first loaded."""
    return landed.withColumn("first_loaded_at", col("loaded_at"))


def merge_video_metrics(change: Transaction, landed: DataFrame) -> None:
    """Upsert landed rows by video and date, rewriting only the affected month partitions."""
    METRICS.fold(change, with_first_loaded_at(landed))


def load_video_history(store: TableStore, landed: DataFrame, before: date) -> None:
    """Upsert all rows that landed before the given date."""
    with store.change() as transaction:
        merge_video_metrics(
            transaction, landed.filter(col("loaded_at") < day_start(before))
        )


def load_video_metrics(
    store: TableStore, landed: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Upsert the run day's batch for the lookback window. The initial run loads the history first."""
    if TABLE not in store:
        load_video_history(store, landed, before=settings.run_day)
    current_batch = landed.filter(col("loaded_at") >= day_start(settings.run_day))
    incoming = _filter_date_range(
        current_batch, settings.lookback_start, settings.last_reported_day
    )
    require_non_empty(incoming, f"video metrics on {settings.run_day}")
    with store.change() as transaction:
        merge_video_metrics(transaction, incoming)


def backfill(
    store: TableStore, landed: DataFrame, start: date, settings: Settings = DEFAULTS
) -> None:
    """Reload all dates from ``start`` onwards in one-year chunks, leaving older history unchanged.

    Each chunk is committed with a checkpoint, so an interrupted backfill resumes after the
    last completed chunk. Starting at ``settings.history_start`` is a full historical load.
    """
    end = settings.last_reported_day
    require_non_empty(
        _filter_date_range(landed, start, end), f"video metrics from {start} to {end}"
    )
    checkpoint_key = f"chunks finished in the backfill from {start} to {end}"
    chunks = split_date_range(start, end)
    for index in range(store.note(checkpoint_key) or 0, len(chunks)):
        with store.change() as transaction:
            merge_video_metrics(transaction, _filter_date_range(landed, *chunks[index]))
            transaction.notes[checkpoint_key] = (
                index + 1 if index + 1 < len(chunks) else None
            )


def get_changes_since(store: TableStore, day: date) -> DataFrame:
    """Return the stored metrics, labelled as inserted, replaced or kept by the loads from ``day`` onwards."""
    since = day_start(day)
    change_type = (
        when(col("first_loaded_at") >= since, "inserted")
        .when(col("loaded_at") >= since, "replaced")
        .otherwise("kept")
    )
    return METRICS.read(store).withColumn("change", change_type).drop("first_loaded_at")


def split_date_range(start_date: date, end_date: date) -> list[tuple[date, date]]:
    """Split a date range into inclusive ``(start, end)`` chunks of at most ``CHUNK_DAYS`` days."""
    starts = (
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, CHUNK_DAYS)
    )
    return [
        (start, min(start + timedelta(days=CHUNK_DAYS - 1), end_date))
        for start in starts
    ]


def build_fetch_plan(
    videos: DataFrame, landed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per video and date chunk, with the number of days already landed."""
    chunks = [
        {"chunk_number": number, "chunk_start": start, "chunk_end": end}
        for number, (start, end) in enumerate(
            split_date_range(start_date, end_date), start=1
        )
    ]
    chunk_array = typed_literal(
        chunks, "array<struct<chunk_number: int, chunk_start: date, chunk_end: date>>"
    )
    offset = datediff(col("date").try_cast("date"), lit(start_date))
    day_counts = (
        _filter_date_range(landed, start_date, end_date)
        .groupBy(
            "video_id",
            (floor(offset / CHUNK_DAYS) + 1).cast("int").alias("chunk_number"),
        )
        .agg(countDistinct("date").alias("stored_days"))
    )
    plan = videos.select("video_id").distinct().select("video_id", inline(chunk_array))
    return plan.join(day_counts, ["video_id", "chunk_number"], "left").withColumn(
        "stored_days", null_to_zero("stored_days")
    )


def ingest_video_metrics(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily load and return the merged table with each row's change type for the run day."""
    store = open_store(spark, target)
    load_video_metrics(store, read_feed(spark, landing, "video_daily"), settings)
    return get_changes_since(store, settings.run_day)


def plan_fetch_chunks(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the fetch plan for a full historical load, so that complete chunks can be skipped."""
    videos = read_feed(spark, landing, "videos")
    landed = read_feed(spark, landing, "video_daily")
    return build_fetch_plan(
        videos, landed, settings.history_start, settings.last_reported_day
    )


def _filter_date_range(
    landed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return rows with a valid date in the range. ISO dates sort lexicographically, which allows file skipping."""
    return landed.filter(
        col("date").between(start_date.isoformat(), end_date.isoformat())
        & iso_date("date").isNotNull()
    )
