"""Ingest the web analytics export into daily shards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import compact_date, day_start, utc_date
from martwright.operators.joins import skew_aware_join
from martwright.sources.landing import SOURCE_FILE, read_feed_with_files
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store

TABLE = "web_events"
LOADS_TABLE = "web_events_loads"
UNDATED = "undated"


def load_web_events(store: TableStore, events: DataFrame) -> None:
    """Incrementally append new rows to their event date shards without rewriting existing files.

    Progress is tracked per ``source_file`` (if ``events`` has that column) and load, and is committed with
    the rows. A load may therefore span any number of files, and a file may grow between runs, without
    losing or duplicating rows. Rows with an invalid date are quarantined in the ``undated`` shard.
    """
    source_file = col(SOURCE_FILE) if SOURCE_FILE in events.columns else lit("")
    events = events.withColumn(SOURCE_FILE, source_file)
    part_key = struct(SOURCE_FILE, "loaded_at")
    parts = events.groupBy(part_key.alias("part")).agg(count("*").alias("events"))
    if LOADS_TABLE in store:
        parts = materialise(parts.subtract(store[LOADS_TABLE]))
        changed_parts = materialise(parts.join(store[LOADS_TABLE], "part", "left_semi"))
        events = _filter_events_by_parts(events, part_key, parts)
        if not changed_parts.isEmpty():
            events = events.exceptAll(
                _filter_events_by_parts(store[TABLE], part_key, changed_parts)
            )
    shard_key = when(
        compact_date("event_date").isNotNull(), col("event_date")
    ).otherwise(UNDATED)
    with store.change() as transaction:
        transaction.append(TABLE, events, shard_key)
        transaction.append(LOADS_TABLE, parts)


def read_web_events(
    store: TableStore, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read the stored events in an inclusive date range, pruning shards outside it."""
    days = (shard for shard in store.shards(TABLE) if shard != UNDATED)
    return store.read(
        TABLE, {day for day in days if first <= date.fromisoformat(day) <= last}
    )


def summarise_shards(events: DataFrame) -> DataFrame:
    """Count events, page views, parameter entries and events loaded more than a day late, per event date."""
    return (
        events.withColumn("date", compact_date("event_date"))
        .groupBy("date")
        .agg(
            *alias_columns(
                events=count("*"),
                page_views=count_if(col("event_name") == "page_view"),
                param_entries=F.sum(null_to_zero(array_size("event_params.key"))),
                late_events=count_if(datediff(utc_date("loaded_at"), "date") > 1),
            )
        )
    )


def load_web_event_shards(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    history_until: date = date(2026, 10, 1),
) -> DataFrame:
    """Load the export's history, append later loads to their daily shards, and return a summary per shard."""
    store = open_store(spark, target)
    events = read_feed_with_files(spark, landing, "web_events")
    load_web_events(store, events.filter(col("loaded_at") < day_start(history_until)))
    load_web_events(store, events)
    return summarise_shards(read_web_events(store))


def _filter_events_by_parts(
    events: DataFrame, part_key: Column, parts: DataFrame
) -> DataFrame:
    """Return events in the given (source file, load) parts. Filtering on their earliest load allows file skipping."""
    earliest_micros = parts.agg(unix_micros(F.min("part.loaded_at"))).first()[0]
    recent = events.filter(
        col("loaded_at") >= timestamp_micros(lit(earliest_micros).cast("long"))
    )
    return skew_aware_join(
        recent.withColumn("part", part_key),
        parts,
        "part",
        ["event_timestamp"],
        "left_semi",
    ).drop("part")
