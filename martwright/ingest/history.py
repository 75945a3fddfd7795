"""SCD Type 2 history of payment, shop and blog records, preserving versions that full-refresh loads overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.functions.variants import content_hash
from martwright.ingest.side_resources import parse_pages, build_snapshot_records
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store

TABLE = "resource_history"
RESPONSES = "resource_history_responses"

# The shard for open versions. Closed versions are sharded by valid_to, in epoch microseconds.
CURRENT = "current"

_KEY = ["feed", "id"]


def update_history(store: TableStore, responses: DataFrame) -> None:
    """Incrementally merge unprocessed snapshots from the responses into the history table.

    A new snapshot is compared with the current versions only, and closed versions are not rewritten.
    Late-arriving pages for an already processed load trigger a replay from that load onward, which
    requires all responses since then. Processed response IDs are committed together with the versions.
    """
    response_keys = responses.select("response_id", "loaded_at")
    new_response_keys = materialise(
        response_keys.subtract(store[RESPONSES])
        if RESPONSES in store
        else response_keys
    )
    start_micros = new_response_keys.agg(unix_micros(F.min("loaded_at"))).first()[0]
    if start_micros is None and TABLE in store:
        return
    start_ts = timestamp_micros(lit(start_micros).cast("long"))
    pages = parse_pages(responses.filter(col("loaded_at") >= start_ts)).filter(
        isnotnull("entries")
    )
    tracking_columns = alias_columns(
        valid_from="loaded_at", content=content_hash("record")
    )
    records = build_snapshot_records(pages).select(*_KEY, "record", *tracking_columns)
    affected_shards = {
        shard
        for shard in store.shards(TABLE)
        if shard == CURRENT or int(shard) >= start_micros
    }
    if TABLE in store:
        deleted = store.read(TABLE, set(store.shards(TABLE)) - affected_shards).filter(
            col("ended_by") == "deleted"
        )
        next_versions = deleted.groupBy(*_KEY).agg(
            (F.max("version") + 1).alias("version")
        )
        active = (
            store.read(TABLE, affected_shards)
            .filter(col("valid_from") < start_ts)
            .drop("valid_to", "ended_by")
        )
        records = records.join(next_versions, _KEY, "left").unionByName(active)
    else:
        records = records.withColumn("version", lit(1))

    shard_key = coalesce(unix_micros("valid_to").cast("string"), lit(CURRENT))
    with store.change() as transaction:
        transaction.replace_shards(
            TABLE, _build_versions(records, pages), shard_key, affected_shards
        )
        transaction.append(RESPONSES, new_response_keys)


def snapshot_history(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Update and return the history: one row per feed, ID and run of consecutive snapshots with the same record.

    Every load with a valid page is a snapshot. Records are compared as JSON values. A version is valid from
    its first snapshot until the snapshot in which the record had ``changed`` or was ``deleted``.
    """
    store = open_store(spark, target)
    update_history(store, read_feed(spark, landing, "resource_pages"))
    return store[TABLE].drop("content")


def _build_versions(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Collapse consecutive identical snapshot records into versions, numbered from each ID's first ``version``.

    A stored version is treated as present in the snapshot immediately before the earliest of ``pages``.
    """
    # One row per resource, with the timestamps of its new snapshots.
    snapshots = pages.groupBy("feed").agg(collect_set("loaded_at").alias("snapshots"))
    next_snapshot_ts = array_min(
        F.filter("snapshots", lambda ts: ts > col("valid_from"))
    )
    # Each ID has at most one row per snapshot.
    window = Window.partitionBy(*_KEY).orderBy("valid_from")
    in_previous_snapshot = lag("following").over(window) == col("valid_from")
    is_unchanged = in_previous_snapshot & (
        lag("content").over(window) == col("content")
    )
    is_first = row_number().over(window) == 1
    in_next_snapshot = lead("valid_from").over(window) == col("following")
    boundary_columns = {
        "opens": when(is_unchanged, 0)
        .when(is_first, coalesce("version", lit(1)))
        .otherwise(1),
        "ended_by": when(in_next_snapshot, "changed").when(
            isnotnull("following"), "deleted"
        ),
    }
    return (
        records.join(broadcast(snapshots), "feed", "left")
        .withColumn("following", next_snapshot_ts)
        .withColumns(boundary_columns)
        .withColumn("version", F.sum("opens").over(window).cast("int"))
        .groupBy(*_KEY, "version")
        .agg(
            *alias_columns(
                valid_from=F.min("valid_from"),
                valid_to=max_by("following", "valid_from"),
                ended_by=max_by("ended_by", "valid_from"),
                record=min_by("record", "valid_from"),
                content=first("content"),
            )
        )
    )
