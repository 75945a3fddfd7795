"""Incremental merges whose cost scales with the incoming batch rather than the target table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from martwright.session import run_concurrently
from martwright.sources.scratch import materialise
from martwright.sources.store import Transaction, TableStore

MAX_BROADCAST_KEYS = 2_000_000


def collect_shards(df: DataFrame, shard_expr: Column) -> set[str]:
    """Collect the distinct shard values of ``df``. The result is small: one per day, month or bucket."""
    return {row[0] for row in df.select(shard_expr).distinct().collect()}


def union_with_stored(
    store: TableStore, table: str, shards: Collection[str], incoming_df: DataFrame
) -> DataFrame:
    """Union the incoming rows with the given shards of the table, if it exists."""
    return (
        store.read(table, shards).unionByName(incoming_df)
        if table in store
        else incoming_df
    )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose ``keys`` occur in the batch, without shuffling ``stored_df``.

    The batch's distinct key hashes are counted and broadcast. Above ``MAX_BROADCAST_KEYS``, all stored
    rows are returned, since a batch that large justifies shuffling them.
    """
    key_hashes_df = materialise(
        batch_df.select(xxhash64(*keys).alias("_hash")).distinct()
    )
    if key_hashes_df.count() > MAX_BROADCAST_KEYS:
        return stored_df
    return stored_df.join(
        broadcast(key_hashes_df), xxhash64(*keys) == col("_hash"), "left_semi"
    )


def find_new_rows(
    store: TableStore, table: str, incoming_df: DataFrame, shard_expr: Column
) -> DataFrame:
    """Return distinct incoming rows not in the table. Scans only their shards and shuffles only likely duplicates."""
    if table not in store:
        return incoming_df.distinct()
    deduped_df = materialise(incoming_df.distinct())
    return deduped_df.subtract(
        prefilter_by_keys(
            store.read(table, collect_shards(deduped_df, shard_expr)),
            deduped_df,
            deduped_df.columns,
        )
    )


def merge_into(
    txn: Transaction,
    table: str,
    incoming_df: DataFrame,
    shard_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the affected shards by applying ``merge_fn`` to the union of their stored and incoming rows.

    ``shard_expr`` must depend only on the table's key, so that all rows for a key are in the same shard.
    """
    affected_shards = (
        collect_shards(incoming_df, shard_expr) if table in txn.store else set()
    )
    txn.replace_shards(
        table,
        merge_fn(union_with_stored(txn.store, table, affected_shards, incoming_df)),
        shard_expr,
        affected_shards,
    )


def compact(store: TableStore, table: str, min_writes: int) -> None:
    """Compact each shard of the table that has been fragmented by at least ``min_writes`` appends."""

    def compact_shard(shard: str) -> None:
        with store.change() as txn:
            txn.replace_shards(table, store.read(table, [shard]), lit(shard), [shard])

    run_concurrently(store.spark, compact_shard, store.shards(table, min_writes))
