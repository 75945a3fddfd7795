"""Merge-on-read keyed tables that apply small changes without rewriting existing data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from martwright.operators.merge import collect_shards, union_with_stored
from martwright.sources.store import Transaction, TableStore

# The shard that holds changes awaiting compaction.
PENDING_SHARD = "pending"

# Compact once this many batches are pending and their rows reach this fraction of the base row count.
FOLD_AFTER = 20
COMPACTION_RATIO = 0.05


class KeyedTable(NamedTuple):
    """A table defined by applying ``combine``, which must be associative and commutative, to all added rows.

    Batches are appended, and readers merge only the few keys that have pending rows. Compaction may
    rewrite every shard, but the table has grown by ``COMPACTION_RATIO`` since the last one, so the
    amortised write cost per row is constant. With ``key_fixes_shard``, compaction skips shards that
    have no pending rows.
    """

    name: str
    key: Sequence[str]
    shard: Callable[[], Column]
    combine: Callable[[DataFrame], DataFrame]
    key_fixes_shard: bool = True

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Append the rows, or compact them into the table if it is new or compaction is due."""
        if self.name in txn.store and not self._is_due(txn.store):
            txn.append(self.name, df, lit(PENDING_SHARD))
        else:
            self.fold(txn, df)

    def fold(self, txn: Transaction, df: DataFrame) -> None:
        """Compact the table now, merging ``df`` and all pending rows into the base shards."""
        store = txn.store
        incoming = union_with_stored(store, self.name, [PENDING_SHARD], df)
        affected_shards = self._settled_shards(store)
        if affected_shards and self.key_fixes_shard:
            affected_shards = collect_shards(incoming, self.shard())
        combined = self.combine(
            union_with_stored(store, self.name, affected_shards, incoming)
        )
        txn.replace_shards(
            self.name, combined, self.shard(), {*affected_shards, PENDING_SHARD}
        )

    def read(self, store: TableStore) -> DataFrame:
        """Return the merged table. Use this instead of the stored table, which may have unmerged rows for a key."""
        base, pending = store.read_split(self.name, PENDING_SHARD)
        if pending is None:
            return base
        changed_keys = pending.select(*self.key).distinct()
        key_cols = list(self.key)
        combined = self.combine(
            base.join(changed_keys, key_cols, "left_semi").unionByName(pending)
        )
        return (
            base.join(changed_keys, key_cols, "left_anti")
            .unionByName(combined)
            .select(base.columns)
        )

    def _settled_shards(self, store: TableStore) -> set[str]:
        return set(store.shards(self.name)) - {PENDING_SHARD}

    def _is_due(self, store: TableStore) -> bool:
        if PENDING_SHARD not in store.shards(self.name, FOLD_AFTER):
            return False
        base, pending = store.read_split(self.name, PENDING_SHARD)
        return pending.count() >= COMPACTION_RATIO * base.count()
