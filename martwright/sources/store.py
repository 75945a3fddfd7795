"""Parquet tables with atomic, manifest-based commits.

Overwriting a directory in place deletes the old rows before the new ones are durable. Instead, every
write goes to a new directory, and a small versioned manifest then lists the directories of each table.
If a job fails at any point, the previous manifest, and so the previous snapshot, remains current.
Nothing is ever deleted. A store supports a single writer process and any number of readers.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.sources.files import Folder
from martwright.sources.scratch import get_scratch_dir

_SHARD = "shard"
_UNSHARDED = ""


class Tables(Protocol):
    """Table lookup by name, implemented by a store, a warehouse of views, or a plain dict."""

    def __contains__(self, table: str, /) -> bool: ...

    def __getitem__(self, table: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class _Write:
    """A pending write to one table: its new directories by shard, and the existing shards it replaces."""

    table: str
    schema: StructType
    folders: Mapping[str, str]
    replaces: Collection[str]


class TableStore:
    """A collection of named tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.folder = Folder(spark, self.root)
        self._lock = threading.RLock()
        self._version = 0
        self._manifest: dict = {"tables": {}, "notes": {}}

    def __contains__(self, table: str) -> bool:
        return table in self._current()["tables"]

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return sorted(self._current()["tables"])

    def shards(self, table: str, min_writes: int = 1) -> list[str]:
        """Return the shards with at least ``min_writes`` writes, or an empty list if the table does not exist."""
        shards = self._current()["tables"].get(table, {}).get("shards", {})
        return sorted(
            shard for shard, folders in shards.items() if len(folders) >= min_writes
        )

    def folders(self, table: str) -> list[str]:
        """Return the table's current data directories, relative to the root."""
        return [
            folder
            for folders in self._current()["tables"][table]["shards"].values()
            for folder in folders
        ]

    def published_at(self, table: str) -> datetime:
        """Return the time of the table's latest commit."""
        return datetime.fromisoformat(self._current()["tables"][table]["published_at"])

    def note(self, key: str) -> str | int | None:
        """Return a metadata value committed with the tables, such as a job's progress."""
        return self._current()["notes"].get(key)

    def read(self, table: str, shards: Collection[str] | None = None) -> DataFrame:
        """Read the table's current snapshot. With ``shards``, all others are pruned before file listing."""
        return self._read(self._entry(table), shards)

    def read_split(self, table: str, shard: str) -> tuple[DataFrame, DataFrame | None]:
        """Return all other shards and the given shard (``None`` if missing), both from the same snapshot."""
        entry = self._entry(table)
        other_shards_df = self._read(entry, entry["shards"].keys() - {shard})
        return other_shards_df, (
            self._read(entry, [shard]) if shard in entry["shards"] else None
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction whose writes are committed atomically if the block exits without an error."""
        transaction = Transaction(self)
        yield transaction
        self._publish(transaction)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single atomic commit."""
        with self.change() as transaction:
            run_concurrently(
                self.spark,
                lambda table: transaction.replace(table, tables[table]),
                tables,
            )

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories, which a retention job can delete while no other job is running."""
        referenced = {
            folder.partition(f"/{_SHARD}=")[0]
            for table in self.tables()
            for folder in self.folders(table)
        }
        data_folders = (f"data/{name}" for name in self.folder.names("data"))
        return [
            f"{self.root}/{folder}"
            for folder in data_folders
            if folder not in referenced
        ]

    def _entry(self, table: str) -> dict:
        entry = self._current()["tables"].get(table)
        if entry is None:
            raise KeyError(f"no table {table!r} in {self.root}")
        return entry

    def _read(self, entry: dict, shards: Collection[str] | None) -> DataFrame:
        paths = [
            f"{self.root}/{folder}"
            for shard, folders in entry["shards"].items()
            if shards is None or shard in shards
            for folder in folders
        ]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _current(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so an exponential search finds it in a few probes."""
        with self._lock:
            latest_version, step = self._version, 1
            while step:
                if self.folder.exists(_manifest_path(latest_version + step)):
                    latest_version, step = latest_version + step, step * 2
                else:
                    step //= 2
            if latest_version != self._version:
                self._manifest = json.loads(
                    self.folder.read_text(_manifest_path(latest_version))
                )
                self._version = latest_version
            return self._manifest

    def _publish(self, transaction: Transaction) -> None:
        with self._lock:
            manifest = copy.deepcopy(self._current())
            manifest["notes"].update(transaction.notes)
            for write in transaction.writes:
                shards = manifest["tables"].get(write.table, {}).get("shards", {})
                for shard in write.replaces:
                    shards.pop(shard, None)
                for shard, folder in write.folders.items():
                    shards.setdefault(shard, []).append(folder)
                manifest["tables"][write.table] = {
                    "schema": write.schema.jsonValue(),
                    "shards": shards,
                    "published_at": datetime.now(UTC).isoformat(),
                }
            self.folder.create_text(
                _manifest_path(self._version + 1), json.dumps(manifest)
            )
            self._version += 1
            self._manifest = manifest


class Transaction:
    """Writes and metadata updates that are committed atomically.

    A ``shard`` is a non-null, low-cardinality string expression, such as a month. Rows are partitioned
    into one directory per value, so that later reads and merges can skip unaffected shards.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.notes: dict[str, str | int | None] = {}
        self.writes: list[_Write] = []

    def replace(self, table: str, rows: DataFrame, shard: Column | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        folders = self._write(table, rows, shard)
        self.writes.append(
            _Write(table, rows.schema, folders, self.store.shards(table))
        )

    def append(self, table: str, rows: DataFrame, shard: Column | None = None) -> None:
        """Append rows without rewriting existing files."""
        self.writes.append(
            _Write(table, rows.schema, self._write(table, rows, shard), ())
        )

    def replace_shards(
        self,
        table: str,
        rows: DataFrame,
        shard: Column,
        replaced_shards: Collection[str],
    ) -> None:
        """Overwrite ``replaced_shards`` with ``rows``, keeping the existing data in all other shards."""
        self.writes.append(
            _Write(table, rows.schema, self._write(table, rows, shard), replaced_shards)
        )

    def _write(
        self, table: str, rows: DataFrame, shard: Column | None
    ) -> dict[str, str]:
        folder = f"data/{table}-{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if shard is None:
            rows.write.parquet(path)
            return {_UNSHARDED: folder}
        # Rebalance so that a small shard is written as one file and a large one is split across tasks.
        rows.withColumn(_SHARD, shard).hint("rebalance", _SHARD).write.partitionBy(
            _SHARD
        ).parquet(path)
        shard_folders = (
            name
            for name in self.store.folder.names(folder)
            if name.startswith(f"{_SHARD}=")
        )
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in shard_folders
        }


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store at ``target``, defaulting to a new, empty store in the shared scratch directory."""
    return TableStore(
        spark, target or f"{get_scratch_dir(spark)}/martwright-{uuid.uuid4().hex}"
    )


def _manifest_path(version: int) -> str:
    return f"manifests/{version:010d}.json"
