"""Exactly-once streaming writes to a table store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.merge import compact
from martwright.operators.unions import create_literal_df
from martwright.sources.store import Transaction, TableStore

ApplyBatch = Callable[[Transaction, DataFrame], None]

# Compact a shard once this many batches have appended to it, to limit the number of small files.
COMPACT_AFTER = 50


class TriggerConfig(NamedTuple):
    """Micro-batch size and trigger interval for a file stream.

    With ``files_per_batch``, a large backlog is committed incrementally, so a restart repeats at most one batch.
    With ``every`` set to an interval such as ``"5 minutes"``, the stream runs until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes all available data or, if ``every`` is set, triggers at that interval.

    Each batch's writes are committed atomically with its batch ID. When Spark replays a batch
    after a restart, the stored ID shows whether it has already been applied.
    """
    last_batch_key = f"last batch of the stream {name}"

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        if store.note(last_batch_key) != batch_id:
            with store.change() as transaction:
                apply_batch(transaction, batch)
                transaction.notes[last_batch_key] = batch_id
            for write in transaction.writes:
                compact(store, write.table, COMPACT_AFTER)

    checkpoint_dir = f"streams/{name}"
    if store.note(last_batch_key) is not None and not store.folder.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"{store.root}/{checkpoint_dir} is gone; starting over would count every row twice"
        )
    writer = stream.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{store.root}/{checkpoint_dir}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def run_to_completion(
    table: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> DataFrame:
    """Run the stream until it terminates and return the table, which is empty if no data has ever arrived."""
    start_stream(table, stream, store, apply_batch, every).awaitTermination()
    if table not in store:
        with store.change() as transaction:
            apply_batch(
                transaction, create_literal_df(store.spark, [], stream.schema.toDDL())
            )
    return store[table]
