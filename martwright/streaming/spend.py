"""Streaming aggregation of card charges into customer spend.

Customers are hashed evenly across the table's buckets, so even a small batch touches all of them. Each
batch therefore only appends its subtotals, which are periodically merged into the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from martwright.ingest.commerce import build_charge_records
from martwright.operators.measures import Measure, merge_aggs, partial_aggs, row_count
from martwright.operators.merge import collect_shards, union_with_stored
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import stream_feed
from martwright.sources.store import Transaction, TableStore, open_store
from martwright.staging.commerce import stage_charges
from martwright.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_to_completion

TABLE = "customer_spend"

# The shard that buffers subtotals, and the number of batches it can hold before a merge.
PENDING_SHARD = "pending"
SETTLE_AFTER = 20

_BUCKET_COUNT_KEY = f"buckets of {TABLE}"


def add_charges(change: Transaction, charges: DataFrame) -> None:
    """Add staged charges to customer spend. Sums use decimals, so totals do not depend on batch boundaries."""
    store = change.store
    subtotals = (
        charges.filter(isnotnull("email"))
        .groupBy("email", "currency")
        .agg(*partial_aggs(_spend_measures()))
    )
    if TABLE in store and PENDING_SHARD not in store.shards(TABLE, SETTLE_AFTER):
        change.append(TABLE, subtotals, lit(PENDING_SHARD))
    else:
        _merge_into_totals(
            change, union_with_stored(store, TABLE, [PENDING_SHARD], subtotals)
        )


def read_current_spend(store: TableStore) -> DataFrame:
    """Return spend per customer and currency, including pending subtotals. Use this while the stream is running."""
    return _aggregate_subtotals(store[TABLE])


def stream_customer_spend(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update lifetime card spend per customer and currency, and return the stored totals."""
    store = open_store(spark, target)
    charges = stage_charges(
        build_charge_records(
            stream_feed(spark, landing, "charges", pace.files_per_batch), settings
        )
    )
    run_to_completion(
        TABLE,
        charges.select("email", "currency", "amount", "created_at"),
        store,
        add_charges,
        pace.every,
    )
    if PENDING_SHARD in store.shards(TABLE):
        with store.change() as change:
            _merge_into_totals(change, store.read(TABLE, [PENDING_SHARD]))
    return store[TABLE].withColumn("total_spend", col("total_spend").cast("double"))


def _merge_into_totals(change: Transaction, subtotals: DataFrame) -> None:
    """Merge ``subtotals``, which must include all pending subtotals, into the stored totals.

    Customers are hash-bucketed by email. The bucket count is set to the first run's number of shuffle
    partitions and stays fixed for the table.
    """
    store = change.store
    num_buckets = change.notes[_BUCKET_COUNT_KEY] = store.note(
        _BUCKET_COUNT_KEY
    ) or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64("email"), lit(num_buckets)).cast("string")
    affected_shards = collect_shards(subtotals, bucket) if TABLE in store else set()
    change.replace_shards(
        TABLE,
        _aggregate_subtotals(
            union_with_stored(store, TABLE, affected_shards, subtotals)
        ),
        bucket,
        {*affected_shards, PENDING_SHARD},
    )


def _aggregate_subtotals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("email", "currency").agg(*merge_aggs(_spend_measures()))


def _spend_measures() -> dict[str, Measure]:
    return {
        "charge_count": row_count(),
        "total_spend": Measure(F.sum, col("amount").cast("decimal(38, 2)")),
        "first_charge_at": Measure(F.min, "created_at"),
        "last_charge_at": Measure(F.max, "created_at"),
    }
