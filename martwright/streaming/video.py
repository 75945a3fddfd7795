"""Streaming upserts of video metrics, where later loads can restate earlier dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.video_metrics import METRICS, with_first_loaded_at
from martwright.sources.landing import stream_feed
from martwright.sources.store import open_store
from martwright.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_to_completion


def stream_video_metrics_upsert(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily video metrics using the same logic as the daily load, and return the table.

    Late corrections affect most monthly shards, so each batch is appended rather than merged into them.
    """
    store = open_store(spark, target)
    metrics = stream_feed(spark, landing, "video_daily", pace.files_per_batch)
    run_to_completion(
        METRICS.name, with_first_loaded_at(metrics), store, METRICS.add, pace.every
    )
    return METRICS.read(store).drop("first_loaded_at")
