"""Streaming jobs that cluster assessment submissions and match them to shop orders."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    struct,
    timestamp_micros,
    unix_micros,
)

from martwright.functions.columns import alias_columns
from martwright.functions.dates import MICROSECOND, micros_between, time_bucket
from martwright.ingest.forms import build_submission_records
from martwright.marts.assessment import (
    RETAKE_GAP,
    cluster_measures,
    filter_public_submissions,
    extract_typed_report_sales,
)
from martwright.operators.asof import asof_join_forward
from martwright.operators.deltas import KeyedTable
from martwright.operators.gaps import aggregate_event_spans, merge_spans
from martwright.operators.merge import collect_shards, find_new_rows, prefilter_by_keys
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import stream_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import Transaction, TableStore, open_store
from martwright.staging.audience import stage_submissions
from martwright.staging.commerce import stage_order_lines, unnest_orders
from martwright.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_to_completion

CLUSTER_MEMBERS_TABLE = "submission_clusters_members"
TAKERS = "purchase_matches_submissions"
PURCHASES = "purchase_matches_orders"

MATCH_HORIZON = timedelta(days=30)

# The shard period is at least as long as the match horizon, so a row affects at most two shards.
SHARD_PERIOD = 3 * MATCH_HORIZON

_MATCH_KEY = ["email", "personality_type"]


def _period_shard(instant: str, shift: timedelta = timedelta(0)) -> Column:
    shifted_ts = timestamp_micros(unix_micros(instant) + shift // MICROSECOND)
    return time_bucket(shifted_ts, SHARD_PERIOD).cast("string")


def _merge_retake_spans(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, "email", RETAKE_GAP, cluster_measures()).select(
        spans.columns
    )


def _keep_earliest_match(matches: DataFrame) -> DataFrame:
    earliest_purchase = F.min(struct("purchased_at", "order_id")).alias("first")
    submissions = matches.groupBy("submission_id", *_MATCH_KEY, "submitted_at").agg(
        earliest_purchase
    )
    return submissions.select("*", "first.order_id", "first.purchased_at").drop("first")


CLUSTERS = KeyedTable(
    "submission_clusters",
    ["email"],
    partial(_period_shard, "ended_at"),
    _merge_retake_spans,
    key_fixes_shard=False,
)
MATCHES = KeyedTable(
    "purchase_matches",
    ["submission_id"],
    partial(_period_shard, "submitted_at"),
    _keep_earliest_match,
)


def update_clusters(
    change: Transaction, landed: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Add spans for a batch's new submissions. A late submission can extend a user's cluster or merge two."""
    shard = _period_shard("submitted_at")
    submissions = filter_public_submissions(
        _prepare_submissions(landed, settings), settings
    )
    new_submissions = materialise(
        find_new_rows(change.store, CLUSTER_MEMBERS_TABLE, submissions, shard)
    )
    change.append(CLUSTER_MEMBERS_TABLE, new_submissions, shard)
    CLUSTERS.add(
        change,
        aggregate_event_spans(
            new_submissions, "email", "submitted_at", RETAKE_GAP, cluster_measures()
        ),
    )


def update_matches(
    change: Transaction, batch: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Match a batch's ``submission`` and ``order`` rows to each other and to stored rows with the same join key.

    Either side may arrive first. A late-arriving order replaces an existing match if it was placed earlier.
    """
    submissions = materialise(
        _prepare_submissions(_select_join_side(batch, "submission"), settings).dropna()
    )
    report_sales = extract_typed_report_sales(
        stage_order_lines(unnest_orders(_select_join_side(batch, "order"))), settings
    )
    purchases = materialise(
        report_sales.select(
            *_MATCH_KEY, col("created_at").alias("purchased_at"), "order_id"
        ).dropna()
    )
    change.append(TAKERS, submissions, _period_shard("submitted_at"))
    change.append(PURCHASES, purchases, _period_shard("purchased_at"))

    candidate_submissions = union_by_name(
        [
            submissions,
            *_read_stored_candidates(
                change.store, TAKERS, purchases, "purchased_at", -MATCH_HORIZON
            ),
        ]
    )
    candidate_purchases = union_by_name(
        [
            purchases,
            *_read_stored_candidates(
                change.store, PURCHASES, submissions, "submitted_at", MATCH_HORIZON
            ),
        ]
    )
    matches = asof_join_forward(
        candidate_submissions,
        candidate_purchases,
        _MATCH_KEY,
        "submitted_at",
        "purchased_at",
    )
    matches_in_horizon = matches.filter(
        micros_between("submitted_at", "purchased_at") <= MATCH_HORIZON // MICROSECOND
    )
    MATCHES.add(
        change,
        matches_in_horizon.select(*submissions.columns, "order_id", "purchased_at"),
    )


def stream_submission_clusters(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally cluster each user's retakes using the conversion mart's logic, and return the clusters."""
    store = open_store(spark, target)
    submissions = stream_feed(spark, landing, "submissions", pace.files_per_batch)
    run_to_completion(
        CLUSTERS.name,
        submissions,
        store,
        partial(update_clusters, settings=settings),
        pace.every,
    )
    return CLUSTERS.read(store).select(
        "first.submission_id",
        "email",
        *alias_columns(first_submitted_at="started_at", last_submitted_at="ended_at"),
        "last.personality_type",
        "submission_count",
    )


def stream_purchase_matches(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each submission to the next order for the corresponding report within 30 days, and return the matches."""
    combined_stream = union_by_name(
        stream_feed(spark, landing, feed, pace.files_per_batch).select(
            struct("*").alias(side)
        )
        for side, feed in (("submission", "submissions"), ("order", "shop_orders"))
    )
    store = open_store(spark, target)
    run_to_completion(
        MATCHES.name,
        combined_stream,
        store,
        partial(update_matches, settings=settings),
        pace.every,
    )
    return MATCHES.read(store)


def _select_join_side(batch: DataFrame, side: str) -> DataFrame:
    return batch.filter(isnotnull(side)).select(f"{side}.*")


def _prepare_submissions(landed: DataFrame, settings: Settings) -> DataFrame:
    staged = stage_submissions(build_submission_records(landed, settings))
    return staged.select("submission_id", "email", "personality_type", "submitted_at")


def _read_stored_candidates(
    store: TableStore, table: str, batch: DataFrame, time_col: str, offset: timedelta
) -> list[DataFrame]:
    """Read stored rows for the batch's join keys from shards within ``offset`` of its timestamps, if the table exists."""
    if table not in store:
        return []
    shards = collect_shards(
        batch, explode(array(_period_shard(time_col), _period_shard(time_col, offset)))
    )
    return [prefilter_by_keys(store.read(table, shards), batch, _MATCH_KEY)]
