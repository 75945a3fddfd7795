"""Test that streaming results are independent of micro-batch boundaries and interruptions."""

from functools import partial
from random import Random

import pytest

from martwright.catalogue import discover_queries
from martwright.ingest.commerce import build_charge_records
from martwright.ingest.video_metrics import merge_video_metrics
from martwright.sources.landing import stream_feed
from martwright.sources.store import TableStore
from martwright.staging.commerce import stage_charges
from martwright.statements import build_standalone_sql
from martwright.streaming.assessment import (
    stream_purchase_matches,
    stream_submission_clusters,
)
from martwright.streaming.runner import TriggerConfig, run_to_completion, start_stream
from martwright.streaming.spend import (
    PENDING_SHARD,
    add_charges,
    read_current_spend,
    stream_customer_spend,
)
from martwright.streaming.web import stream_dedup_web_events
from tests.awkward_feeds import generate_edge_case_feeds
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.feeds import parse_timestamp, write_feeds
from tests.stopping import stopped_at_publication

STREAMED_FEEDS = {
    "stream_video_metrics_upsert": ["video_daily"],
    "stream_submission_clusters": ["submissions"],
    "stream_purchase_matches": ["submissions", "shop_orders"],
    "stream_dedup_web_events": ["web_events"],
    "stream_blog_performance": ["web_events"],
    "stream_customer_spend": ["charges"],
}


# These submissions, orders and charges belong to a fictional test customer.
def submission(submission_id, created_at):
    form_fields = {
        "form": "standard",
        "email": "al@example.com",
        "personality_type": "INFJ",
    }
    return {
        "id": submission_id,
        "created_at": parse_timestamp(created_at),
        **form_fields,
    }


def order(order_id, created_at):
    order_fields = {
        "billing": {"email": "al@example.com"},
        "line_items": [{"name": "Trait Atlas Assessment - INFJ"}],
    }
    return {
        "id": order_id,
        "status": "completed",
        "date_created": parse_timestamp(created_at),
        **order_fields,
    }


def charge(cents):
    payment_fields = {
        "paid": True,
        "refunded": False,
        "customer": {"email": "al@example.com"},
    }
    return {
        "id": str(cents),
        "created": 1_700_000_000,
        "amount": cents,
        "currency": "usd",
        **payment_fields,
    }


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_shuffled_batches_match_sql_after_interruptions_before_and_after_commit(
    spark, tmp_path, name
):
    feeds = generate_edge_case_feeds()
    landing = tmp_path / "landing"
    for rows in feeds.values():
        Random(0).shuffle(rows)
    run_stream = partial(
        discover_queries()[name],
        spark,
        write_feeds(landing, posts=feeds["posts"]),
        str(tmp_path / "store"),
    )

    def write_batch(batch_index):
        write_feeds(
            landing,
            **{feed: feeds[feed][batch_index::3] for feed in STREAMED_FEEDS[name]},
        )

    write_batch(0)
    with stopped_at_publication(1, just_after=True):
        run_stream()
    write_batch(1)
    with stopped_at_publication(1):
        run_stream()
    write_batch(2)
    assert_matches_sql(run_stream(), landing, build_standalone_sql(name))


def test_late_submission_merges_two_clusters_across_shards(spark, tmp_path, store):
    # A new shard period begins on 2026-09-04.
    initial_submissions = [
        submission("1", "2026-09-03 12:00"),
        submission("3", "2026-09-05 12:00"),
        submission("0", "2024-01-01"),
    ]
    landing = write_feeds(tmp_path, submissions=initial_submissions)
    assert stream_submission_clusters(spark, landing, store.root).count() == 3
    oldest_shard, *newer_shards = store.shards("submission_clusters")
    oldest_files = store.read("submission_clusters", [oldest_shard]).inputFiles()
    assert len(newer_shards) == 2

    write_feeds(
        tmp_path,
        submissions=[submission("2", "2026-09-04 12:00"), initial_submissions[0]],
    )
    clusters_df = stream_submission_clusters(spark, landing, store.root)
    assert_rows_equal(
        clusters_df.select("submission_id", "submission_count"), [("0", 1), ("1", 3)]
    )
    assert (
        store.read("submission_clusters", [oldest_shard]).inputFiles() == oldest_files
    )


def test_purchase_matching_handles_late_data_on_either_side_and_prefers_earlier_order(
    spark, tmp_path, store
):
    def ingest_and_match(**new_feeds):
        matches_df = stream_purchase_matches(
            spark, write_feeds(tmp_path, **new_feeds), store.root
        )
        return matches_df.select("submission_id", "order_id")

    assert_rows_equal(
        ingest_and_match(submissions=[], shop_orders=[order(9, "2026-10-01")]), []
    )
    out_of_window_submission = submission("0", "2026-08-31 23:59:59")
    assert_rows_equal(
        ingest_and_match(
            submissions=[submission("1", "2026-09-01"), out_of_window_submission]
        ),
        [("1", 9)],
    )
    assert_rows_equal(
        ingest_and_match(shop_orders=[order(8, "2026-09-20")]), [("0", 8), ("1", 8)]
    )


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_feed_without_files_produces_empty_table(spark, tmp_path, side_by_side, name):
    def check(name):
        landing = write_feeds(tmp_path / name, posts=[])
        for feed in STREAMED_FEEDS[name]:
            (tmp_path / name / f"{feed}.parquet").mkdir()
        assert discover_queries()[name](spark, landing).isEmpty()

    side_by_side(check)


def test_compacts_appended_files_without_losing_or_duplicating_events(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("martwright.streaming.runner.COMPACT_AFTER", 3)
    file_counts = []
    for timestamps in ([1], [2], [3], [1, 4]):
        landing = write_feeds(
            tmp_path,
            web_events=[
                {"event_timestamp": ts, "event_name": "scroll"} for ts in timestamps
            ],
        )
        events_df = stream_dedup_web_events(spark, landing, store.root)
        file_counts.append(len(events_df.inputFiles()))
    assert file_counts == [1, 2, 1, 2]
    assert_rows_equal(events_df.select("event_timestamp"), [(1,), (2,), (3,), (4,)])


def test_spend_is_current_after_every_batch_but_totals_are_rewritten_once(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("martwright.streaming.spend.SETTLE_AFTER", 2)
    spend_totals, base_files = [], []
    for cents in (100, 200, 400, 800):
        charges_df = stream_feed(
            spark, write_feeds(tmp_path, charges=[charge(cents)]), "charges"
        )
        run_to_completion(
            "customer_spend",
            stage_charges(build_charge_records(charges_df)),
            store,
            add_charges,
        )
        spend_totals += [row.total_spend for row in read_current_spend(store).collect()]
        base_files += store.read(
            "customer_spend", set(store.shards("customer_spend")) - {PENDING_SHARD}
        ).inputFiles()
    assert spend_totals == [1, 3, 7, 15]
    assert base_files[0] == base_files[1] == base_files[2] != base_files[3]
    assert PENDING_SHARD not in store.shards("customer_spend")


def test_interrupted_backlog_processing_preserves_committed_batches(
    spark, tmp_path, store
):
    for cents in (100, 200, 400):
        landing = write_feeds(tmp_path, charges=[charge(cents)])
    run_stream = partial(
        stream_customer_spend,
        spark,
        landing,
        store.root,
        pace=TriggerConfig(files_per_batch=1),
    )
    with stopped_at_publication(3):
        run_stream()
    assert_rows_equal(read_current_spend(store).select("charge_count"), [(2,)])
    with stopped_at_publication(2):
        run_stream()
    assert_rows_equal(run_stream().select("charge_count", "total_spend"), [(3, 7.0)])


def test_running_stream_processes_new_files(spark, tmp_path, store):
    def write_video_metrics(views, loaded_at):
        revision = {
            "video_id": "v",
            "date": "2026-10-01",
            "views": views,
            "loaded_at": parse_timestamp(loaded_at),
        }
        return write_feeds(tmp_path, video_daily=[revision])

    metrics_df = stream_feed(
        spark, write_video_metrics(1, "2026-10-03"), "video_daily", files_per_batch=1
    )
    query = start_stream(
        "metrics", metrics_df, store, merge_video_metrics, every="200 milliseconds"
    )
    try:
        write_video_metrics(3, "2026-10-05")
        write_video_metrics(2, "2026-10-04")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(store["video_daily"].select("views"), [(3,)])


def test_missing_checkpoint_raises_instead_of_reprocessing(spark, tmp_path, store):
    with store.change() as transaction:
        transaction.notes["last batch of the stream customer_spend"] = 4
    with pytest.raises(RuntimeError, match="twice"):
        stream_customer_spend(spark, write_feeds(tmp_path, charges=[]), store.root)


LATE_ROWS = {
    "stream_video_metrics_upsert": {
        "video_daily": [{"video_id": "late", "date": "2026-10-30", "views": 1}]
    },
    "stream_submission_clusters": {"submissions": [submission("900", "2021-08-01")]},
    "stream_purchase_matches": {
        "submissions": [submission("900", "2025-06-29")],
        "shop_orders": [order(900, "2025-06-30")],
    },
    "stream_dedup_web_events": {
        "web_events": [{"event_timestamp": 0, "event_name": "late"}]
    },
}


@pytest.mark.parametrize("name", LATE_ROWS)
def test_late_row_is_appended_without_rewriting_existing_files(
    spark, tmp_path, side_by_side, name
):
    def check(name):
        landing = tmp_path / name
        store = TableStore(spark, str(tmp_path / f"{name}-store"))
        discover_queries()[name](
            spark, write_feeds(landing, **generate_edge_case_feeds()), store.root
        )
        files_by_table = {
            table: set(store[table].inputFiles()) for table in store.tables()
        }
        result_df = discover_queries()[name](
            spark, write_feeds(landing, **LATE_ROWS[name]), store.root
        )
        assert_matches_sql(result_df, landing, build_standalone_sql(name))
        for table, files_before in files_by_table.items():
            assert files_before < set(store[table].inputFiles())
            assert (
                spark.read.parquet(
                    *set(store[table].inputFiles()) - files_before
                ).count()
                == 1
            )

    side_by_side(check)


@pytest.mark.parametrize("name", LATE_ROWS)
def test_delta_compaction_and_non_broadcast_merges_preserve_results(
    spark, tmp_path, side_by_side, monkeypatch, name
):
    monkeypatch.setattr("martwright.operators.deltas.FOLD_AFTER", 1)
    monkeypatch.setattr("martwright.operators.merge.MAX_BROADCAST_KEYS", 0)

    def check(name):
        feeds = generate_edge_case_feeds()
        landing = tmp_path / name
        store = TableStore(spark, str(tmp_path / f"{name}-store"))
        for batch_index in range(3):
            write_feeds(
                landing,
                **{feed: feeds[feed][batch_index::3] for feed in STREAMED_FEEDS[name]},
            )
        result_df = discover_queries()[name](
            spark, str(landing), store.root, pace=TriggerConfig(files_per_batch=1)
        )
        assert_matches_sql(result_df, landing, build_standalone_sql(name))
        assert not any(PENDING_SHARD in store.shards(table) for table in store.tables())

    side_by_side(check)
