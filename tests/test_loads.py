"""Test how loads update the table store across runs. Records and malformed response bodies are synthetic."""

from datetime import date

import pytest

from martwright import Settings
from martwright.ingest.channel import load_channel_daily
from martwright.ingest.commerce import (
    embed_customer_record,
    load_card_charges,
    load_shop_orders,
)
from martwright.ingest.forms import load_form_submissions
from martwright.ingest.guard import EmptyLoadError
from martwright.ingest.mailing import load_mailing_list
from martwright.ingest.podcasts import load_podcast_episodes
from martwright.ingest.video_metrics import (
    backfill,
    get_changes_since,
    split_date_range,
    load_video_history,
    load_video_metrics,
)
from martwright.ingest.web_events import (
    load_web_event_shards,
    load_web_events,
    read_web_events,
)
from martwright.quality.audits import api_response_audit
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import parse_timestamp, create_feed_df, write_feeds, make_response
from tests.stopping import stopped_at_publication


def metrics(spark, *rows):
    records = [
        {
            "video_id": "v",
            "date": day,
            "views": views,
            "loaded_at": parse_timestamp(loaded_at),
        }
        for day, views, loaded_at in rows
    ]
    return create_feed_df(spark, "video_daily", records)


def test_daily_loads_upsert_only_within_lookback_window(spark, store):
    source_df = metrics(
        spark,
        ("2026-01-05", 1, "2026-10-01"),
        ("2026-10-27", 2, "2026-10-31"),
        ("2026-01-05", 99, "2026-11-01"),
        ("2026-10-27", None, "2026-11-01"),
        ("2026-10-30", 4, "2026-11-01"),
        ("2026-10-31", 99, "2026-11-01"),
    )
    load_video_metrics(store, source_df)
    first_run_rows = collect_sorted_rows(store["video_daily"])
    january_files = store.read("video_daily", ["2026-01"]).inputFiles()
    changes = get_changes_since(store, date(2026, 11, 1)).select(
        "date", "views", "change"
    )
    assert_rows_equal(
        changes,
        [
            ("2026-01-05", 1, "kept"),
            ("2026-10-27", None, "replaced"),
            ("2026-10-30", 4, "inserted"),
        ],
    )

    load_video_metrics(store, source_df)
    assert_rows_equal(store["video_daily"], first_run_rows)

    load_video_metrics(
        store,
        metrics(spark, ("2026-10-31", 5, "2026-11-02")),
        Settings(run_day=date(2026, 11, 2)),
    )
    assert_rows_equal(store["video_daily"].select("views"), [(1,), (None,), (4,), (5,)])
    assert store.read("video_daily", ["2026-01"]).inputFiles() == january_files


def test_daily_load_fails_when_no_rows_landed_on_run_day(spark, store):
    with pytest.raises(EmptyLoadError):
        load_video_metrics(store, metrics(spark, ("2026-10-27", 2, "2026-10-31")))


def test_backfill_resumes_after_interruption_and_restarts_after_completion(
    spark, store
):
    old_rows = [("2024-06-01", 1, "2026-01-01"), ("2025-06-01", 2, "2026-01-01")]
    new_rows = [
        ("2024-06-01", 99, "2026-10-01"),
        ("2025-06-01", 20, "2026-10-01"),
        ("2026-06-01", 30, "2026-10-01"),
    ]
    source_df = metrics(spark, *old_rows, *new_rows)
    start = date(2025, 1, 1)
    load_video_history(store, source_df, before=date(2026, 2, 1))

    with stopped_at_publication(2):
        backfill(store, source_df, start)
    first_chunk_files = store.read("video_daily", ["2025-06"]).inputFiles()
    backfill(store, source_df, start)
    assert_rows_equal(store["video_daily"].select("views"), [(1,), (20,), (30,)])
    assert store.read("video_daily", ["2025-06"]).inputFiles() == first_chunk_files

    backfill(store, metrics(spark, ("2025-06-01", 21, "2026-10-02")), start)
    assert_rows_equal(store["video_daily"].select("views"), [(1,), (21,), (30,)])
    with pytest.raises(EmptyLoadError):
        backfill(store, source_df, date(2026, 7, 1))


def test_split_date_range_includes_trailing_single_day_chunk():
    chunks = split_date_range(date(2025, 1, 1), date(2026, 1, 2))
    assert chunks == [
        (date(2025, 1, 1), date(2026, 1, 1)),
        (date(2026, 1, 2), date(2026, 1, 2)),
    ]


def test_empty_channel_load_preserves_table_and_stores_rejects(spark, store):
    valid_response = make_response(
        1, "channel_report", {"rows": [["2026-10-30", 2**53 + 1, *range(9)]]}
    )
    invalid_responses = [
        make_response(2, "channel_report", {"rows": [["Total", 1]]}),
        make_response(3, "channel_report", '{"rows": ['),
    ]
    load_channel_daily(store, create_feed_df(spark, "api_responses", [valid_response]))
    with pytest.raises(EmptyLoadError):
        load_channel_daily(
            store, create_feed_df(spark, "api_responses", invalid_responses)
        )
    assert_rows_equal(store["channel_daily"].select("views"), [(2**53 + 1,)])
    assert_rows_equal(
        store["channel_daily_rejected_entries"].select("response_id", "entry"),
        [(2, '["Total",1]')],
    )
    assert_rows_equal(
        store["channel_daily_unusable_responses"].select("response_id", "kind"),
        [(3, "unreadable")],
    )


def test_snapshot_load_removes_rows_deleted_from_source(spark, store):
    for charge_ids in (["kept", "deleted"], ["kept"]):
        load_card_charges(
            store,
            create_feed_df(
                spark,
                "charges",
                [
                    {"id": charge_id, "created": 1_700_000_000}
                    for charge_id in charge_ids
                ],
            ),
        )
    assert_rows_equal(store["charges"].select("id"), [("kept",)])


def test_interrupted_order_load_preserves_previous_parent_and_child_tables(
    spark, store
):
    def load_order(order_id):
        load_shop_orders(
            store,
            create_feed_df(
                spark, "shop_orders", [{"id": order_id, "line_items": [{"name": "x"}]}]
            ),
        )

    load_order(1)
    with stopped_at_publication(1):
        load_order(2)
    assert_rows_equal(store["shop_orders"].select("id"), [(1,)])
    assert_rows_equal(store["shop_orders__line_items"].select("parent_id"), [(1,)])


def test_submission_load_uses_configured_forms(spark, store):
    source_df = create_feed_df(
        spark,
        "submissions",
        [{"id": "1", "form": "quiz"}, {"id": "2", "form": "standard"}],
    )
    load_form_submissions(store, source_df, Settings(forms=("quiz", "poll")))
    assert {table: store[table].count() for table in store.tables()} == {
        "submissions_quiz": 1,
        "submissions_poll": 0,
    }


def test_mailing_load_explodes_arrays_into_child_tables_and_stores_rejects(
    spark, store
):
    records = [
        {
            "campaign_id": "sent",
            "email_id": email_id,
            "activity": [{"action": "open"}] * 2,
        }
        for email_id in ("m", "m", "")
    ]
    load_mailing_list(
        store,
        create_feed_df(
            spark,
            "members",
            [
                {
                    "id": "m",
                    "merge_fields": {"fname": "Al"},
                    "tags": [{"id": 1, "name": "vip"}],
                }
            ],
        ),
        create_feed_df(
            spark,
            "campaigns",
            [{"id": "sent", "status": "sent"}, {"id": "draft", "status": "save"}],
        ),
        create_feed_df(
            spark,
            "email_activity",
            [*records, {"campaign_id": "draft", "email_id": "m"}],
        ),
    )
    (record,) = store["email_activity"].collect()
    assert_rows_equal(
        store["email_activity__activity"].select("parent_id", "list_index"),
        [(record.id, 0), (record.id, 1)],
    )
    assert_rows_equal(store["email_activity_rejected"].select("email_id"), [("",)])
    assert_rows_equal(store["members"].select("merge_fields__fname"), [("Al",)])
    assert_rows_equal(store["members__tags"], [("m", 0, 1, "vip")])
    assert store["campaigns"].count() == 2


def test_field_type_mismatch_does_not_reject_episode_or_page(spark, store):
    items = [
        {"duration_ms": "long", "external_urls": 5, "id": "a", "name": "A"},
        7,
        {"id": "b", "duration_ms": 3},
    ]
    pages = [
        make_response(1, "episodes", {"items": items}, show_id="show_main"),
        make_response(
            2,
            "episodes",
            None,
            show_id="show_main",
            http_status=429,
            loaded_at=parse_timestamp("2026-11-02"),
        ),
    ]
    load_podcast_episodes(store, create_feed_df(spark, "api_responses", pages))
    assert_rows_equal(
        store["episodes_show_main"].select("id", "name", "duration_ms"),
        [("a", "A", None), ("b", None, 3)],
    )
    assert_rows_equal(
        store["episodes_unusable_responses"].select("response_id", "kind"),
        [(2, "failed")],
    )
    assert store["episodes_show_second"].isEmpty()


def test_stored_transactions_include_all_order_and_customer_columns(
    spark, sample, store
):
    embed_customer_record(spark, sample, store.root)
    orders, customers = (
        spark.read.parquet(f"{sample}/{table}.parquet")
        for table in ("orders", "customer")
    )
    expected = orders.join(customers, orders.o_custkey == customers.c_custkey, "left")
    assert_rows_equal(
        store["transactions"].select(*orders.columns, "customer.*"),
        collect_sorted_rows(expected),
    )


def test_multi_file_web_load_is_complete_and_unchanged_after_landing_move(
    spark, store, tmp_path
):
    event = {"event_date": "20261030", "event_timestamp": 0, "event_name": "scroll"}
    for file_count in (1, 2):
        shards = load_web_event_shards(
            spark, write_feeds(tmp_path / "landing", web_events=[event]), store.root
        )
        assert_rows_equal(shards.select("events"), [(file_count,)])
    moved_landing = (tmp_path / "landing").rename(tmp_path / "moved")
    assert_rows_equal(
        load_web_event_shards(spark, str(moved_landing), store.root).select("events"),
        [(2,)],
    )


def test_reloading_extended_batch_appends_only_new_rows(spark, store):
    for timestamps in ([1], [1, 1, 2], [1, 1, 2]):
        events = [
            {"event_date": "20261030", "event_timestamp": timestamp}
            for timestamp in timestamps
        ]
        load_web_events(store, create_feed_df(spark, "web_events", events))
        assert_rows_equal(
            read_web_events(store).select("event_timestamp"),
            [(timestamp,) for timestamp in timestamps],
        )


def test_late_web_events_are_appended_to_their_date_shards_exactly_once(spark, store):
    def create_events_df(*rows):
        records = [
            {
                "event_date": day,
                "event_timestamp": 0,
                "loaded_at": parse_timestamp(loaded_at),
            }
            for day, loaded_at in rows
        ]
        return create_feed_df(spark, "web_events", records)

    initial_rows = [
        ("20261001", "2026-10-03"),
        ("20261002", "2026-10-03"),
        ("20261002", "2026-10-03"),
    ]
    late_rows = [
        ("20261002", "2026-10-06"),
        ("20261002", "2026-10-02"),
        ("2026-10", "2026-10-06"),
    ]
    load_web_events(store, create_events_df(*initial_rows))
    stored_files = set(store["web_events"].inputFiles())
    with stopped_at_publication(1):
        load_web_events(store, create_events_df(*initial_rows, *late_rows))
    for _ in range(2):
        load_web_events(store, create_events_df(*initial_rows, *late_rows))

    assert_rows_equal(
        read_web_events(store).groupBy("event_date").count(),
        [("20261001", 1), ("20261002", 4)],
    )
    assert_rows_equal(
        store.read("web_events", ["undated"]).select("event_date"), [("2026-10",)]
    )
    assert stored_files < set(store["web_events"].inputFiles())
    assert len(read_web_events(store, last=date(2026, 10, 1)).inputFiles()) == 1


def test_response_audit_stores_unreadable_and_failed_responses(spark, store, tmp_path):
    pages = [
        make_response(1, "search", {"items": []}),
        make_response(2, "search", {}),
        make_response(3, "search", {}, http_status=403),
    ]
    api_response_audit(spark, write_feeds(tmp_path, api_responses=pages), store.root)
    assert_rows_equal(
        store["bad_responses"].select("response_id", "kind"),
        [(2, "unreadable"), (3, "failed")],
    )
