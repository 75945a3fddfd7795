"""Tests for payment, shop and blog resource snapshots, history and recurring revenue. Records are synthetic."""

import json
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from martwright.analytics.subscriptions import recurring_revenue
from martwright.ingest.history import CURRENT, TABLE, snapshot_history
from martwright.ingest.side_resources import (
    RESOURCES,
    REJECTS_TABLE,
    ingest_side_resources,
    load_side_resources,
)
from martwright.sources.landing import read_feed
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import parse_timestamp, create_feed_df, write_feeds, make_response
from tests.stopping import stopped_at_publication


def parse_json_value(text):
    """Parse JSON, wrapping numbers in tuples because Python treats 1 and True as equal."""

    def wrap_number(literal):
        return (Decimal(literal),)

    return json.loads(text, parse_int=wrap_number, parse_float=wrap_number)


def collect_snapshots(spark, landing):
    """Return valid snapshots as {feed: {loaded_at: {id: record}}}, ordered by load time."""
    snapshots = defaultdict(dict)
    for _, feed, status, body, loaded_at in sorted(
        collect_sorted_rows(read_feed(spark, landing, "resource_pages"))
    ):
        try:
            entries = (
                parse_json_value(body)["data"]
                if feed.startswith("payment")
                else parse_json_value(body)
            )
        except (ValueError, TypeError, KeyError):
            continue
        if status == 200 and feed in RESOURCES and isinstance(entries, list):
            records = snapshots[feed].setdefault(loaded_at, {})
            for entry in entries:
                if isinstance(entry, dict) and (key := entry.get("id")):
                    records[key if isinstance(key, str) else str(key[0])] = entry
    return {feed: dict(sorted(loads.items())) for feed, loads in snapshots.items()}


@pytest.fixture(params=["sample", "awkward"])
def landing(request):
    return request.getfixturevalue(request.param)


def test_latest_snapshot_is_stored_in_full(spark, landing):
    latest = {
        feed: max(loads.items())
        for feed, loads in collect_snapshots(spark, landing).items()
    }
    expected = [
        (feed, key, time, record)
        for feed, (time, records) in latest.items()
        for key, record in records.items()
    ]
    actual = collect_sorted_rows(ingest_side_resources(spark, landing))
    assert sorted((*row[:3], parse_json_value(row[3])) for row in actual) == sorted(
        expected
    )


def test_history_matches_sequential_snapshot_replay(spark, landing):
    expected = []
    for feed, loads in collect_snapshots(spark, landing).items():
        for key in set().union(*loads.values()):
            changes = [
                (next(times), record)
                for record, times in groupby(loads, lambda time: loads[time].get(key))
            ]
            ends = [
                (time, "changed" if record else "deleted")
                for time, record in changes[1:]
            ] + [(None, None)]
            versions = [
                (start, *end, record)
                for (start, record), end in zip(changes, ends)
                if record
            ]
            expected += [
                (feed, key, number, *version)
                for number, version in enumerate(versions, start=1)
            ]
    actual = collect_sorted_rows(snapshot_history(spark, landing))
    assert sorted((*row[:6], parse_json_value(row[6])) for row in actual) == sorted(
        expected
    )


def test_side_resources_retain_latest_snapshot_and_undeclared_fields_after_outage(
    spark, store
):
    product = {
        "id": 5,
        "name": "Workbook",
        "categories": [{"id": 1, "name": "Books"}],
        "undeclared": [10**22 + 1],
    }
    pages = [
        make_response(
            1,
            "payment_customers",
            {"data": [{"id": "gone"}]},
            loaded_at=parse_timestamp("2026-10-31"),
        ),
        make_response(
            2,
            "payment_customers",
            {"data": [{"id": "c", "name": "Old"}, None, {"id": ""}, '{"id": "text"}']},
        ),
        make_response(
            3,
            "payment_customers",
            {"data": [{"id": "c", "address": {"country": "NZ"}}]},
        ),
        make_response(4, "shop_products", [product]),
    ]
    load_side_resources(store, create_feed_df(spark, "resource_pages", pages))
    error_pages = [
        make_response(5, "shop_products", None, http_status=500),
        make_response(6, "shop_products", {"error": "busy"}),
    ]
    load_side_resources(store, create_feed_df(spark, "resource_pages", error_pages))
    assert_rows_equal(
        store[REJECTS_TABLE].select("response_id", "kind"),
        [(5, "failed"), (6, "unreadable")],
    )
    assert_rows_equal(
        store["payment_customers"].select("id", "name", "address__country"),
        [("c", None, "NZ")],
    )
    assert_rows_equal(store["shop_products"].select("id", "name"), [(5, "Workbook")])
    assert_rows_equal(store["shop_products__categories"], [(5, 0, 1, "Books")])
    assert json.loads(store["shop_products"].first().record) == product


def test_incremental_history_handles_interrupted_run_and_late_arriving_page(
    spark, tmp_path, store
):
    def update_history(response_id, day, body):
        page = make_response(
            response_id, "blog_tags", body, loaded_at=parse_timestamp(f"2026-10-0{day}")
        )
        history_df = snapshot_history(
            spark, write_feeds(tmp_path, resource_pages=[page]), store.root
        )
        return history_df.selectExpr(
            "id", "version", "day(valid_from)", "day(valid_to)", "ended_by"
        )

    update_history(
        1,
        1,
        '[{"id": 1, "n": 100, "s": "é"}, {"id": 2, "n": 1}, {"id": 3}, {"id": 4, "n": 10000000000000000000001}]',
    )
    update_history(
        2,
        2,
        '[{"s": "\\u00e9", "n": 1e2, "id": 1}, {"id": 2, "n": "1"}, {"id": 4, "n": 10000000000000000000002}]',
    )
    closed_version_files = set(
        store.read(TABLE, set(store.shards(TABLE)) - {CURRENT}).inputFiles()
    )
    with stopped_at_publication(1):
        update_history(3, 3, "<html>Back soon</html>")
    update_history(4, 4, '[{"id": 2, "n": "1", "m": null}, {"id": 3}]')
    assert_rows_equal(
        update_history(5, 4, '[{"id": 1, "n": 0, "n": 100.0, "s": "é"}]'),
        [
            ("1", 1, 1, None, None),
            *(
                ("2", 1, 1, 2, "changed"),
                ("2", 2, 2, 4, "changed"),
                ("2", 3, 4, None, None),
            ),
            *(("3", 1, 1, 2, "deleted"), ("3", 2, 4, None, None)),
            *(("4", 1, 1, 2, "changed"), ("4", 2, 2, 4, "deleted")),
        ],
    )
    assert closed_version_files and closed_version_files < set(
        store[TABLE].inputFiles()
    )


def test_recurring_revenue_matches_manual_calculation(spark, tmp_path):
    def make_item(quantity, cents, interval, interval_count=1):
        return {
            "quantity": quantity,
            "price": {
                "unit_amount": cents,
                "recurring": {"interval": interval, "interval_count": interval_count},
            },
        }

    def make_subscription(subscription_id, start, end, *items, status="active"):
        return {
            "id": subscription_id,
            "currency": "usd",
            "status": status,
            "start_date": start,
            "ended_at": end,
            "items": {"data": items},
        }

    september = 1_788_220_800
    october = 1_790_812_800
    november = 1_793_491_200
    subscriptions = [
        make_subscription("yearly", september - 1, october, make_item(2, 6000, "year")),
        make_subscription(
            "weekly",
            september,
            november,
            make_item(1, 300, "week", 2),
            make_item("1", 900, "month"),
            make_item(1, 900, "age"),
        ),
        make_subscription("brief", october, october, make_item(1, 500, "month")),
        make_subscription(
            "trial", september, None, make_item(1, 900, "month"), status="trialing"
        ),
        make_subscription("backwards", october, september, make_item(1, 900, "month")),
        make_subscription("undated", str(september), None, make_item(1, 900, "month")),
    ]
    landing = write_feeds(
        tmp_path,
        resource_pages=[
            make_response(1, "payment_subscriptions", {"data": subscriptions})
        ],
    )
    assert_rows_equal(
        recurring_revenue(spark, landing),
        [
            ("usd", "2026-08", 1, 0, 1, 10.0, 0.0, 10.0),
            ("usd", "2026-09", 1, 0, 2, 6.5, 0.0, 16.5),
            ("usd", "2026-10", 1, 2, 1, 5.0, 15.0, 6.5),
        ],
    )
