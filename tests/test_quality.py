"""Tests for data quality checks and freshness reports."""

from datetime import UTC, datetime, timedelta

import pytest

from martwright.quality.checks import (
    Check,
    DataTestError,
    raise_on_failures,
    get_failing_rows,
    run_checks,
    store_failures,
)
from martwright.quality.datasets import report_dataset_freshness
from martwright.quality.freshness import freshness_report, check_store_freshness
from martwright.sources.store import TableStore
from tests.comparing import assert_rows_equal
from tests.feeds import parse_timestamp, create_df, write_feeds

RELATIONSHIP_CHECK = Check(
    "facts",
    "key",
    "relationships",
    parent="dimension",
    severity="warn",
    store_failures=True,
)
CHECKS = [
    Check("facts", "key", "not_null"),
    Check("facts", "key", "unique"),
    Check("facts", "label", "accepted_values", ("good",)),
    RELATIONSHIP_CHECK,
]


@pytest.fixture
def tables(spark):
    facts = [
        (1, "good"),
        (2, "bad"),
        (2, "bad"),
        (2, None),
        (None, "worse"),
        (None, "good"),
    ]
    return {
        "facts": create_df(spark, "key int, label string", facts),
        "dimension": create_df(spark, "key int", [(1,), (1,)]),
    }


def test_run_checks_counts_failures_per_check_type(spark, tables):
    results_df = run_checks(spark, tables, CHECKS).select(
        "test", "rows_tested", "failures", "status"
    )
    expected = [
        ("not_null", 6, 2, "fail"),
        ("unique", 6, 1, "fail"),
        ("accepted_values", 6, 2, "fail"),
        ("relationships", 6, 3, "warn"),
    ]
    assert_rows_equal(results_df, expected)


def test_get_failing_rows(tables):
    assert [get_failing_rows(tables, check).count() for check in CHECKS] == [2, 1, 3, 3]


def test_failures_raise_but_warnings_do_not(spark, tables):
    raise_on_failures(
        run_checks(
            spark, tables, [RELATIONSHIP_CHECK, Check("dimension", "key", "not_null")]
        )
    )
    with pytest.raises(DataTestError, match="dimension.key unique: 1"):
        raise_on_failures(
            run_checks(
                spark, tables, [RELATIONSHIP_CHECK, Check("dimension", "key", "unique")]
            )
        )


def test_stored_failures_are_cleared_once_check_passes(tables, store):
    store_failures(tables, CHECKS, store)
    assert store.tables() == [RELATIONSHIP_CHECK.failure_table]
    assert store[RELATIONSHIP_CHECK.failure_table].count() == 3
    store_failures({**tables, "dimension": tables["facts"]}, CHECKS, store)
    assert store[RELATIONSHIP_CHECK.failure_table].isEmpty()


@pytest.mark.parametrize(
    "fields",
    [
        {"test": "odd"},
        {"test": "relationships"},
        {"test": "unique", "severity": "loud"},
    ],
)
def test_invalid_checks_are_rejected(fields):
    with pytest.raises(ValueError):
        Check("facts", "key", **fields)


def test_freshness_report_distinguishes_stale_empty_and_unreadable_sources(
    spark, tmp_path
):
    landing = write_feeds(
        tmp_path,
        charges=[{"loaded_at": parse_timestamp("2026-10-31 11:00")}],
        posts=[{"loaded_at": parse_timestamp("2026-10-31 10:59:59.999999")}],
        submissions=[],
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "shop_orders.parquet").write_text("corrupt")
    report_df = freshness_report(spark, landing)
    assert_rows_equal(
        report_df.filter(
            report_df.source.isin("payments", "blog", "forms", "shop", "web")
        ),
        [
            (
                "payments",
                parse_timestamp("2026-10-31 11:00"),
                "2026-10-31 11:00",
                False,
            ),
            (
                "blog",
                parse_timestamp("2026-10-31 10:59:59.999999"),
                "2026-10-31 10:59",
                True,
            ),
            ("forms", None, "no tables", True),
            ("shop", None, "unreadable", True),
            ("web", None, "unreadable", True),
        ],
    )


def test_store_is_stale_one_day_after_last_commit(spark, store):
    store.replace({"numbers": spark.range(1)})
    for hours, is_stale in ((23, False), (25, True)):
        report_df = check_store_freshness(
            spark, [store.root], datetime.now(UTC) + timedelta(hours=hours)
        )
        assert_rows_equal(
            report_df.select("source", "is_stale"), [(store.root, is_stale)]
        )


def test_dataset_freshness_flags_sources_newer_than_marts_and_ignores_audit_tables(
    spark, tmp_path, store
):
    raw, marts, corrupt = (
        TableStore(spark, str(tmp_path / name)) for name in ("raw", "marts", "broken")
    )
    raw.replace({"charges": spark.range(1), "channel_daily": spark.range(1)})
    marts.replace({"dim_videos": spark.range(1)})
    raw.replace(
        {
            "posts__tags": spark.range(0),
            "channel_daily_rejected_entries": spark.range(1),
        }
    )
    report_df = report_dataset_freshness(raw.root, marts.root, store)
    expected = [("video", False), ("payments", False), ("blog", True), ("marts", False)]
    assert_rows_equal(
        report_df.filter("status = 'ok'").select("dataset", "newer_than_marts"),
        expected,
    )
    assert_rows_equal(
        report_df.filter("dataset = 'shop'"),
        [("shop", "no tables", None, "no tables", False)],
    )

    # Simulate a corrupt manifest.
    corrupt.folder.create_text("manifests/0000000001.json", "corrupt")
    report_df = report_dataset_freshness(raw.root, corrupt.root, store).filter(
        "dataset IN ('marts', 'blog')"
    )
    assert_rows_equal(
        report_df.select("dataset", "status", "newer_than_marts"),
        [("marts", "unreadable", False), ("blog", "ok", False)],
    )
    assert (
        store["dataset_freshness"].filter("reported_at >= last_modified_at").count()
        == 3
    )
