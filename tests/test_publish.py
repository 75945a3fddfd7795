"""Tests for publishing. Email addresses, scale factors and salts are synthetic."""

import hashlib
from itertools import count
from pathlib import Path

import pytest

from martwright.publish.anonymise import COPIED_MARTS, publish
from martwright.publish.leaks import find_email_leaks, publication_leak_audit
from martwright.publish.pseudonyms import build_pseudonym_map
from tests.comparing import assert_rows_equal
from tests.feeds import parse_timestamp, create_df, write_feeds


@pytest.fixture
def marts(spark):
    return {
        "dim_videos": create_df(spark, "video_id string", [("v",)]),
        "fct_revenue": create_df(
            spark, "email string, amount double", [("al@example.org", 100.0)]
        ),
        "dim_customers": create_df(
            spark,
            "email string, total_wc_spend double, total_stripe_spend double",
            [("al@example.org", None, 1.0)],
        ),
        "fct_assessment_takers": create_df(
            spark, "email string", [("al@example.org",)]
        ),
    }


def test_publish_skips_missing_copied_marts_and_stores_no_secrets(marts, store):
    assert publish(marts, store, "2.71828", "pepper") == list(COPIED_MARTS[1:])
    assert store.tables() == sorted(marts)
    assert "pseudonyms" in store.note("description")
    assert_rows_equal(store["fct_revenue"].select("amount"), [(271.83,)])
    assert (
        len({store[name].first().email for name in marts if name != "dim_videos"}) == 1
    )
    stored_bytes = b"".join(
        file.read_bytes() for file in Path(store.root).rglob("*") if file.is_file()
    )
    assert not any(
        secret in stored_bytes for secret in (b"2.71828", b"pepper", b"al@example.org")
    )


def test_publish_writes_nothing_without_scale_factor(marts, store):
    with pytest.raises(ValueError, match="scale factor"):
        publish(marts, store, None)
    assert not Path(store.root).exists()


def test_publish_aborts_when_sensitive_mart_is_missing(marts, store):
    del marts["dim_customers"]
    with pytest.raises(KeyError):
        publish(marts, store, 2)
    assert store.tables() == []


def test_publish_rejects_tables_outside_allowlist(marts, store):
    with pytest.raises(ValueError, match="fct_assessment_conversion"):
        publish(marts, store, 2, tables=["fct_assessment_conversion"])


def test_colliding_pseudonyms_are_flagged(spark):
    seen = {}
    for number in count():
        digest = hashlib.md5(f"pepper{number}@example.org".encode()).digest()[:5]
        if seen.setdefault(digest, number) != number:
            break
    expected = [
        (f"{number}@example.org", True),
        (f"{seen[digest]}@example.org", True),
        ("al@example.org", False),
    ]
    emails_df = create_df(spark, "email string", [row[:1] for row in expected])
    assert_rows_equal(
        build_pseudonym_map(emails_df, "pepper").drop("pseudonym"), expected
    )
    with pytest.raises(ValueError, match="salt"):
        build_pseudonym_map(emails_df, "")


def test_email_leaks_are_detected_anywhere_in_string_columns(spark):
    long_url = "x" * 50_000 + "?to=zoë%40example.org"
    pii_values = [
        "al@example.org",
        long_url,
        "user_0123456789@example.com al@example.org",
    ]
    pii_values += [
        "zoe@exämple.org",
        "zoe%40ex%C3%A4mple.org",
        "zoe%2540example%252Eorg",
        "я@пример.рф",
    ]
    safe_values = [
        "user_0123456789@example.com",
        "https://example.org/@al.writes",
        "2 @ 1.50",
        "",
        None,
    ]
    df = create_df(
        spark,
        "n int, bad string, good string",
        [(1, text, None) for text in pii_values],
    )
    df = df.union(
        create_df(
            spark,
            "n int, bad string, good string",
            [(1, None, text) for text in safe_values],
        )
    )
    assert_rows_equal(
        find_email_leaks({"texts": df}),
        [("texts", "bad", 7, 7), ("texts", "good", 4, 0)],
    )


def test_leak_audit_detects_email_in_results_url_after_pseudonymisation(
    spark, tmp_path, empty
):
    url = "https://example.com/r?email=al%40example.org"
    submission = {
        "id": "1",
        "form": "standard",
        "created_at": parse_timestamp("2026-01-01"),
        "email": "al@example.org",
    }
    feeds = {feed.stem: [] for feed in Path(empty).iterdir()} | {
        "submissions": [{**submission, "results_url": url}] * 2
    }
    leaks_df = publication_leak_audit(spark, write_feeds(tmp_path, **feeds)).filter(
        "rows_with_address > 0"
    )
    assert_rows_equal(leaks_df, [("fct_assessment_takers", "results_url", 1, 1)])
