"""Test marts and reports against hand-calculated results on small inputs. All people and sales are fictional."""

from datetime import date, timedelta

import pytest

from martwright.sources.schemas import FEED_SCHEMAS
from tests.comparing import assert_rows_equal
from tests.feeds import parse_timestamp, write_feeds, make_response
from tests.queries import QUERIES

NOON = parse_timestamp("2026-03-02 12:00")
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given feeds, leaves all others empty, and runs a query."""

    def run_query(name, **feeds):
        return QUERIES[name](
            spark, write_feeds(tmp_path, **dict.fromkeys(FEED_SCHEMAS, []) | feeds)
        )

    return run_query


def submission(submission_id, user, timestamp=NOON, personality_type="INFJ"):
    return {
        "id": submission_id,
        "form": "standard",
        "email": f"{user}@example.com",
        "created_at": timestamp,
        "personality_type": personality_type,
    }


def order(
    order_id,
    user,
    timestamp=NOON,
    products=("Trait Atlas Assessment Report - INFJ",),
    method="ppcp-gateway",
):
    lines = [{"name": name, "total": "10.00"} for name in products]
    sale = {
        "total": f"{10 * len(lines)}.00",
        "currency_symbol": "$",
        "payment_method": method,
        "line_items": lines,
    }
    return {
        "id": order_id,
        "status": "completed",
        "billing": {"email": f" {user.upper()}@example.com"},
        "date_created": timestamp,
        **sale,
    }


def charge(charge_id, user, cents, timestamp=NOON, **fields):
    defaults = {
        "paid": True,
        "refunded": False,
        "currency": "usd",
        "customer": {"email": f"{user}@example.com"},
    }
    return {
        "id": charge_id,
        "amount": cents,
        "created": int((timestamp - parse_timestamp("1970-01-01")).total_seconds()),
        **defaults,
        **fields,
    }


def member(user, timestamp=NOON):
    return {
        "id": user,
        "email_address": f"{user}@example.com",
        "status": "subscribed",
        "timestamp_signup": timestamp,
    }


def view(page, visitor_id="v", minute=0, **params):
    event_params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in {"page_location": page, **params}.items()
    ]
    event = {
        "event_date": "20260401",
        "event_name": "page_view",
        "user_pseudo_id": visitor_id,
        "event_params": event_params,
    }
    return {**event, "event_timestamp": 1_775_001_600_000_000 + minute * 60_000_000}


def metrics(day, minutes, video_id="v", **fields):
    return {
        "video_id": video_id,
        "date": day,
        "estimated_minutes_watched": minutes,
        **fields,
    }


def test_conversion_windows_use_whole_hours(run):
    purchase_delays = {
        "a": -HOUR - TICK,
        "b": 12 * HOUR,
        "c": 13 * HOUR - TICK,
        "d": 13 * HOUR,
        "e": 192 * HOUR - TICK,
        "f": 192 * HOUR,
    }
    takers = run(
        "fct_assessment_takers",
        submissions=[
            submission(user, user) for user in (*purchase_delays, "g", "staffqa")
        ],
        shop_orders=[
            order(0, "staffqa"),
            *(
                order(ord(user), user, NOON + delay)
                for user, delay in purchase_delays.items()
            ),
        ],
    )
    assert_rows_equal(
        takers.select(
            "submission_id", "hours_to_first_purchase", "conversion_window", "is_test"
        ),
        [
            ("a", -1, "immediate", False),
            ("b", 12, "immediate", False),
            ("c", 12, "immediate", False),
            ("d", 13, "within_7_days", False),
            ("e", 191, "within_7_days", False),
            ("f", 192, "after_7_days", False),
            ("g", None, "not_converted", False),
            ("staffqa", None, "not_converted", True),
        ],
    )


def test_first_and_latest_flags_break_ties_by_id_and_group_null_emails(run):
    null_email_rows = [
        {**submission(submission_id, ""), "email": None} for submission_id in "78"
    ]
    takers = run(
        "fct_assessment_takers",
        submissions=[submission("10", "a"), submission("9", "A"), *null_email_rows],
    )
    assert_rows_equal(
        takers.select(
            "submission_id",
            "is_repeat_taker",
            "is_first_submission",
            "is_latest_submission",
        ),
        [
            ("10", True, True, False),
            ("9", True, False, True),
            ("7", False, True, False),
            ("8", False, False, True),
        ],
    )


def test_clusters_split_at_25_hours_and_conversion_requires_later_purchase(run):
    boundary = NOON + 25 * HOUR
    submissions = [submission(user + "1", user) for user in "abcd"]
    submissions += [
        submission("a2", "a", boundary - TICK),
        submission("b2", "b", boundary),
    ]
    orders = [
        order(1, "a", boundary + 24 * HOUR),
        order(2, "b", boundary + 25 * HOUR),
        order(3, "c", NOON),
    ]
    orders.append(order(4, "d", boundary, ["Trait Atlas Assessment Report - ESTP"]))
    clusters = run(
        "fct_assessment_conversion", submissions=submissions, shop_orders=orders
    )
    assert_rows_equal(
        clusters.select(
            "submission_id",
            "first_purchase_after_submission",
            "conversion_type",
            "days_to_conversion",
        ),
        [
            ("a1", parse_timestamp("2026-03-04 13:00"), "immediate", 1),
            ("b1", parse_timestamp("2026-03-04 14:00"), "superseded", None),
            ("b2", parse_timestamp("2026-03-04 14:00"), "delayed", 1),
            ("c1", None, "non_converter", None),
            ("d1", None, "non_converter", None),
        ],
    )


def test_multi_line_charge_fans_out_in_revenue_mart_but_counts_once_elsewhere(run):
    revenue = run(
        "fct_revenue",
        members=[member("a")],
        shop_orders=[order(7, "a", products=["Book", "Cards"], method="stripe")],
        charges=[
            charge("shop", "a", 2000, metadata={"order_id": "7"}),
            charge("course", "a", 550, invoice="in_1"),
            charge("refunded", "a", 900, refunded=True),
        ],
        video_daily=[
            metrics("2026-03-01", 1, video_id, estimated_revenue=usd)
            for video_id, usd in (("v", 1.25), ("w", -1.0))
        ],
    )
    expected = [
        ("course", 5.5, None, "learnworlds"),
        ("2026-03-01", 1.25, None, "youtube"),
    ]
    expected += [
        ("shop", 20.0, product, "woocommerce") for product in ("Book", "Cards")
    ]
    assert_rows_equal(
        revenue.select("transaction_id", "amount", "product_name", "platform"), expected
    )
    assert_rows_equal(run("revenue_by_transaction").groupBy().sum("amount"), [(26.75,)])
    assert_rows_equal(
        run("dim_customers").select(
            "total_wc_spend", "purchase_count", "total_stripe_spend"
        ),
        [(20.0, 1, 25.5)],
    )


def test_video_quarters_handle_month_end_publish_date(run):
    daily_minutes = [
        ("2026-01-30", 600),
        ("2026-01-31", 60),
        ("2026-04-29", 10),
        ("2026-04-30", 30),
        ("2026-10-31", 90),
    ]
    quarters = run(
        "fct_video_quarters",
        videos=[{"video_id": "v", "published_at": "2026-01-31T23:00:00Z"}],
        video_daily=[metrics(*row) for row in daily_minutes],
    )
    expected = [
        (1, 1.17, date(2026, 4, 29), True),
        (2, 0.5, date(2026, 4, 30), True),
        (4, 1.5, date(2026, 10, 31), False),
    ]
    assert_rows_equal(
        quarters.select(
            "quarter_number", "watch_hours", "quarter_end_date", "is_complete_quarter"
        ),
        expected,
    )


def test_decay_curve_interpolates_quartiles_and_requires_ten_videos(run):
    video_ids = [f"v{i}" for i in range(10)]
    curve = run(
        "fct_decay_curve",
        videos=[
            {"video_id": video_id, "published_at": "2025-01-01"}
            for video_id in video_ids
        ],
        playlist_items=[
            {"video_id": video_id, "playlist_title": title}
            for video_id in video_ids
            for title in ("Guided Exercises", "Focus")
        ],
        video_daily=[
            metrics("2025-01-02", 60 * hours, video_id)
            for hours, video_id in enumerate(video_ids)
        ]
        + [metrics("2025-04-02", 60, video_id) for video_id in video_ids[1:]],
    )
    assert_rows_equal(curve, [(1, 10, 2.25, 4.5, 6.75)])


def test_page_view_matches_every_post_whose_slug_follows_a_slash(run):
    performance = run(
        "fct_blog_performance",
        posts=[
            {"id": post_id, "slug": slug, "status": "publish"}
            for post_id, slug in enumerate(["calm", "calm-days"])
        ],
        web_events=[
            view("/calm-days/", source="mail", medium="email"),
            view("/calm"),
            view("/calm"),
            view("/becalmed"),
        ],
    )
    expected = [
        ("calm", None, 2),
        ("calm", "mail / email", 1),
        ("calm-days", "mail / email", 1),
    ]
    assert_rows_equal(performance.select("slug", "source_medium", "sessions"), expected)


def test_2021_signup_cohort_includes_2021_charges(run):
    cohorts = run(
        "signup_cohort_value",
        members=[member(user, parse_timestamp("2021-07-10")) for user in "ab"],
        charges=[
            charge(day, "a", cents, parse_timestamp(day))
            for day, cents in (
                ("2021-07-09", 99),
                ("2021-10-09", 1000),
                ("2022-01-10", 400),
            )
        ],
    )
    assert_rows_equal(
        cohorts,
        [
            ("2021-07", "usd", 1, 2, 1, 10.0, 5.0, True),
            ("2021-07", "usd", 3, 2, 1, 4.0, 7.0, True),
        ],
    )


def test_order_is_attributed_once_to_last_click_within_seven_days(run):
    def make_click(campaign_id, user, hours_before_order):
        activity = [{"action": "click", "timestamp": NOON - hours_before_order * HOUR}]
        return {
            "campaign_id": campaign_id,
            "email_id": user,
            "email_address": f"{user}@example.com",
            "activity": activity,
        }

    attributed_revenue = run(
        "campaign_revenue",
        campaigns=[
            {"id": campaign_id, "status": "sent"} for campaign_id in ("old", "new")
        ],
        email_activity=[
            make_click("old", "a", 5),
            make_click("new", "a", 2),
            make_click("new", "b", 168),
            make_click("old", "c", 169),
        ],
        shop_orders=[
            order(1, "a", products=["Book", "Cards"]),
            order(2, "b"),
            order(3, "c"),
        ],
    )
    assert_rows_equal(attributed_revenue, [("new", "usd", 2, 2, 30.0, 85.0)])


def test_session_is_attributed_to_first_non_null_source(run):
    events = [
        view("/"),
        view("/a", minute=4, source="mail", medium="email"),
        view("/b", minute=6, source="ad", medium="cpc"),
    ]
    sessions = run(
        "traffic_source_sessions", web_events=[*events, view("/", minute=600)]
    )
    assert_rows_equal(
        sessions,
        [
            ("2026-04", "mail / email", 1, 1, 0, 3, 6.0),
            ("2026-04", None, 1, 0, 1, 1, 0.0),
        ],
    )


def test_json_encoded_strings_are_not_parsed_as_entries(run):
    valid_row, forged_row = (["2026-10-30", views, *[0] * 9] for views in (100, 0))
    upload = {"contentDetails": {"videoId": '_real "one"'}}
    pages = [
        make_response(
            1,
            "channel_report",
            {"rows": [valid_row, str(forged_row).replace("'", '"')]},
        ),
        make_response(
            2,
            "episodes",
            {"items": ['{"id": "forged"}', {"id": "real\\"}]},
            show_id="show_main",
        ),
        make_response(
            3,
            "uploads",
            {"items": ['{"contentDetails": {"videoId": "forged"}}', upload]},
        ),
        make_response(
            4,
            "search",
            '{"items": ["\\u007b\\u0022id\\u0022: {\\"videoId\\": \\"forged\\"}}"]}',
        ),
    ]
    assert_rows_equal(
        run("ingest_channel_daily", api_responses=pages).select("row_index", "views"),
        [(0, 100)],
    )
    assert_rows_equal(run("ingest_podcast_episodes").select("id"), [("real\\",)])
    assert_rows_equal(
        run("discover_channel_videos").select("video_id"), [('_real "one"',)]
    )


def test_revisions_are_grouped_by_lag_days(run):
    reports = [
        ("2026-10-03 04:00", 60),
        ("2026-10-04 04:00", 90),
        ("2026-10-04 09:00", 60),
        ("2026-10-08 04:00", 180),
    ]
    lags = run(
        "video_revision_lag",
        video_daily=[
            metrics("2026-10-01", minutes, loaded_at=parse_timestamp(loaded_at))
            for loaded_at, minutes in reports
        ],
    )
    assert_rows_equal(lags, [(3, 1, 0, 0.0, True), (7, 1, 1, 2.0, False)])


def test_coverage_compares_video_watch_hours_to_channel_total(run):
    report = make_response(
        1, "channel_report", {"rows": [["2026-10-01", 0, 240, *[0] * 8]]}
    )
    coverage = run(
        "channel_coverage",
        api_responses=[report],
        video_daily=[metrics("2026-10-02", 180), metrics("2026-09-30", 60)],
    )
    assert_rows_equal(
        coverage, [("2026-09", 0.0, 1.0, None), ("2026-10", 4.0, 3.0, 0.75)]
    )


def test_only_partial_refunds_are_deducted_from_gross(run):
    charges = [
        charge("part", "a", 1000, amount_refunded=250),
        charge("whole", "a", 900, amount_refunded=900, refunded=True),
    ]
    refunds = run(
        "monthly_refunds",
        charges=[*charges, charge("disputed", "b", 500, disputed=True)],
    )
    assert_rows_equal(refunds, [("2026-03", "usd", 2, 1, 1, 15.0, 2.5, 12.5)])


def test_retake_compares_latest_types_of_consecutive_clusters(run):
    attempts = [
        ("a", 0, "ESTP"),
        ("a", 1, "INFJ"),
        ("a", 49, "INTJ"),
        ("b", 0, "INFJ"),
        ("b", 96, "INFJ"),
    ]
    submissions = [
        submission(f"{user}{hour}", user, NOON + hour * HOUR, personality_type)
        for user, hour, personality_type in attempts
    ]
    assert_rows_equal(
        run("retake_type_changes", submissions=submissions),
        [("INFJ", "INTJ", 1, 2.0, 0.5), ("INFJ", "INFJ", 1, 4.0, 0.5)],
    )
