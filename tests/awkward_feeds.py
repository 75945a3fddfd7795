"""Generate small feeds by sampling from pools of edge cases and malformed values.

All addresses, payments and response bodies are synthetic test data, and the invalid JSON is
intentional.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.feeds import DEFAULT_LOADED_AT, parse_timestamp, make_response

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

BASE_EMAILS = [f"person{number}@example.com" for number in range(14)]
EMAIL_VARIANTS = [
    " Person0@Example.com",
    "\tperson1@example.com\n",
    "\xa0ZOË@example.com　",
    "zoë@example.com",
]
EMAILS = [
    *BASE_EMAILS,
    *EMAIL_VARIANTS,
    "",
    " \t",
    "staffqa@example.com",
    "Ann@OurStudio.example",
    None,
]
TYPES = ["INFJ", "INFJ", "INFJ", "ESTP", "ESTP", "infj", " INFJ", "FULL", "", None]
REPORT = "Trait Atlas Assessment"
PRODUCTS = [
    *[f"{REPORT} Report - INFJ", f"{REPORT} (ESTP)"] * 3,
    *(
        f"FULL {REPORT} - INFJ",
        f"{REPORT} résuméINFJ",
        f"{REPORT} INFJ_v2",
        f"{REPORT} INFJS ESTP",
    ),
    *(f"{REPORT.lower()} - INFJ", REPORT, "Workbook INFJ", "", None),
]
TOTALS = [
    "10",
    "10.00",
    "10.004",
    "10.005",
    "0.50",
    "-3.25",
    "1,50",
    "1e3",
    " 5",
    "5.",
    ".5",
    "7\n",
    "",
    None,
]
SLUGS = [
    "a-b",
    "a-b",
    "a-b-c",
    "a",
    "",
    "go",
    "a.b",
    "caf%C3%A9",
    "café",
    "x/y",
    "x/",
    "q?z",
    "unread",
]
PAGES = [
    *(
        "https://example.com/a-b-c/",
        "https://example.com/a-b//?x=/go",
        "/a-b/a-b/a-b-c#/a",
        "/A-B",
        "/axb",
        "/go",
    ),
    *(
        "/café/",
        "/caf%C3%A9",
        "/x/y/x/y",
        "/x/",
        "/q?z",
        "/",
        "a-b",
        "",
        "/" + "long/" * 300 + "going",
        None,
    ),
]
TIMESTAMPS = [
    start + offset
    for start in (
        parse_timestamp("2021-12-31 23:00"),
        parse_timestamp("2025-06-29 12:00"),
        parse_timestamp("2026-03-28 22:30"),
    )
    for offset in (
        0 * HOUR,
        12 * HOUR,
        13 * HOUR,
        25 * HOUR - TICK,
        25 * HOUR,
        50 * HOUR,
        192 * HOUR,
        720 * HOUR,
    )
]
LOAD_TIMES = [
    parse_timestamp("2026-08-31 23:59:59"),
    parse_timestamp("2026-09-01 00:00"),
    parse_timestamp("2026-10-31 04:00"),
    parse_timestamp("2026-11-01 00:00"),
    DEFAULT_LOADED_AT,
]
VIDEO_IDS = [*(f"video{number:02d}" for number in range(24)), "Explainer01"]


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every feed. Only keys and required columns are guaranteed to be valid."""
    draw = Random(seed)
    builders = {
        "web_events": _generate_web_events,
        "video_daily": _generate_video_daily,
        "videos": _generate_videos,
        "playlist_items": _generate_playlist_items,
        "api_responses": _generate_api_responses,
        "members": _generate_members,
        "campaigns": _generate_campaigns,
        "email_activity": _generate_email_activity,
        "charges": _generate_charges,
        "shop_orders": _generate_shop_orders,
        "submissions": _generate_submissions,
        "posts": _generate_posts,
        "resource_pages": _generate_resource_pages,
    }
    return {
        **{feed: build(draw) for feed, build in builders.items()},
        "orders": [
            {"o_orderkey": key, "o_custkey": draw.choice([1, 2, 9, None])}
            for key in range(12)
        ],
        "customer": [
            {"c_custkey": 1, "c_name": "One", "c_acctbal": -1.5},
            {"c_custkey": 2},
            {"c_custkey": 3},
        ],
    }


def _random_record(draw: Random, **field_choices: list) -> dict:
    return {field: draw.choice(choices) for field, choices in field_choices.items()}


def _random_nullable_record(draw: Random, **field_choices: list) -> dict | None:
    return _random_record(draw, **field_choices) if draw.random() < 0.9 else None


def _random_record_list(draw: Random, **field_choices: list) -> list | None:
    return (
        [
            _random_nullable_record(draw, **field_choices)
            for _ in range(draw.randrange(4))
        ]
        if draw.random() < 0.9
        else None
    )


def _with_copies(draw: Random, rows: list[dict]) -> list[dict]:
    return rows + draw.choices(rows, k=len(rows) // 5)


def _epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // TICK


def _generate_web_events(draw: Random) -> list[dict]:
    def make_param(key: str | None, string_values: list) -> dict:
        return {
            "key": key,
            "value": _random_nullable_record(
                draw, string_value=string_values, int_value=[None, None, 7]
            ),
        }

    def make_event() -> dict:
        params = [
            make_param("page_location", PAGES),
            make_param("source", ["mail", "", None]),
            None,
        ]
        params += [
            make_param("medium", ["Link"]),
            make_param(None, ["x"]),
            make_param("page_location", PAGES),
        ] * 2
        sampled_params = draw.sample(params, draw.randrange(len(params) + 1))
        event_time = (
            draw.choice(
                [
                    parse_timestamp("1969-12-31 23:45"),
                    parse_timestamp("2026-09-29 23:45"),
                ]
            )
            + draw.randrange(12) * HOUR / 2
        )
        return _random_record(
            draw,
            event_date=[
                "20260929",
                "20260930",
                "20261001",
                "20260230",
                "2026101",
                "2026-10-01",
                "",
            ],
            event_timestamp=[
                _epoch_micros(event_time),
                _epoch_micros(event_time + TICK),
            ],
            event_name=["page_view", "page_view", "page_view", "Page_View", "scroll"],
            user_pseudo_id=[
                *(f"visitor{number}" for number in range(8)),
                "VISITOR0",
                "",
                None,
            ],
            event_params=[sampled_params] * 9 + [None],
            loaded_at=[
                parse_timestamp("2026-09-30 04:00"),
                parse_timestamp("2026-10-01 00:00"),
                parse_timestamp("2026-10-02 23:59:59"),
            ],
        )

    return _with_copies(draw, [make_event() for _ in range(400)])


def _generate_video_daily(draw: Random) -> list[dict]:
    days = [str(date(2019, 12, 31) + 45 * step * DAY) for step in range(56)]
    days += [
        "2020-04-29",
        "2020-04-30",
        "2021-02-27",
        "2021-02-28",
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
    ]
    days += [
        "2026-01-01",
        "2026-01-02",
        "2026-10-19",
        "2026-10-26",
        "2026-10-27",
        "2026-10-30",
        "2026-10-31",
    ]
    days += ["2026-02-30", "2026-10-28T00", "2026-1-5", "2026", ""]
    metrics = {
        "views": [0, 5, 900, None],
        "estimated_minutes_watched": [0, 1, 59, 600, 4321, 77777, -30, None],
        "subscribers_gained": [0, 2, -1, None],
        "estimated_revenue": [
            0.0,
            0.005,
            0.125,
            1.0049999,
            -2.5,
            float("nan"),
            float("inf"),
            None,
        ],
        "average_view_duration": [61.5, float("-inf"), None],
        "likes": [3, -1, None],
    }
    rows = [
        {
            "video_id": video_id,
            "date": day,
            "loaded_at": loaded_at,
            **_random_record(draw, **metrics),
        }
        for video_id in (*VIDEO_IDS[1:], "VIDEO01", "unlisted")
        for day in days
        for loaded_at in draw.sample(LOAD_TIMES, draw.choice([0, 1, 1, 2]))
    ]
    return _with_copies(draw, rows)


def _generate_videos(draw: Random) -> list[dict]:
    valid_dates = [
        "2020-01-31T10:00:00Z",
        "2020-02-29T23:59:59Z",
        "2021-08-01T00:00:00Z",
        "2021-11-30",
    ]
    rows = [
        _random_record(
            draw,
            video_id=[video_id],
            loaded_at=[loaded_at],
            published_at=(
                valid_dates
                if number < 19
                else [*valid_dates[:1], "2021-02-30T00:00:00Z", "2021", None]
            ),
            title=["One", "Other", "", None],
            description=["", " ", "😀" * 501, None],
            tags=[["a,b", None, "c"], [None], [""], [], None],
        )
        for number, video_id in enumerate(VIDEO_IDS)
        for loaded_at in draw.sample(LOAD_TIMES, draw.randint(1, 3))
    ]
    return _with_copies(draw, rows)


def _generate_playlist_items(draw: Random) -> list[dict]:
    titles = [
        "Guided Exercises",
        "Focus",
        "Études",
        "bonus",
        "Walking",
        "guided exercises",
    ]
    rows = [
        {
            "video_id": video_id,
            "playlist_id": f"list-{title}",
            "playlist_title": title,
            "loaded_at": loaded_at,
        }
        for number, video_id in enumerate([*VIDEO_IDS, "VIDEO01"])
        for title in (
            titles[:3]
            if number < 15 or number > 23
            else draw.sample(titles, draw.randrange(4))
        )
        for loaded_at in draw.sample(LOAD_TIMES, draw.randint(1, 2))
    ]
    return _with_copies(draw, rows)


def _generate_api_responses(draw: Random) -> list[dict]:
    def make_report_row() -> object:
        metrics = [draw.choice([0, 12, -3, 7.9, -7.9, 1e3, None]) for _ in range(10)]
        day = draw.choice(["2026-10-28", "2026-10-29", "2026-10-30"])
        malformed_rows = [
            [day, 1],
            [day, *metrics, 1],
            [day, "12", *metrics[1:]],
            [day, True, *metrics[1:]],
            [],
            None,
            5,
        ]
        malformed_rows += [
            ["Total", *metrics],
            ["2026-02-30", *metrics],
            [None, *metrics],
            [day, [1], *metrics[1:]],
            {},
        ]
        return [day, *metrics] if draw.random() < 0.6 else draw.choice(malformed_rows)

    ids = ["b", "B", "a", "é", "_", "0", "", None]
    entry_builders = {
        "channel_report": make_report_row,
        "uploads": lambda: _random_nullable_record(
            draw,
            contentDetails=[_random_nullable_record(draw, videoId=ids[2:])],
            id=["entry"],
        ),
        "search": lambda: _random_nullable_record(
            draw,
            id=[
                _random_nullable_record(draw, videoId=ids[:4] + ids[6:]),
                {"kind": "channel"},
            ],
        ),
        "episodes": lambda: _random_nullable_record(
            draw,
            id=ids,
            name=['Quote " and é', "Renamed", None],
            release_date=["2025-01-05", "2025-01", "2025", "2025-02-30", None],
            duration_ms=[90001, None],
            explicit=[True, False, None],
            external_urls=[{"spotify": "https://listen.example/1"}, {}, None],
        ),
    }
    rows = []
    for number in range(160):
        feed = draw.choice(list(entry_builders))
        key = "rows" if feed == "channel_report" else "items"
        valid_json = json.dumps(
            {
                "next": None,
                key: [entry_builders[feed]() for _ in range(draw.randrange(8))],
            },
            indent=number % 2,
        )
        malformed_bodies = [
            valid_json[:-1],
            valid_json + "}",
            valid_json + valid_json,
            valid_json + " x",
            "",
            None,
        ]
        malformed_bodies += [f"[{valid_json}]", json.dumps({key: 5}), "{}"]
        body = (
            valid_json + " \n" if draw.random() < 0.7 else draw.choice(malformed_bodies)
        )
        fields = _random_record(
            draw,
            show_id=[
                "show_main",
                "show_main",
                "show_second",
                "show_second",
                "other",
                None,
            ],
        )
        fields |= _random_record(
            draw, http_status=[200] * 7 + [500], loaded_at=LOAD_TIMES[2:]
        )
        rows.append(make_response(number, feed, body, **fields))
    return rows


def _generate_members(draw: Random) -> list[dict]:
    return [
        _random_record(
            draw,
            id=[f"member{number}"],
            email_address=EMAILS[3:-1],
            status=["subscribed", "Subscribed", "cleaned"],
            last_changed=[*TIMESTAMPS[:2], None],
            timestamp_signup=[TIMESTAMPS[0], None],
            merge_fields=[
                _random_nullable_record(draw, fname=["Al", None], ptype=TYPES)
            ],
            stats=[
                _random_nullable_record(
                    draw,
                    avg_open_rate=[0.0, 0.4, 0.9],
                    avg_click_rate=[0.1, 0.2, 0.2, None],
                )
            ],
            tags=[_random_record_list(draw, id=[1, None], name=["vip"])],
        )
        for number in range(50)
    ]


def _generate_campaigns(draw: Random) -> list[dict]:
    send_times = [
        "2025-06-29T12:00:00Z",
        "2025-06-29T12:00:00-05:30",
        "2025-06-29T12:00:00",
        "2025-06-29 12:00:00Z",
    ]
    send_times += ["2025-02-30T12:00:00Z", "2025-06-29T12:00:00.5Z", "", None]
    rates = {name: [0, 1, None] for name in ("opens", "open_rate", "click_rate")}
    rates |= {
        name: [0.0, 0.25, None, None]
        for name in ("open_rate__v_double", "click_rate__v_double")
    }
    return [
        {
            "id": f"campaign{number}",
            "status": "sent" if number < 10 else draw.choice(["Sent", "save"]),
            "send_time": send_times[number % len(send_times)],
            "settings": _random_nullable_record(draw, title=["News", None]),
            "report_summary": _random_nullable_record(draw, **rates),
        }
        for number in range(12)
    ]


def _generate_email_activity(draw: Random) -> list[dict]:
    rows = [
        _random_record(
            draw,
            campaign_id=[f"campaign{number}" for number in (0, 0, 1, 1, 2, 7, 10, 99)],
            email_id=["member1", "member2", "stranger", " ", "", None],
            email_address=EMAILS,
            activity=[
                _random_record_list(
                    draw,
                    action=["open", "open", "click", "bounce", "Open"],
                    timestamp=[*TIMESTAMPS, None],
                )
            ],
            loaded_at=LOAD_TIMES[-2:],
        )
        for _ in range(200)
    ]
    near_duplicate_opens = [
        {
            "campaign_id": "campaign0",
            "email_id": "member1",
            "activity": [{"action": "open", "timestamp": opened_at}],
        }
        for opened_at in (TIMESTAMPS[0], TIMESTAMPS[0] + TICK)
    ]
    return _with_copies(draw, rows) + near_duplicate_opens


def _generate_charges(draw: Random) -> list[dict]:
    epoch_seconds = [
        int(created_at.replace(tzinfo=UTC).timestamp())
        for created_at in (*TIMESTAMPS, parse_timestamp("2022-01-01"))
    ]
    return [
        _random_record(
            draw,
            id=[f"charge{number}"],
            created=epoch_seconds,
            amount=[1000, 1000, 50, 150, 0, -325],
            amount_refunded=[0, 100, None],
            currency=["usd", "gbp", "USD"],
            status=["succeeded"],
            paid=[True] * 10 + [False, None],
            refunded=[False] * 10 + [True, None],
            invoice=["invoice1", "", None, None],
            customer=[
                _random_nullable_record(
                    draw,
                    id=["customer1", None],
                    email=[*EMAILS, *[f"guest{number}@example.com"] * 9],
                )
            ],
            payment_method_details=[
                _random_nullable_record(
                    draw, type=["card"], card=[{"last4": "0042"}, None]
                )
            ],
            metadata=[
                _random_nullable_record(
                    draw,
                    order_id=[str(draw.randrange(130))] * 4
                    + ["012", "#12", "", None, None],
                    vendor=["LearnWorlds", "other", None],
                )
            ],
        )
        for number in range(140)
    ]


def _generate_shop_orders(draw: Random) -> list[dict]:
    rows = [
        _random_record(
            draw,
            id=[number],
            status=["completed"] * 6 + ["processing", "Completed", "refunded"],
            currency_symbol=["£", "$", "US$", "$$", None],
            total=TOTALS + TOTALS[:4] * 2,
            billing=[_random_nullable_record(draw, email=EMAILS)],
            payment_method=[
                "stripe",
                "stripe",
                "ppcp-gateway",
                "woocommerce_payments",
                "",
                None,
            ],
            date_created=[*TIMESTAMPS, None],
            line_items=[
                _random_record_list(
                    draw, name=PRODUCTS, product_id=[1, None], total=TOTALS
                )
            ],
        )
        for number in range(260)
    ]
    return _with_copies(draw, rows)


def _generate_submissions(draw: Random) -> list[dict]:
    def make_results_url() -> str:
        scores = [
            "50",
            "61.5",
            "3",
            "99",
            ".5",
            "5.",
            "1.2.3",
            ".",
            "x&clarity_e=8",
            "7&clarity_e=8",
            "",
        ]
        return "https://example.com/r?" + "&".join(
            f"clarity_{axis}={draw.choice(scores)}" for axis in "estj"
        )

    rows = [
        _random_record(
            draw,
            id=[str(number)],
            form=["standard", "standard", "manual_opt", "Standard"],
            created_at=TIMESTAMPS[:-3],
            status=["ACTIVE", "DELETED"],
            email=EMAILS,
            name=[_random_nullable_record(draw, first=["Al", " Bo ", None])],
            personality_type=TYPES,
            results_url=[make_results_url()] * 8
            + ["https://example.com/r?CLARITY_E=5", None],
        )
        for number in range(170)
    ]
    return _with_copies(draw, rows)


def _generate_posts(draw: Random) -> list[dict]:
    return [
        _random_record(
            draw,
            id=[100 - number],
            slug=[slug],
            status=(
                ["publish"] if number < len(SLUGS) else ["draft", "Publish", "publish "]
            ),
            date=[*TIMESTAMPS, None],
            title=[_random_nullable_record(draw, rendered=["A &amp; B", None])],
            categories=[[1, 1, None], [], None],
            tags=[[7], [None], None],
        )
        for number, slug in enumerate([*SLUGS, "go", "axb"])
    ]


def _generate_resource_pages(draw: Random) -> list[dict]:
    epoch_seconds = [
        1_767_225_599,
        1_767_225_600,
        1_780_000_000,
        1_793_491_199,
        1_793_491_200,
        "1780000000",
        1.78e9,
        None,
    ]
    numbers = [1, 1, 3, 3, 1900, 0, -1, "2", 2.0, None]

    def make_subscription() -> dict:
        period = _random_nullable_record(
            draw,
            interval=["day", "week", "month", "year", "Month"],
            interval_count=numbers,
        )
        items = _random_record_list(
            draw,
            quantity=numbers,
            price=[
                _random_nullable_record(draw, unit_amount=numbers, recurring=[period])
            ],
        )
        return _random_record(
            draw,
            id=[f"sub{draw.randrange(60)}"] * 12 + ["", None],
            status=["active", "active", "canceled", "Trialing", "trialing", None],
            currency=["usd", "usd", "USD", None],
            start_date=epoch_seconds,
            ended_at=epoch_seconds,
            items=[{"data": items}] * 6 + [items, None],
        )

    def make_tags() -> list:
        return [
            _random_record(
                draw, id=[1, 2, 3, 2**62], count=[1, 1.0, "1", True, [1], None]
            )
            for _ in range(draw.randrange(4))
        ]

    pages = [
        ("blog_tags", body)
        for _ in range(4)
        for body in (make_tags(), make_tags(), make_tags(), {"data": make_tags()}, "[{")
    ]
    pages += [
        (
            "payment_subscriptions",
            {"data": [None, '{"id": "x"}', *(make_subscription() for _ in range(30))]},
        )
        for _ in range(15)
    ]
    pages += [
        ("unknown", make_tags()),
        ("payment_prices", {"data": []}),
        ("shop_products", None),
    ]
    return [
        make_response(
            number, *page, loaded_at=LOAD_TIMES[number // 3 % len(LOAD_TIMES)]
        )
        for number, page in enumerate(pages)
    ]
