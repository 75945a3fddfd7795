"""Declared schemas for all landed feeds. Schema inference is never used.

``loaded_at`` is the start time of the load that ingested the row, and also identifies that load.
"""

FEED_SCHEMAS = {
    "web_events": """
        event_date string, event_timestamp bigint, event_name string, user_pseudo_id string,
        event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
        loaded_at timestamp
    """,
    "video_daily": """
        video_id string, date string, views bigint, estimated_minutes_watched bigint,
        subscribers_gained bigint, estimated_revenue double, average_view_duration double,
        average_view_percentage double, likes bigint, comments bigint, shares bigint,
        loaded_at timestamp
    """,
    "videos": """
        video_id string, title string, published_at string, channel_title string, description string,
        duration_iso string, tags array<string>, loaded_at timestamp
    """,
    "playlist_items": "video_id string, playlist_id string, playlist_title string, loaded_at timestamp",
    "api_responses": """
        response_id bigint, feed string, show_id string, http_status int, body string,
        loaded_at timestamp
    """,
    "members": """
        id string, email_address string, status string, source string, timestamp_signup timestamp,
        timestamp_opt timestamp, last_changed timestamp,
        merge_fields struct<fname: string, ptype: string, pdaurl: string>,
        stats struct<avg_open_rate: double, avg_click_rate: double>,
        tags array<struct<id: bigint, name: string>>, loaded_at timestamp
    """,
    "campaigns": """
        id string, type string, status string, create_time string, send_time string, emails_sent bigint,
        settings struct<title: string, subject_line: string>,
        report_summary struct<
            opens: bigint, unique_opens: bigint, clicks: bigint, subscriber_clicks: bigint,
            open_rate: bigint, open_rate__v_double: double,
            click_rate: bigint, click_rate__v_double: double>,
        loaded_at timestamp
    """,
    "email_activity": """
        campaign_id string, email_id string, email_address string,
        activity array<struct<action: string, timestamp: timestamp, url: string>>, loaded_at timestamp
    """,
    "charges": """
        id string, created bigint, amount bigint, amount_captured bigint, amount_refunded bigint,
        currency string, status string, paid boolean, refunded boolean, disputed boolean,
        captured boolean, description string, payment_intent string, payment_method string,
        invoice string, customer struct<id: string, email: string>,
        payment_method_details struct<
            type: string, card: struct<brand: string, country: string, last4: string>>,
        metadata struct<order_id: string, vendor: string>, loaded_at timestamp
    """,
    "shop_orders": """
        id bigint, status string, currency_symbol string, total string, billing struct<email: string>,
        payment_method string, payment_method_title string, date_created timestamp,
        date_paid timestamp, transaction_id string,
        line_items array<struct<name: string, product_id: bigint, quantity: bigint, total: string>>,
        loaded_at timestamp
    """,
    "submissions": """
        id string, form string, created_at timestamp, status string, email string,
        name struct<first: string, last: string>, personality_type string, results_url string,
        checkout_url string, loaded_at timestamp
    """,
    "posts": """
        id bigint, slug string, status string, date timestamp, modified timestamp, link string,
        title struct<rendered: string>, content struct<rendered: string>, categories array<bigint>,
        tags array<bigint>, loaded_at timestamp
    """,
    "resource_pages": "response_id bigint, feed string, http_status int, body string, loaded_at timestamp",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
}
