"""Ingest snapshots of the payment, shop and blog resources that analysts query but no mart depends on."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    to_json,
    try_variant_get,
    when,
)

from martwright.functions.columns import with_pushdown_barrier, alias_columns
from martwright.functions.json_text import is_whole_json, parse_json, typed_literal
from martwright.functions.text import is_non_empty
from martwright.functions.variants import parse_variant, get_scalar_type
from martwright.ingest.responses import (
    classify_error,
    is_successful,
    deduplicate_entries,
    filter_latest_load,
)
from martwright.operators.nested import split_lists
from martwright.operators.sizes import ensure_parallelism
from martwright.operators.unions import create_literal_df, union_by_name
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store

REJECTS_TABLE = "side_resources_unusable_responses"


class Resource(NamedTuple):
    """The JSON path to a page's record array, and the schema of the typed columns stored with the raw record."""

    list_path: str
    schema: str


_PRICE_SCHEMA = """product string, currency string, unit_amount bigint,
    recurring struct<`interval` string, interval_count bigint>"""
_TERM_SCHEMA = "id bigint, name string, slug string, description string, count bigint"

# Keyed by feed name, which is also the table name. Every resource uses id as its primary key.
RESOURCES = {
    "payment_customers": Resource(
        "$.data",
        "id string, email string, name string, created bigint, address struct<country string>",
    ),
    "payment_intents": Resource(
        "$.data",
        """id string, amount bigint, currency string, status string, customer string, created bigint,
        payment_method_types array<string>""",
    ),
    "payment_invoices": Resource(
        "$.data",
        """id string, customer string, subscription string, status string, currency string, total bigint,
        tax_percent double, created bigint,
        lines struct<data array<struct<amount bigint, quantity bigint, price string>>>""",
    ),
    "payment_subscriptions": Resource(
        "$.data",
        f"""id string, customer string, status string, currency string, created bigint, start_date bigint,
        ended_at bigint,
        items struct<data array<struct<id string, quantity bigint, price struct<id string, {_PRICE_SCHEMA}>>>>""",
    ),
    "payment_products": Resource(
        "$.data",
        "id string, name string, active boolean, description string, created bigint",
    ),
    "payment_prices": Resource("$.data", f"id string, active boolean, {_PRICE_SCHEMA}"),
    "shop_customers": Resource(
        "$",
        """id bigint, email string, first_name string, last_name string, role string, date_created string,
        billing struct<email string, country string>""",
    ),
    "shop_products": Resource(
        "$",
        """id bigint, name string, slug string, status string, price string,
        categories array<struct<id bigint, name string>>""",
    ),
    "blog_pages": Resource(
        "$",
        """id bigint, slug string, status string, date string, modified string, link string, parent bigint,
        title struct<rendered string>, content struct<rendered string>""",
    ),
    "blog_categories": Resource("$", f"{_TERM_SCHEMA}, parent bigint"),
    "blog_tags": Resource("$", _TERM_SCHEMA),
}


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each resource response once, retaining ``body`` only for invalid responses.

    A response is valid, and has ``entries``, if it succeeded and its entire body is valid JSON with the expected array.
    """
    paths = typed_literal(
        {feed: resource.list_path for feed, resource in RESOURCES.items()},
        "map<string, string>",
    )
    page = when(
        is_successful() & is_whole_json("body"),
        parse_variant(responses.sparkSession, "body"),
    )
    return materialise(
        ensure_parallelism(
            responses.filter(col("feed").isin(*RESOURCES)), "response_id"
        )
        .withColumn(
            "entries", try_variant_get(page, paths[col("feed")], "array<variant>")
        )
        .withColumn("body", when(isnull("entries"), col("body")))
    )


def build_snapshot_records(pages: DataFrame) -> DataFrame:
    """Return the latest full ``entry`` per ``feed``, ``loaded_at`` and ``id``, with its JSON string as ``record``.

    An entry is skipped unless it is an object whose id is an integer or a non-empty string.
    """
    record_id = try_variant_get("entry", "$.id", "variant")
    is_valid_id_type = get_scalar_type(record_id).isin("string", "bigint", "decimal")
    records = (
        pages.select(
            "feed",
            "loaded_at",
            "response_id",
            posexplode("entries").alias("entry_index", "entry"),
        )
        .withColumn(
            "id",
            with_pushdown_barrier(when(is_valid_id_type, record_id.cast("string"))),
        )
        .filter(is_non_empty("id"))
    )
    return deduplicate_entries(records, "feed", "loaded_at", "id").withColumn(
        "record", to_json("entry")
    )


def get_latest_records(pages: DataFrame) -> DataFrame:
    """Return the snapshot records from each feed's latest load with a valid page."""
    return build_snapshot_records(
        filter_latest_load(pages.filter(isnotnull("entries")), "feed", RESOURCES)
    )


def load_side_resources(store: TableStore, responses: DataFrame) -> None:
    """Overwrite each resource's table and child tables from its latest load with a valid page.

    Each table has the declared columns and the raw ``record``, which preserves undeclared fields and
    fields with mismatched types. A resource with no valid pages keeps its existing tables, since an
    outage does not mean its records were deleted.
    """
    pages = parse_pages(responses)
    records = materialise(get_latest_records(pages).drop("entry"))
    # Safe to collect: at most one row per resource.
    available_feeds = sorted(
        row.feed
        for row in pages.filter(isnotnull("entries"))
        .select("feed")
        .distinct()
        .collect()
    )
    tables = {
        REJECTS_TABLE: pages.filter(isnull("entries"))
        .drop("entries")
        .withColumn("kind", classify_error())
    }
    for feed in available_feeds:
        parsed = records.filter(col("feed") == feed).withColumn(
            "typed", parse_json("record", RESOURCES[feed].schema)
        )
        snapshot = parsed.select(
            "typed.*", col("id").alias("record_id"), "record", "loaded_at"
        )
        tables |= split_lists(feed, snapshot, "id")
    store.replace(tables)


def ingest_side_resources(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the latest snapshot of every resource and return the stored records by ``feed`` and ``id``."""
    store = open_store(spark, target)
    load_side_resources(store, read_feed(spark, landing, "resource_pages"))
    snapshots = (
        store[feed].select(
            alias_columns(
                feed=lit(feed), id="record_id", loaded_at="loaded_at", record="record"
            )
        )
        for feed in RESOURCES
        if feed in store
    )
    return union_by_name(
        [
            create_literal_df(
                spark, [], "feed string, id string, loaded_at timestamp, record string"
            ),
            *snapshots,
        ]
    )
