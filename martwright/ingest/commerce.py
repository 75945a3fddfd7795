"""Ingestion of card charges and shop orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from martwright.functions.columns import alias_columns
from martwright.functions.dates import day_start
from martwright.operators.joins import skew_aware_join
from martwright.operators.nested import flatten, split_lists
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store


def build_charge_records(
    charges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return flattened charges created on or after ``settings.charges_start``, regardless of status."""
    start_epoch_seconds = int(day_start(settings.charges_start).timestamp())
    return flatten(charges.filter(col("created") >= start_epoch_seconds))


def build_order_records(orders: DataFrame) -> DataFrame:
    """Flatten orders of any status and deduplicate by ID, keeping line items as an array."""
    return flatten(orders).dropDuplicates(["id"])


def load_card_charges(
    store: TableStore, charges: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Replace the charges table with this snapshot."""
    store.replace({"charges": build_charge_records(charges, settings)})


def load_shop_orders(store: TableStore, orders: DataFrame) -> None:
    """Replace orders and line items in one commit, so that they always come from the same snapshot."""
    store.replace(split_lists("shop_orders", build_order_records(orders), "id"))


def with_customer_record(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each transaction's customer record as a ``customer`` struct, null if there is no match."""
    customer_lookup = customers.select(
        alias_columns(o_custkey="c_custkey", customer=struct(*customers.columns))
    )
    return skew_aware_join(transactions, customer_lookup, "o_custkey", ["o_orderkey"])


def ingest_card_charges(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the card charges and return the stored table."""
    store = open_store(spark, target)
    load_card_charges(store, read_feed(spark, landing, "charges"), settings)
    return store.read("charges")


def ingest_shop_orders(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the shop orders and return the stored line items joined to their orders."""
    store = open_store(spark, target)
    load_shop_orders(store, read_feed(spark, landing, "shop_orders"))
    line_items = store.read("shop_orders__line_items").withColumnsRenamed(
        {"parent_id": "order_id", "list_index": "line_index"}
    )
    orders = store.read("shop_orders").select(
        col("id").alias("order_id"),
        "status",
        "billing__email",
        col("total").alias("order_total"),
    )
    return line_items.join(orders, "order_id")


def embed_customer_record(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Store transactions denormalised with the full customer record, so downstream models need no lookup.

    Returns the flattened columns that identify each transaction and its customer.
    """
    store = open_store(spark, target)
    transactions = read_feed(spark, landing, "orders")
    customers = read_feed(spark, landing, "customer")
    store.replace({"transactions": with_customer_record(transactions, customers)})
    return flatten(
        store["transactions"].withColumn("has_customer", isnotnull("customer"))
    ).select(
        *("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "has_customer"),
        *(
            f"customer__c_{field}"
            for field in ("custkey", "name", "mktsegment", "acctbal")
        ),
    )
