"""Staging models for card charges and order lines. No currency conversion is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, lower, replace

from martwright.functions.columns import alias_columns
from martwright.functions.dates import from_epoch_seconds
from martwright.functions.text import clean_email, plain_number
from martwright.ingest.commerce import build_charge_records, build_order_records
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed

MINOR_UNITS = 100
PAID_ORDER_STATUSES = ("completed", "processing")


def stage_charges(charges: DataFrame) -> DataFrame:
    """Return paid charges in major currency units, excluding full refunds. Partial refunds are not deducted."""
    return charges.filter(col("paid") & ~col("refunded")).select(
        *alias_columns(
            charge_id="id",
            payment_intent_id="payment_intent",
            payment_method_id="payment_method",
            customer_id="customer__id",
            email=clean_email("customer__email"),
        ),
        *(
            (col(name) / MINOR_UNITS).alias(name)
            for name in ("amount", "amount_captured", "amount_refunded")
        ),
        "currency",
        "status",
        "disputed",
        "captured",
        from_epoch_seconds("created").alias("created_at"),
        "description",
        *alias_columns(
            payment_method_type="payment_method_details__type",
            card_brand="payment_method_details__card__brand",
            card_country="payment_method_details__card__country",
            card_last4="payment_method_details__card__last4",
            wc_order_id="metadata__order_id",
            vendor="metadata__vendor",
        ),
        "invoice",
    )


def stage_order_lines(lines: DataFrame) -> DataFrame:
    """Return paid order lines with numeric totals. Expects one ``line`` per row (null for orders without items)."""
    return _filter_paid_orders(lines).select(
        *alias_columns(
            order_id="id",
            email=clean_email("billing__email"),
            order_status="status",
            order_total=plain_number("total"),
            currency=lower(replace("currency_symbol", lit("$"), lit("usd"))),
        ),
        "payment_method",
        "payment_method_title",
        *alias_columns(
            created_at="date_created",
            paid_at="date_paid",
            stripe_charge_id="transaction_id",
            product_name="line.name",
            product_id="line.product_id",
            quantity="line.quantity",
            line_total=plain_number("line.total"),
        ),
    )


def unnest_orders(orders: DataFrame) -> DataFrame:
    """Explode raw orders into lines for ``stage_order_lines``. Unpaid orders are filtered out first, at the scan."""
    return build_order_records(_filter_paid_orders(orders)).withColumn(
        "line", explode_outer("line_items")
    )


def stg_charges(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per card charge that counts as revenue."""
    return stage_charges(
        build_charge_records(read_feed(spark, landing, "charges"), settings)
    )


def stg_order_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per line item of each paid order, or a single row if the order has no items."""
    return stage_order_lines(unnest_orders(read_feed(spark, landing, "shop_orders")))


def _filter_paid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status").isin(*PAID_ORDER_STATUSES))
