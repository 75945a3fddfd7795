"""Revenue mart combining card charges, orders paid by other methods, and video ad revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.functions.dates import utc_midnight
from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.staging.commerce import stg_charges, stg_order_lines
from martwright.staging.video import stg_video_daily

# Platform labels: the shop, the course site, the video channel, and a fallback for unattributed charges.
SHOP = "woocommerce"
COURSES = "learnworlds"
VIDEO = "youtube"
UNKNOWN = "unknown"


def unify_revenue(
    charges: DataFrame,
    order_lines: DataFrame,
    video_daily: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per product sold and per day of ad revenue.

    A payment for several products appears once per product, at its full amount. This suits
    product-level analysis; use ``deduplicate_payments`` when summing amounts.
    """
    revenue = _union_revenue_sources(
        charges, order_lines, video_daily, ["product_name"], settings
    )
    return revenue.select(
        "transaction_id",
        "email",
        "amount",
        "currency",
        "created_at",
        "payment_method_type",
        "product_name",
        "platform",
    )


def deduplicate_payments(
    charges: DataFrame,
    order_lines: DataFrame,
    video_daily: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per payment, with its product names and its row count in the revenue mart."""
    names = sort_array(collect_set("product_name"))
    # Safe to collect: each group holds one order's line items, which arrived in a single source row.
    orders = order_lines.groupBy(
        "order_id", "email", "order_total", "currency", "created_at", "payment_method"
    ).agg(
        *alias_columns(
            lines=count("*"),
            product_names=when(size(names) > 0, array_join(names, " | ")),
        )
    )
    return _union_revenue_sources(
        charges, orders, video_daily, ["lines", "product_names"], settings
    ).select(
        "origin",
        "transaction_id",
        "email",
        "amount",
        "currency",
        "created_at",
        "platform",
        coalesce("lines", lit(1)).alias("revenue_rows"),
        "product_names",
    )


def join_charges_to_orders(
    charges: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Join charges to orders on the order ID as a string. ``0123`` and ``#123`` do not match order 123."""
    keyed_orders = orders.withColumn(
        "wc_order_id", col("order_id").cast("string")
    ).drop("order_id")
    return skew_aware_join(charges, keyed_orders, "wc_order_id", ["charge_id"], how)


def fct_revenue(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the revenue mart, with one row per product sold."""
    return unify_revenue(*_read_staged_inputs(spark, landing, settings), settings)


def revenue_by_transaction(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue deduplicated to one row per payment."""
    return deduplicate_payments(
        *_read_staged_inputs(spark, landing, settings), settings
    )


def _read_staged_inputs(
    spark: SparkSession, landing: str, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        stg_charges(spark, landing, settings),
        stg_order_lines(spark, landing),
        stg_video_daily(spark, landing),
    )


def _union_revenue_sources(
    charges: DataFrame,
    orders: DataFrame,
    video_daily: DataFrame,
    detail_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Union the three revenue sources, tagging each row with its ``origin`` and keeping its order's ``detail_cols``."""
    card_revenue = _build_card_revenue(charges, orders, detail_cols)
    shop_revenue = _build_shop_revenue(orders, detail_cols, settings)
    return union_by_name([card_revenue, _build_ad_revenue(video_daily), shop_revenue])


def _build_card_revenue(
    charges: DataFrame, orders: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    is_course_sale = (lower("vendor") == COURSES) | isnotnull("invoice")
    payment_cols = alias_columns(
        origin=lit("charge"),
        transaction_id="charge_id",
        email="email",
        amount="amount",
        currency="currency",
        created_at="created_at",
        payment_method_type="payment_method_type",
        platform=when(isnotnull("wc_order_id"), SHOP)
        .when(is_course_sale, COURSES)
        .otherwise(UNKNOWN),
    )
    return join_charges_to_orders(
        charges, orders.select("order_id", *detail_cols)
    ).select(*payment_cols, *detail_cols)


def _build_ad_revenue(video_daily: DataFrame) -> DataFrame:
    payment_cols = alias_columns(
        origin=lit("video"),
        transaction_id=col("date").cast("string"),
        amount=F.sum("estimated_revenue"),
        currency=lit("usd"),
        created_at=utc_midnight("date"),
        platform=lit(VIDEO),
    )
    return (
        video_daily.filter(col("estimated_revenue") > 0)
        .groupBy("date")
        .agg(*payment_cols)
        .drop("date")
    )


def _build_shop_revenue(
    orders: DataFrame, detail_cols: Sequence[str], settings: Settings
) -> DataFrame:
    payment_cols = alias_columns(
        origin=lit("order"),
        transaction_id=col("order_id").cast("string"),
        email="email",
        amount="order_total",
        currency="currency",
        created_at="created_at",
        payment_method_type="payment_method",
        platform=lit(SHOP),
    )
    return orders.filter(
        col("payment_method").isin(*settings.other_payment_methods)
    ).select(*payment_cols, *detail_cols)
