"""Payment reports: reconciliation, revenue mix, refunds and identity stitching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import day_start, utc_date, year_month
from martwright.functions.text import is_non_empty
from martwright.marts.revenue import revenue_by_transaction, join_charges_to_orders
from martwright.operators.components import connected_components
from martwright.operators.joins import with_group_measures
from martwright.operators.measures import Measure, row_count
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.scratch import materialise
from martwright.staging.commerce import stg_charges, stg_order_lines

HALF_CENT = 0.005


def reconcile_payments(
    charges: DataFrame, order_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile card orders against the charges that reference them and assign each a status."""
    is_card_payment = col("payment_method") == settings.card_payment_method
    order_totals = (
        order_lines.filter(
            is_card_payment & (col("created_at") >= day_start(settings.charges_start))
        )
        .groupBy(col("order_id").cast("string").alias("order_ref"))
        .agg(*alias_columns(order_total=F.max("order_total"), lines=count("*")))
    )
    charge_totals = (
        charges.filter(isnotnull("wc_order_id"))
        .groupBy(col("wc_order_id").alias("order_ref"))
        .agg(*alias_columns(charges=count("*"), charged_amount=F.sum("amount")))
    )
    difference = F.abs(col("order_total") - col("charged_amount"))
    status = (
        when(isnull("lines"), "no_order")
        .when(isnull("charges"), "no_charge")
        .when(col("charges") > 1, "charged_twice")
        .when(
            difference.isNull() | _is_at_least_half_cent(difference), "amount_differs"
        )
        .otherwise("matched")
    )
    return order_totals.join(charge_totals, "order_ref", "full").select(
        "order_ref",
        "order_total",
        null_to_zero("charges").alias("charge_count"),
        "charged_amount",
        status.alias("status"),
    )


def compute_revenue_mix(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue and paying customers by month, platform and currency, with each platform's share."""
    monthly_total = F.sum("amount").over(Window.partitionBy("year_month", "currency"))
    share = when(
        _is_at_least_half_cent(monthly_total), try_divide("amount", monthly_total)
    )
    return (
        transactions.filter(isnotnull("created_at"))
        .groupBy(
            year_month(utc_date("created_at")).alias("year_month"),
            "platform",
            "currency",
        )
        .agg(
            count("*").alias("transactions"),
            countDistinct(when(is_non_empty("email"), col("email"))).alias("payers"),
            null_to_zero(F.sum("amount")).alias("amount"),
        )
        .withColumn("platform_share", share)
    )


def compute_net_revenue(charges: DataFrame) -> DataFrame:
    """Compute card revenue by charge month and currency, gross and net of partial refunds."""
    agg_exprs = alias_columns(
        charges=count("*"),
        partly_refunded=count_if(col("amount_refunded") > 0),
        disputed=count_if("disputed"),
        gross=F.sum("amount"),
        refunded=null_to_zero(F.sum("amount_refunded")),
    )
    monthly_totals = charges.groupBy(
        year_month(utc_date("created_at")).alias("year_month"), "currency"
    ).agg(*agg_exprs)
    return monthly_totals.withColumn("net", col("gross") - col("refunded"))


def stitch_accounts(charges: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Group emails into accounts using the connected components of the payer-buyer graph.

    An account is identified by its smallest email. Each row includes the account's email count and card spend.
    """
    payers = charges.filter(is_non_empty("email"))
    buyers = (
        order_lines.filter(is_non_empty("email"))
        .select("order_id", col("email").alias("buyer"))
        .distinct()
    )
    components = connected_components(
        join_charges_to_orders(payers, buyers, "inner"), "email", "buyer"
    )
    email_accounts = materialise(
        union_by_name(
            [
                payers.select("email", "amount"),
                buyers.select(col("buyer").alias("email")),
            ]
        )
        .groupBy("email")
        .agg(null_to_zero(F.sum("amount")).alias("spend"))
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .select("email", coalesce("root", "email").alias("account"), "spend")
    )
    account_measures = {
        "account_emails": row_count(),
        "account_spend": Measure(F.sum, "spend"),
    }
    return with_group_measures(
        email_accounts, "account", account_measures, ["email"]
    ).drop("spend")


def payment_reconciliation(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile orders and charges, flagging unmatched records, duplicate charges and amount mismatches."""
    return reconcile_payments(
        stg_charges(spark, landing, settings), stg_order_lines(spark, landing), settings
    )


def monthly_revenue_mix(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each platform's share of monthly revenue, counting each payment once."""
    return compute_revenue_mix(revenue_by_transaction(spark, landing, settings))


def monthly_refunds(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly refunds and net card revenue.

    The revenue mart counts partially refunded charges in full, so it overstates card revenue by these refunds.
    """
    return compute_net_revenue(stg_charges(spark, landing, settings))


def identity_stitching(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each payer or buyer email to one account, so that lifetime value is not split across emails."""
    return stitch_accounts(
        stg_charges(spark, landing, settings), stg_order_lines(spark, landing)
    )


def _is_at_least_half_cent(amount: Column) -> Column:
    """Compare with half a cent, rounding to six decimals to avoid floating-point error at the threshold."""
    return F.round(amount, 6) >= HALF_CENT
