"""Monthly recurring revenue (MRR) and churn from the payment provider's subscriptions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_element_at,
    try_variant_get,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import (
    day_start,
    from_epoch_seconds,
    utc_date,
    year_month,
)
from martwright.functions.json_text import typed_literal
from martwright.functions.variants import get_scalar_value
from martwright.ingest.side_resources import get_latest_records, parse_pages
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.staging.commerce import MINOR_UNITS

UNPAID_STATUSES = ("incomplete", "incomplete_expired", "trialing")
PERIODS_PER_YEAR = {"day": 365, "week": 52, "month": 12, "year": 1}

# Sum MRR as decimals so that a subscription's end exactly offsets its start.
_DECIMAL_TYPE = "decimal(38, 14)"


def monthly_recurring_revenue(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Compute started, ended and month-end active subscriptions and their MRR by currency and UTC month.

    ``subscriptions`` holds each record in the variant column ``entry``. Months range from a currency's first
    subscription start to the last month ending before ``as_of_date``. Subscriptions are excluded if they are
    unpaid, lack an integer start time or end before they start. Currencies are never converted.
    """
    cutoff_date = as_of_date.replace(day=1)
    start, end = (
        get_scalar_value("entry", path, "bigint")
        for path in ("$.start_date", "$.ended_at")
    )
    currency = try_variant_get("entry", "$.currency", "string")
    is_unpaid = get_scalar_value("entry", "$.status", "string").isin(*UNPAID_STATUSES)
    mrr = null_to_zero(
        aggregate(
            try_variant_get("entry", "$.items.data", "array<variant>"),
            lit(0.0),
            _add_item_mrr,
        )
    )
    events = array(
        struct(alias_columns(second=start, is_start=lit(True))),
        struct(alias_columns(second=end, is_start=lit(False))),
    )
    monthly_changes = materialise(
        subscriptions.filter(
            start.isNotNull() & ~coalesce(is_unpaid | (end < start), lit(False))
        )
        .select(
            *alias_columns(currency=currency, value=mrr.cast(_DECIMAL_TYPE)),
            inline(events),
        )
        .filter(col("second") < int(day_start(cutoff_date).timestamp()))
        .groupBy(
            "currency",
            trunc(utc_date(from_epoch_seconds("second")), "month").alias("month"),
            "is_start",
        )
        .agg(*alias_columns(subscriptions=count("*"), value=F.sum("value")))
    )
    months = sequence(
        F.min("month"), lit(cutoff_date - timedelta(days=1)), expr("INTERVAL 1 MONTH")
    )
    month_spine = monthly_changes.groupBy("currency").agg(
        explode(months).alias("month")
    )

    def sum_changes(col_name: str, is_start: bool) -> Column:
        return null_to_zero(F.sum(when(col("is_start") == is_start, col(col_name))))

    def running_balance(gain_col: str, loss_col: str) -> Column:
        # Window partitions stay small: each currency has one row per month.
        return F.sum(col(gain_col) - col(loss_col)).over(
            Window.partitionBy("currency").orderBy("month")
        )

    counts = alias_columns(
        started=sum_changes("subscriptions", True),
        ended=sum_changes("subscriptions", False),
    )
    return (
        union_by_name([monthly_changes, month_spine])
        .groupBy("currency", "month")
        .agg(
            *counts,
            *alias_columns(
                new_mrr=sum_changes("value", True), lost_mrr=sum_changes("value", False)
            ),
        )
        .withColumns(
            {
                "active": running_balance("started", "ended"),
                "mrr": running_balance("new_mrr", "lost_mrr"),
            }
        )
        .select(
            "currency",
            year_month("month").alias("month"),
            "started",
            "ended",
            "active",
            *(col(name).cast("double") for name in ("new_mrr", "lost_mrr", "mrr")),
        )
    )


def recurring_revenue(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return MRR and churn for each completed month, based on the latest subscription snapshot."""
    pages = read_feed(spark, landing, "resource_pages").filter(
        col("feed") == "payment_subscriptions"
    )
    return monthly_recurring_revenue(
        get_latest_records(parse_pages(pages)), settings.run_day
    )


def _add_item_mrr(total: Column, item: Column) -> Column:
    """Add an item's MRR to ``total`` if its numeric fields are positive integers and its billing interval is known."""
    paths = ("$.quantity", "$.price.unit_amount", "$.price.recurring.interval_count")
    quantity, unit_amount, interval_count = (
        get_scalar_value(item, path, "bigint") for path in paths
    )
    interval = get_scalar_value(item, "$.price.recurring.interval", "string")
    intervals_per_year = try_element_at(
        typed_literal(PERIODS_PER_YEAR, "map<string, int>"), interval
    )
    item_mrr = (
        unit_amount / MINOR_UNITS * quantity * intervals_per_year / 12 / interval_count
    )
    return total + null_to_zero(
        when(least(quantity, unit_amount, interval_count) > 0, item_mrr)
    )
