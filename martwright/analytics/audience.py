"""Audience reports: source overlap, lifetime value and email engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    unix_micros,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import MICROSECOND, MINUTE
from martwright.functions.text import is_non_empty
from martwright.marts.audience import dim_campaigns, dim_customers
from martwright.operators.measures import Measure, row_count
from martwright.operators.percentiles import grouped_percentiles
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.staging.audience import stg_email_activity, stg_members, stg_submissions
from martwright.staging.commerce import stg_charges, stg_order_lines


def compute_source_overlap(
    members: DataFrame,
    submissions: DataFrame,
    order_lines: DataFrame,
    charges: DataFrame,
) -> DataFrame:
    """Count distinct emails and sum their card spend, grouped by which of the four sources they appear in."""
    sources = {
        "is_member": members.select("email"),
        "is_taker": submissions.select("email"),
        "is_buyer": order_lines.select("email"),
        "is_payer": charges.select("email", "amount"),
    }
    flagged_emails = union_by_name(
        df.withColumn(flag, lit(True)) for flag, df in sources.items()
    )
    return (
        flagged_emails.filter(is_non_empty("email"))
        .groupBy("email")
        .agg(
            *(F.max(flag).isNotNull().alias(flag) for flag in sources),
            F.sum("amount").alias("amount"),
        )
        .groupBy(*sources)
        .agg(
            *alias_columns(people=count("*"), card_spend=null_to_zero(F.sum("amount")))
        )
    )


def aggregate_value_by_type(customers: DataFrame) -> DataFrame:
    """Aggregate member counts and lifetime card spend by personality type."""
    measures = {
        "customers": row_count(),
        "subscribed": row_count(col("member_status") == "subscribed"),
        "takers": row_count(isnotnull("submission_count")),
        "payers": row_count(isnotnull("total_stripe_spend")),
        "total_spend": Measure(F.sum, null_to_zero("total_stripe_spend")),
    }
    rounded_spend = F.round("total_stripe_spend", 2)
    segments = grouped_percentiles(
        customers,
        ["personality_type"],
        rounded_spend,
        {"median_payer_spend": 0.5},
        measures,
    )
    spend_per_customer = (col("total_spend") / col("customers")).alias(
        "spend_per_customer"
    )
    return segments.select(
        "personality_type", *measures, spend_per_customer, "median_payer_spend"
    )


def compute_engagement(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute opens, clicks, bounces and median time to open for each sent campaign."""
    action = col("action")
    recipients = activity.groupBy("campaign_id", "email").agg(
        *alias_columns(
            opens=count_if(action == "open"),
            clicks=count_if(action == "click"),
            bounces=count_if(action == "bounce"),
            first_open=F.min(when(action == "open", col("actioned_at"))),
        )
    )
    has_email = isnotnull("email")
    measures = {
        **{name: Measure(F.sum, name) for name in ("opens", "clicks", "bounces")},
        "openers": row_count(has_email & (col("opens") > 0)),
        "clickers": row_count(has_email & (col("clicks") > 0)),
    }
    # median(open - sent) equals median(open) - sent, so the send time can be joined after aggregation.
    first_open_micros = when(has_email, unix_micros("first_open"))
    campaign_metrics = grouped_percentiles(
        recipients, ["campaign_id"], first_open_micros, {"median_opened": 0.5}, measures
    )
    micros_to_open = col("median_opened") - unix_micros("sent_at")
    return campaigns.join(campaign_metrics, "campaign_id", "left").select(
        "campaign_id",
        *(null_to_zero(name).alias(name) for name in measures),
        try_divide("clickers", "openers").alias("click_to_open"),
        (micros_to_open / (MINUTE // MICROSECOND)).alias("median_minutes_to_open"),
    )


def audience_overlap(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the overlap between sources, showing card revenue missing from the member-based customer table."""
    return compute_source_overlap(
        stg_members(spark, landing),
        stg_submissions(spark, landing, settings),
        stg_order_lines(spark, landing),
        stg_charges(spark, landing, settings),
    )


def lifetime_value_by_type(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return audience size and lifetime value by personality type."""
    return aggregate_value_by_type(dim_customers(spark, landing, settings))


def campaign_engagement(spark: SparkSession, landing: str) -> DataFrame:
    """Return campaign engagement derived from recipient activity rather than the provider's summary."""
    return compute_engagement(
        dim_campaigns(spark, landing), stg_email_activity(spark, landing)
    )
