"""Customer and campaign dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, max_by, struct

from martwright.functions.columns import alias_columns
from martwright.settings import DEFAULTS, Settings
from martwright.staging.audience import (
    CLARITY_SCORES,
    stg_campaigns,
    stg_members,
    stg_submissions,
)
from martwright.staging.commerce import stg_charges, stg_order_lines


def unify_customers(
    members: DataFrame,
    submissions: DataFrame,
    order_lines: DataFrame,
    charges: DataFrame,
) -> DataFrame:
    """Enrich each member with assessment, shop order and card charge aggregates, joined on email.

    Each source is aggregated to one row per email first, so the joins share one partitioning and
    have no hot keys. An email missing from a source gets nulls, not zeros.
    """
    latest_submission = max_by(
        struct("first_name", *CLARITY_SCORES), struct("submitted_at", "submission_id")
    )
    submission_summary = submissions.groupBy("email").agg(
        *alias_columns(
            first_submission_date=F.min("submitted_at"),
            submission_count=count("*"),
            latest=latest_submission,
        )
    )
    order_summary = order_lines.groupBy("email").agg(
        F.sum("line_total").alias("total_wc_spend"),
        F.min("created_at").alias("first_purchase_date"),
        countDistinct("order_id").alias("purchase_count"),
    )
    charge_summary = charges.groupBy("email").agg(
        F.sum("amount").alias("total_stripe_spend")
    )

    customers = members
    for summary in (submission_summary, order_summary, charge_summary):
        customers = customers.join(summary, "email", "left")
    return customers.select(
        "email",
        "latest.first_name",
        "personality_type",
        "results_url",
        col("status").alias("member_status"),
        "signup_source",
        "subscribed_at",
        "opted_in_at",
        "avg_open_rate",
        "avg_click_rate",
        "first_submission_date",
        "submission_count",
        *(col(f"latest.{score}").alias(f"latest_{score}") for score in CLARITY_SCORES),
        "total_wc_spend",
        "first_purchase_date",
        "purchase_count",
        "total_stripe_spend",
    )


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Return sent campaigns with their send time and provider-reported open and click rates."""
    return campaigns.select(
        "campaign_id",
        "title",
        "subject_line",
        "sent_at",
        "emails_sent",
        "open_rate",
        "click_rate",
    )


def dim_customers(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the unified customer dimension, with one row per email on the mailing list."""
    return unify_customers(
        stg_members(spark, landing_dir),
        stg_submissions(spark, landing_dir, settings),
        stg_order_lines(spark, landing_dir),
        stg_charges(spark, landing_dir, settings),
    )


def dim_campaigns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the campaign dimension, with one row per sent email campaign."""
    return campaign_dimension(stg_campaigns(spark, landing_dir))
