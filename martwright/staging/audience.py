"""Staging models for members, campaigns, email activity and assessment submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, isnull

from martwright.functions.columns import alias_columns
from martwright.functions.dates import offset_timestamp
from martwright.functions.text import clean_email, extract_url_number
from martwright.ingest.forms import build_submission_records
from martwright.ingest.mailing import (
    filter_valid_records,
    build_activity_records,
    filter_sent_campaigns,
)
from martwright.operators.dedup import latest_per_key
from martwright.operators.nested import flatten
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed

# The four scores encoded in a submission's results URL.
CLARITY_SCORES = ("clarity_e", "clarity_s", "clarity_t", "clarity_j")

_PROVIDER_COUNTS = ("opens", "unique_opens", "clicks", "subscriber_clicks")
_PROVIDER_RATES = ("open_rate", "click_rate")


def stage_submissions(records: DataFrame) -> DataFrame:
    """Return submissions from all forms with normalised emails and scores parsed from the results URL."""
    return records.select(
        *alias_columns(
            submission_id="id",
            submitted_at="created_at",
            email=clean_email("email"),
            first_name="name__first",
            last_name="name__last",
        ),
        "personality_type",
        "results_url",
        "checkout_url",
        *(
            extract_url_number("results_url", score).alias(score)
            for score in CLARITY_SCORES
        ),
        col("form").alias("submission_source"),
    )


def stage_members(members: DataFrame) -> DataFrame:
    """Deduplicate contacts that share a normalised email, keeping the most recently updated one."""
    contacts = members.select(
        alias_columns(
            email=clean_email("email_address"),
            member_id="id",
            status="status",
            signup_source="source",
            subscribed_at="timestamp_signup",
            opted_in_at="timestamp_opt",
            last_changed_at="last_changed",
            first_name="merge_fields__fname",
            personality_type="merge_fields__ptype",
            results_url="merge_fields__pdaurl",
            avg_open_rate="stats__avg_open_rate",
            avg_click_rate="stats__avg_click_rate",
        )
    )
    return latest_per_key(contacts, ["email"], ["last_changed_at", "member_id"])


def stage_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return sent campaigns with provider-reported metrics. Rates are read only from the ``__v_double`` columns."""
    return filter_sent_campaigns(campaigns).select(
        *alias_columns(
            campaign_id="id",
            title="settings__title",
            subject_line="settings__subject_line",
            sent_at=offset_timestamp("send_time"),
        ),
        "emails_sent",
        *(col(f"report_summary__{name}").alias(name) for name in _PROVIDER_COUNTS),
        *(
            col(f"report_summary__{name}__v_double").alias(name)
            for name in _PROVIDER_RATES
        ),
    )


def coalesce_campaign_rates(campaigns: DataFrame) -> DataFrame:
    """Return sent campaigns with each rate coalesced from its double and integer variant columns.

    A rate of exactly 0 or 1 lands in the integer column, which ``stage_campaigns`` does not read.
    ``recovered_rates`` counts the rates taken from that column.
    """
    variant_cols = {
        rate: (f"report_summary__{rate}__v_double", f"report_summary__{rate}")
        for rate in _PROVIDER_RATES
    }
    recovered_count = sum(
        (isnull(double_col) & isnotnull(int_col)).cast("int")
        for double_col, int_col in variant_cols.values()
    )
    return filter_sent_campaigns(campaigns).select(
        col("id").alias("campaign_id"),
        "emails_sent",
        *(col(f"report_summary__{name}").alias(name) for name in _PROVIDER_COUNTS),
        *(coalesce(*columns).alias(rate) for rate, columns in variant_cols.items()),
        recovered_count.alias("recovered_rates"),
    )


def stage_email_activity(entries: DataFrame) -> DataFrame:
    """Return one row per open, click or bounce, given recipient records with one activity ``entry`` each."""
    return entries.select(
        clean_email("email_address").alias("email"),
        "campaign_id",
        "entry.action",
        col("entry.timestamp").alias("actioned_at"),
        "entry.url",
    )


def unnest_activity(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Apply the ingestion filters to raw recipient records and explode them for ``stage_email_activity``."""
    return build_activity_records(filter_valid_records(activity), campaigns).withColumn(
        "entry", explode("activity")
    )


def stg_submissions(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per assessment submission."""
    return stage_submissions(
        build_submission_records(read_feed(spark, landing, "submissions"), settings)
    )


def stg_members(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per email address on the mailing list."""
    return stage_members(flatten(read_feed(spark, landing, "members")))


def stg_campaigns(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per sent campaign with provider-reported metrics."""
    return stage_campaigns(flatten(read_feed(spark, landing, "campaigns")))


def merge_variant_columns(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per sent campaign, coalescing rate columns that were split by type drift."""
    return coalesce_campaign_rates(flatten(read_feed(spark, landing, "campaigns")))


def stg_email_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Return all recipient activity events for sent campaigns."""
    activity = read_feed(spark, landing, "email_activity")
    campaigns = read_feed(spark, landing, "campaigns")
    return stage_email_activity(unnest_activity(activity, campaigns))
