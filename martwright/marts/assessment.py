"""Fact tables for assessment takers and their conversion to report purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lower, struct, when

from martwright.functions.columns import alias_columns
from martwright.functions.dates import HOUR, MICROSECOND, utc_date, whole_hours
from martwright.functions.personality import product_type, type_attributes
from martwright.functions.text import contains_any
from martwright.marts.revenue import SHOP, fct_revenue
from martwright.operators.asof import asof_join_forward
from martwright.operators.gaps import cluster_by_gap
from martwright.operators.joins import skew_aware_join
from martwright.operators.measures import Measure, row_count
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.staging.audience import CLARITY_SCORES, stg_submissions

# All limits are in whole hours, so 24 includes everything up to the last microsecond before hour 25.
SAME_SESSION_HOURS = 24
RETAKE_GAP = (SAME_SESSION_HOURS + 1) * HOUR - MICROSECOND
IMMEDIATE_HOURS = 12
FIRST_WEEK_HOURS = 8 * 24 - 1


def is_staff(settings: Settings = DEFAULTS) -> Column:
    """Return whether a row's ``email`` belongs to staff testing the forms; false for null."""
    return contains_any("email", settings.staff_markers)


def filter_public_submissions(
    submissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return submissions with a non-null, non-staff email."""
    return submissions.filter(isnotnull("email") & ~is_staff(settings))


def filter_report_purchases(
    revenue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-staff shop sales of any report (matched case-insensitively) that have an email and a timestamp."""
    is_report = lower("product_name").contains(settings.report_product.lower())
    sales = revenue.filter((col("platform") == SHOP) & is_report & ~is_staff(settings))
    return sales.filter(isnotnull("email") & isnotnull("created_at"))


def extract_typed_report_sales(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return report sales (matched case-sensitively) with ``personality_type`` derived from the product name."""
    reports = sales.filter(col("product_name").contains(settings.report_product))
    return reports.withColumn("personality_type", product_type("product_name"))


def cluster_measures() -> dict[str, Measure]:
    """Return the per-cluster aggregations: first submission, last submission with its type, and submission count."""
    return {
        "first": Measure(F.min, struct("submitted_at", "submission_id")),
        "last": Measure(
            F.max, struct("submitted_at", "submission_id", "personality_type")
        ),
        "submission_count": row_count(),
    }


def profile_takers(
    submissions: DataFrame, revenue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each submission with first, latest and repeat flags and the first purchase for its email.

    The first purchase may precede the submission; the hours are then negative and count as
    immediate. Submissions with a null email form one group for the first and latest flags.
    """
    # Wrap the email in a struct to make the join key null-safe.
    email_key = struct("email").alias("address")
    submission_keys = submissions.select(
        email_key, struct("submitted_at", "submission_id").alias("place")
    )
    purchases = filter_report_purchases(revenue, settings).select(
        email_key, "created_at"
    )
    aggregations = alias_columns(
        first=F.min("place"), last=F.max("place"), first_purchase_at=F.min("created_at")
    )
    email_summary = (
        union_by_name([submission_keys, purchases])
        .groupBy("address")
        .agg(*aggregations)
    )
    enriched_df = skew_aware_join(
        submissions.select("*", email_key), email_summary, "address", ["submission_id"]
    )

    hours = whole_hours("submitted_at", "first_purchase_at")
    conversion_window = (
        when(hours <= IMMEDIATE_HOURS, "immediate")
        .when(hours <= FIRST_WEEK_HOURS, "within_7_days")
        .when(hours.isNotNull(), "after_7_days")
        .otherwise("not_converted")
    )
    takers = enriched_df.select(
        "submission_id",
        "email",
        "submitted_at",
        "personality_type",
        "results_url",
        "checkout_url",
        *CLARITY_SCORES,
        "submission_source",
        *alias_columns(
            is_test=is_staff(settings),
            is_repeat_taker=isnotnull("email") & (col("first") != col("last")),
            is_first_submission=col("submission_id") == col("first.submission_id"),
            is_latest_submission=col("submission_id") == col("last.submission_id"),
            first_purchase_at="first_purchase_at",
            hours_to_first_purchase=hours,
            conversion_window=conversion_window,
        ),
    )
    return with_type_attributes(takers)


def with_type_attributes(submissions: DataFrame) -> DataFrame:
    """Add the ten attribute columns derived from ``personality_type``."""
    enriched_df = submissions.withColumn(
        "_attributes", type_attributes("personality_type")
    )
    return enriched_df.select(*submissions.columns, "_attributes.*")


def cluster_retakes(submissions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionise submissions by email, returning each cluster's first submission id and last personality type."""
    return cluster_by_gap(
        filter_public_submissions(submissions, settings),
        "email",
        "submitted_at",
        RETAKE_GAP,
        cluster_measures(),
    ).select(
        "first.submission_id",
        "email",
        "last.personality_type",
        *alias_columns(
            submitted_at="started_at",
            last_submitted_at="ended_at",
            superseded=~col("is_latest"),
        ),
    )


def attribute_conversions(
    submissions: DataFrame, revenue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each person's retakes and attribute to each cluster the next report purchase for its personality type.

    Time is measured from a cluster's last submission. Only a person's latest cluster can convert;
    earlier ones are superseded.
    """
    clusters = cluster_retakes(submissions, settings)
    purchases = extract_typed_report_sales(revenue, settings).select(
        "email", "personality_type", "created_at"
    )
    joined_df = asof_join_forward(
        clusters,
        purchases,
        ["email", "personality_type"],
        "last_submitted_at",
        "created_at",
    )

    is_converted = ~col("superseded") & isnotnull("created_at")
    is_same_session = (
        whole_hours("last_submitted_at", "created_at") <= SAME_SESSION_HOURS
    )
    conversion_type = (
        when(is_converted & is_same_session, "immediate")
        .when(is_converted, "delayed")
        .when(col("superseded"), "superseded")
        .otherwise("non_converter")
    )
    return joined_df.select(
        "submission_id",
        "email",
        "personality_type",
        "submitted_at",
        "last_submitted_at",
        *alias_columns(
            first_purchase_after_submission="created_at",
            superseded="superseded",
            conversion_type=conversion_type,
            converted=is_converted,
            days_to_conversion=when(
                is_converted,
                datediff(utc_date("created_at"), utc_date("last_submitted_at")).cast(
                    "long"
                ),
            ),
        ),
    )


def fct_assessment_takers(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per submission, with repeat and staff flags, time to purchase and type attributes."""
    return profile_takers(
        stg_submissions(spark, landing_dir, settings),
        fct_revenue(spark, landing_dir, settings),
        settings,
    )


def taker_type_functions(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each submission's cognitive functions, archetype names and temperament."""
    return with_type_attributes(
        stg_submissions(spark, landing_dir, settings).select(
            "submission_id", "personality_type"
        )
    )


def fct_assessment_conversion(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per submission cluster, with its conversion status and time to conversion."""
    submissions = stg_submissions(spark, landing_dir, settings)
    return attribute_conversions(
        submissions, fct_revenue(spark, landing_dir, settings), settings
    )
