"""Conversion funnel reports, from content to assessment to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import utc_date, whole_hours
from martwright.functions.personality import COGNITIVE_FUNCTIONS
from martwright.functions.text import is_non_empty
from martwright.marts.assessment import (
    fct_assessment_conversion,
    is_staff,
    filter_report_purchases,
    cluster_retakes,
)
from martwright.marts.content import PLATFORMS, fct_content_calendar
from martwright.marts.revenue import fct_revenue
from martwright.operators.asof import asof_join_forward
from martwright.operators.measures import row_count
from martwright.operators.percentiles import grouped_percentiles
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.staging.audience import stg_submissions

MAX_LAG_DAYS = 14


def find_next_purchases(
    submissions: DataFrame, revenue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each submission to the next purchase of any report by the same email."""
    purchases = filter_report_purchases(revenue, settings).select(
        "email", col("created_at").alias("next_purchase_at"), "transaction_id"
    )
    submission_keys = submissions.select("submission_id", "email", "submitted_at")
    matched = asof_join_forward(
        submission_keys, purchases, ["email"], "submitted_at", "next_purchase_at"
    )
    return matched.withColumn(
        "hours_to_purchase", whole_hours("submitted_at", "next_purchase_at")
    )


def compute_rates_by_type(conversions: DataFrame) -> DataFrame:
    """Compute conversion rates by personality type, using only each person's latest submission cluster."""
    measures = {
        "takers": row_count(),
        "immediate": row_count(col("conversion_type") == "immediate"),
        "delayed": row_count(col("conversion_type") == "delayed"),
    }
    latest = conversions.filter(~col("superseded"))
    type_metrics = grouped_percentiles(
        latest,
        ["personality_type"],
        "days_to_conversion",
        {"median_days": 0.5},
        measures,
    )
    rate = ((col("immediate") + col("delayed")) / col("takers")).alias(
        "conversion_rate"
    )
    return type_metrics.select("personality_type", *measures, rate, "median_days")


def count_type_transitions(clusters: DataFrame) -> DataFrame:
    """Count personality type transitions between each person's consecutive submission clusters.

    Clusters without a known type are skipped. A person's clusters are more than a day apart, so
    the date range bounds the size of each window partition.
    """
    email_window = Window.partitionBy("email").orderBy("submitted_at")
    lag_exprs = {
        "earlier_type": lag("personality_type"),
        "earlier_at": lag("last_submitted_at"),
    }
    days_between = datediff(utc_date("submitted_at"), utc_date("earlier_at"))
    share = col("retakes") / F.sum("retakes").over(Window.partitionBy("earlier_type"))
    return (
        clusters.filter(
            is_non_empty("email") & col("personality_type").isin(*COGNITIVE_FUNCTIONS)
        )
        .withColumns(
            {name: expr.over(email_window) for name, expr in lag_exprs.items()}
        )
        .filter(isnotnull("earlier_type"))
        .groupBy("earlier_type", col("personality_type").alias("later_type"))
        .agg(*alias_columns(retakes=count("*"), mean_days_between=avg(days_between)))
        .withColumn("share_of_earlier_type", share)
    )


def compute_lag_correlation(
    calendar: DataFrame,
    submissions: DataFrame,
    settings: Settings = DEFAULTS,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Compute the Pearson correlation between daily submission counts and lagged publication counts.

    Both inputs are aggregated by day first, so the date range bounds the size of later steps.
    Days with neither count contribute nothing to the sums and do not need to be filled in.
    """
    lags = explode(sequence(lit(0), lit(max_lag_days)))
    daily_publications = (
        calendar.groupBy("content_type", "published_at")
        .agg(count("*").alias("x"))
        .withColumn("lag_days", lags)
        .withColumn("day", date_add("published_at", "lag_days"))
    )
    daily_submissions = (
        submissions.filter(~is_staff(settings))
        .groupBy(utc_date("submitted_at").alias("day"))
        .agg(count("*").alias("y"))
        .withColumn("lag_days", lags)
        .withColumn("content_type", explode(lit(list(PLATFORMS))))
    )
    series_window = Window.partitionBy("content_type", "lag_days")
    submission_day = when(col("y") > 0, col("day"))
    daily_counts = (
        union_by_name([daily_publications, daily_submissions])
        .groupBy("content_type", "lag_days", "day")
        .agg(
            *(
                null_to_zero(F.sum(name)).cast("decimal(18, 0)").alias(name)
                for name in ("x", "y")
            )
        )
        .withColumns(
            {
                "first": F.min(submission_day).over(series_window),
                "last": F.max(submission_day).over(series_window),
            }
        )
        .filter(col("day").between(col("first"), col("last")))
        .withColumn("n_days", (datediff("last", "first") + 1).cast("long"))
    )

    # Exact integer sums ensure that a constant series has exactly zero variance.
    x, y, n = col("x"), col("y"), col("n_days")
    xy, xx, yy = (
        (n * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")
        for a, b in ((x, y), (x, x), (y, y))
    )
    correlation = try_divide(xy, sqrt(xx * yy))
    return daily_counts.groupBy("content_type", "lag_days", "n_days").agg(
        correlation.alias("correlation")
    )


def takers_next_purchase(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each submission's next report purchase. Unlike the takers mart, this ignores earlier purchases."""
    return find_next_purchases(
        stg_submissions(spark, landing, settings),
        fct_revenue(spark, landing, settings),
        settings,
    )


def conversion_rates_by_type(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report conversion rate and median days to purchase by personality type."""
    return compute_rates_by_type(fct_assessment_conversion(spark, landing, settings))


def retake_type_changes(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return type transitions across retakes, showing result stability and commonly confused types."""
    return count_type_transitions(
        cluster_retakes(stg_submissions(spark, landing, settings), settings)
    )


def publish_lag_correlation(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the correlation between publishing and assessment sign-ups at lags of up to two weeks."""
    calendar = fct_content_calendar(spark, landing, settings)
    return compute_lag_correlation(
        calendar, stg_submissions(spark, landing, settings), settings
    )
