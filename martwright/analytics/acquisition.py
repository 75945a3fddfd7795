"""Acquisition reports: campaign attribution, sign-up cohort value and sessions by traffic source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnotnull,
    last_day,
    struct,
    timestamp_micros,
    trunc,
    when,
)

from martwright.analytics.web import SESSION_GAP
from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import (
    HOUR,
    MICROSECOND,
    MINUTE,
    quarter_since,
    micros_between,
    utc_date,
    year_month,
)
from martwright.functions.text import is_non_empty, get_text_parameter
from martwright.operators.asof import asof_join_backward
from martwright.operators.gaps import cluster_by_gap
from martwright.operators.measures import Measure, row_count
from martwright.operators.nested import flatten
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.staging.audience import stg_email_activity, stg_members
from martwright.staging.commerce import stage_charges, stg_order_lines
from martwright.staging.content import is_page_view, source_medium

ATTRIBUTION_WINDOW = timedelta(days=7)


def attribute_last_click(
    order_lines: DataFrame,
    activity: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Aggregate orders by campaign and currency, using last-click attribution within ``lookback``.

    Each order counts once regardless of its line count and is attributed to a single campaign.
    Ties on click time are broken by the smallest campaign id.
    """
    orders = order_lines.filter(is_non_empty("email")).select(
        "order_id", "email", "created_at", "currency", "order_total"
    )
    clicks = activity.filter(col("action") == "click").select(
        "email", "actioned_at", "campaign_id"
    )
    micros_to_order = micros_between("actioned_at", "created_at")
    agg_exprs = alias_columns(
        orders=count("*"),
        buyers=countDistinct("email"),
        revenue=null_to_zero(F.sum("order_total")),
        mean_hours_to_order=avg(micros_to_order / (HOUR // MICROSECOND)),
    )
    attributed = asof_join_backward(
        orders.distinct(), clicks, ["email"], "created_at", "actioned_at"
    )
    return (
        attributed.filter(micros_to_order <= lookback // MICROSECOND)
        .groupBy("campaign_id", "currency")
        .agg(*agg_exprs)
    )


def compute_cohort_value(
    members: DataFrame, charges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute card spend and cumulative spend per member by monthly cohort, currency and quarter since sign-up.

    The sign-up time falls back to the opt-in time when null. Charges before the sign-up date are excluded,
    and quarters with no charges are omitted. A quarter is complete once it has ended for the whole cohort.
    """
    signups = (
        members.filter(is_non_empty("email"))
        .select(
            "email",
            utc_date(coalesce("subscribed_at", "opted_in_at")).alias("joined_on"),
        )
        .withColumn("cohort", trunc("joined_on", "month"))
    )
    cohort_sizes = signups.groupBy("cohort").agg(count("*").alias("members"))
    # Pre-aggregate by day and currency so that high-volume payers do not skew the join.
    daily_spend = charges.groupBy(
        "email", "currency", utc_date("created_at").alias("day")
    ).agg(F.sum("amount").alias("paid"))
    quarter = col("quarter_number")
    cumulative_window = Window.partitionBy("cohort", "currency").orderBy(quarter)
    return (
        daily_spend.join(signups, "email")
        .filter(col("day") >= col("joined_on"))
        .groupBy(
            "cohort",
            "currency",
            quarter_since("joined_on", "day").alias("quarter_number"),
        )
        .agg(*alias_columns(payers=countDistinct("email"), spend=F.sum("paid")))
        .join(cohort_sizes, "cohort")
        .select(
            year_month("cohort").alias("signup_month"),
            "currency",
            quarter,
            "members",
            "payers",
            "spend",
            (F.sum("spend").over(cumulative_window) / col("members")).alias(
                "cumulative_spend_per_member"
            ),
            (add_months(last_day("cohort"), quarter * 3) <= settings.run_day).alias(
                "is_complete_quarter"
            ),
        )
    )


def aggregate_sessions_by_source(
    events: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate session counts, page depth and duration by month and traffic source.

    Each session is attributed to its start month and to its first page view with both a source
    and a medium. Sessions with no such page view are grouped under a null source.
    """
    traffic_source = source_medium(
        *(get_text_parameter("event_params", key) for key in ("source", "medium"))
    )
    visitor_events = events.filter(isnotnull("user_pseudo_id")).withColumns(
        {
            "time": timestamp_micros("event_timestamp"),
            "origin": when(is_page_view(), traffic_source),
        }
    )
    measures = {
        "views": row_count(is_page_view()),
        "first": Measure(F.min, when(isnotnull("origin"), struct("time", "origin"))),
    }
    agg_exprs = alias_columns(
        sessions=count("*"),
        first_visits=count_if(col("cluster_number") == 1),
        single_page_sessions=count_if(col("views") == 1),
        page_views=F.sum("views"),
        mean_minutes=avg(
            micros_between("started_at", "ended_at") / (MINUTE // MICROSECOND)
        ),
    )
    sessions = cluster_by_gap(
        visitor_events, "user_pseudo_id", "time", max_gap, measures
    )
    month = year_month(utc_date("started_at"))
    return sessions.groupBy(
        alias_columns(year_month=month, source_medium="first.origin")
    ).agg(*agg_exprs)


def campaign_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Return shop revenue per email campaign from orders placed within a week of a click."""
    return attribute_last_click(
        stg_order_lines(spark, landing), stg_email_activity(spark, landing)
    )


def signup_cohort_value(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return member value by time since sign-up, so that older and newer cohorts are comparable.

    Includes all paid charges, even those before the charge load's start date.
    """
    charges = stage_charges(flatten(read_feed(spark, landing, "charges")))
    return compute_cohort_value(stg_members(spark, landing), charges, settings)


def traffic_source_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Return monthly new-visitor and engagement metrics by traffic source."""
    return aggregate_sessions_by_source(read_feed(spark, landing, "web_events"))
