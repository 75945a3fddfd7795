"""Web analytics reports: site sessions and blog post traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    trunc,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import year_month
from martwright.functions.text import last_path_segment, get_text_parameter
from martwright.marts.content import dim_blog_posts
from martwright.operators.containment import aggregate_by_slug
from martwright.operators.gaps import cluster_by_gap
from martwright.operators.joins import with_group_measures
from martwright.operators.measures import Measure, row_count
from martwright.operators.unions import union_by_name
from martwright.sources.landing import read_feed
from martwright.staging.content import is_page_view, stage_page_views, stg_page_views

SESSION_GAP = timedelta(minutes=30)

# A HyperLogLog (HLL) sketch with 2 ** 13 registers has a standard error of about 1.2%.
SKETCH_BITS = 13


def sessionise(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, splitting each visitor's events at inactivity gaps longer than ``max_gap``."""
    visitor_events = events.filter(isnotnull("user_pseudo_id")).select(
        "user_pseudo_id",
        *alias_columns(
            time=timestamp_micros("event_timestamp"),
            views=is_page_view().cast("int"),
            page=when(
                is_page_view(), get_text_parameter("event_params", "page_location")
            ),
        ),
    )
    timestamped_page = when(isnotnull("page"), struct("time", "page"))
    measures = {
        "events": row_count(),
        "page_views": Measure(F.sum, "views"),
        "first": Measure(F.min, timestamped_page),
        "last": Measure(F.max, timestamped_page),
    }
    return cluster_by_gap(
        visitor_events, "user_pseudo_id", "time", max_gap, measures
    ).select(
        "user_pseudo_id",
        col("cluster_number").alias("session_number"),
        "started_at",
        "ended_at",
        "events",
        "page_views",
        *alias_columns(landing_page="first.page", exit_page="last.page"),
        "is_latest",
    )


def count_exact_and_substring_views(
    page_views: DataFrame, posts: DataFrame
) -> DataFrame:
    """Count each post's views by exact slug match on the last path segment and by substring match.

    When posts share a slug, exact views are attributed to the smallest post id.
    """
    views = page_views.select(
        "page_location", last_path_segment("page_location").alias("segment")
    )
    view_counts = aggregate_by_slug(
        views, "page_location", posts, ["segment"], {"views": row_count()}
    )
    slug_measures = {
        "owner": Measure(F.min, "post_id"),
        "exact_views": Measure(
            F.sum, when(col("segment") == col("slug"), col("views"))
        ),
        "loose_views": Measure(F.sum, "views"),
    }
    posts_and_counts = union_by_name([posts.select("post_id", "slug"), view_counts])
    with_slug_totals = with_group_measures(
        posts_and_counts, "slug", slug_measures, ["post_id", "segment"]
    )
    return with_slug_totals.filter(isnotnull("post_id")).select(
        "post_id",
        "slug",
        null_to_zero(when(col("post_id") == col("owner"), col("exact_views"))).alias(
            "exact_views"
        ),
        null_to_zero("loose_views").alias("loose_views"),
    )


def estimate_post_visitors(page_views: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute exact view counts and approximate distinct visitors per post, by month and overall (``all``).

    Mergeable HLL sketches limit the shuffle for a popular post to kilobytes instead of every visitor id.
    """
    visitor_hash = when(isnotnull("user_pseudo_id"), xxhash64("user_pseudo_id"))
    views = page_views.filter(isnotnull("date")).select(
        "page_location",
        *alias_columns(month=trunc("date", "month"), visitor=visitor_hash),
    )
    sketch = Measure(
        hll_union_agg,
        "visitor",
        from_rows=lambda visitors: hll_sketch_agg(visitors, SKETCH_BITS),
    )
    measures = {"page_views": row_count(), "sketch": sketch}
    return (
        aggregate_by_slug(views, "page_location", posts, ["month"], measures)
        .withColumn("period", explode(array(year_month("month"), lit("all"))))
        .groupBy("slug", "period")
        .agg(
            *alias_columns(
                page_views=F.sum("page_views"),
                visitors=hll_sketch_estimate(hll_union_agg("sketch")),
            )
        )
        .join(posts.select("post_id", "slug"), "slug")
        .select("post_id", "period", "page_views", "visitors")
    )


def visitor_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Return each visitor's sessions with their landing and exit pages."""
    return sessionise(read_feed(spark, landing, "web_events"))


def post_views_exact_path(spark: SparkSession, landing: str) -> DataFrame:
    """Return views per post, showing how much the blog mart's substring match overcounts them."""
    return count_exact_and_substring_views(
        stg_page_views(spark, landing), dim_blog_posts(spark, landing)
    )


def approx_post_visitors(spark: SparkSession, landing: str) -> DataFrame:
    """Return page views and approximate distinct visitors for each blog post."""
    page_views = stage_page_views(
        read_feed(spark, landing, "web_events"), "user_pseudo_id"
    )
    return estimate_post_visitors(page_views, dim_blog_posts(spark, landing))
