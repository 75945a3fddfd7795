"""Video channel trends and category comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    explode,
    lead,
    lit,
    months_between,
    rint,
    sequence,
    try_divide,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import year_month
from martwright.marts.video import EXERCISE, OTHER, dim_videos, fct_monthly_watch_hours
from martwright.operators.measures import Measure, row_count
from martwright.operators.percentiles import grouped_percentiles
from martwright.settings import DEFAULTS, Settings
from martwright.staging.video import stg_video_daily


def compute_running_totals(monthly_hours: DataFrame) -> DataFrame:
    """Compute monthly and cumulative watch hours, filling gaps between the first and last month.

    The unpartitioned windows are safe because there is only one row per calendar month.
    """
    hours_by_type = {
        kind: when(col("content_type") == kind, col("watch_hours"))
        for kind in (EXERCISE, OTHER)
    }
    monthly_totals = monthly_hours.groupBy(
        concat("year_month", lit("-01")).cast("date").alias("month")
    ).agg(
        *(null_to_zero(F.sum(expr)).alias(kind) for kind, expr in hours_by_type.items())
    )
    month_window = Window.orderBy("month")
    gap_months = null_to_zero(
        months_between(lead("month").over(month_window), "month").cast("int") - 1
    )
    running_totals = monthly_totals.select(
        "*",
        gap_months.alias("empty_months"),
        *(
            F.sum(kind).over(month_window).alias(f"cumulative_{kind}")
            for kind in hours_by_type
        ),
    )
    return running_totals.withColumn(
        "step", explode(sequence(lit(0), "empty_months"))
    ).select(
        year_month(add_months("month", "step")).alias("year_month"),
        *(
            when(col("step") == 0, col(kind)).otherwise(0.0).alias(f"{kind}_hours")
            for kind in hours_by_type
        ),
        *(f"cumulative_{kind}" for kind in hours_by_type),
        sum(col(f"cumulative_{kind}") for kind in hours_by_type).alias(
            "cumulative_total"
        ),
    )


def compare_categories(videos: DataFrame, video_daily: DataFrame) -> DataFrame:
    """Compute totals and median video watch hours by content type and category. Missing metrics count as 0."""
    metrics = ("watch_hours", "views", "estimated_revenue", "subscribers_gained")
    video_totals = video_daily.groupBy("video_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    rounded_minutes = rint(null_to_zero("watch_hours") * 60)
    category_metrics = grouped_percentiles(
        videos.join(video_totals, "video_id", "left"),
        ["content_type", "exercise_category"],
        rounded_minutes / 60,
        {"median_video_hours": 0.5},
        {
            "video_count": row_count(),
            **{name: Measure(F.sum, null_to_zero(name)) for name in metrics},
        },
    )
    subscriber_rate = try_divide(col("subscribers_gained") * 1000.0, "views")
    return category_metrics.select(
        "*", *alias_columns(subscribers_per_1000_views=subscriber_rate)
    ).drop("subscribers_gained")


def cumulative_watch_hours(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cumulative watch hours by month for exercise videos, other videos and both combined."""
    return compute_running_totals(fct_monthly_watch_hours(spark, landing, settings))


def category_performance(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare video categories by watch hours, revenue and subscribers gained."""
    return compare_categories(
        dim_videos(spark, landing, settings), stg_video_daily(spark, landing)
    )
