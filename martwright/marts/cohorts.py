"""Video cohort marts: metrics by quarter since publication, and cumulative watch hours by video age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col

from martwright.functions.columns import alias_columns
from martwright.functions.dates import quarter_since
from martwright.marts.video import EXERCISE, dim_videos
from martwright.operators.measures import row_count
from martwright.operators.percentiles import grouped_percentiles
from martwright.settings import DEFAULTS, Settings
from martwright.staging.video import stg_video_daily

LAST_QUARTER = 20
MIN_VIDEOS = 10
QUARTILES = {
    "p25_cumulative_wh": 0.25,
    "p50_cumulative_wh": 0.5,
    "p75_cumulative_wh": 0.75,
}


def video_quarters(
    video_daily: DataFrame, videos: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each video's metrics by quarter since publication, for its first five years.

    Quarters with no daily metrics are omitted, and the start and end dates are the first and last
    days with metrics. A quarter is complete if it had ended by the run day. Revenue is summed as
    a decimal so that the rounded total does not depend on row order.
    """
    quarter = col("quarter_number")
    decimal_revenue = col("estimated_revenue").try_cast("decimal(38, 6)")
    return (
        video_daily.join(videos.select("video_id", "publish_date"), "video_id")
        .withColumn("quarter_number", quarter_since("publish_date", "date"))
        .filter(quarter.between(1, LAST_QUARTER))
        .groupBy("video_id", "quarter_number")
        .agg(
            *alias_columns(
                watch_hours=F.round(F.sum("watch_hours"), 2),
                views=F.sum("views"),
                estimated_revenue=F.round(F.sum(decimal_revenue), 2).cast("double"),
                subscribers_gained=F.sum("subscribers_gained"),
                quarter_start_date=F.min("date"),
                quarter_end_date=F.max("date"),
                is_complete_quarter=add_months(F.min("publish_date"), quarter * 3)
                <= settings.run_day,
            )
        )
    )


def filter_completed_quarters(quarters: DataFrame) -> DataFrame:
    """Keep only completed quarters, which are comparable across videos."""
    return quarters.filter("is_complete_quarter")


def filter_core_quarters(
    quarters: DataFrame, videos: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the completed quarters of exercise videos in the core categories."""
    is_core = (col("content_type") == EXERCISE) & col("exercise_category").isin(
        *settings.core_categories
    )
    return filter_completed_quarters(quarters).join(
        videos.filter(is_core), "video_id", "left_semi"
    )


def with_cumulative_hours(quarters: DataFrame) -> DataFrame:
    """Add ``cumulative_hours``, a video's watch hours up to and including the quarter."""
    cumulative_window = Window.partitionBy("video_id").orderBy("quarter_number")
    return quarters.withColumn(
        "cumulative_hours", F.sum("watch_hours").over(cumulative_window)
    )


def decay_curve(
    quarters: DataFrame, videos: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact quartiles of cumulative hours for core videos, per quarter with at least ``MIN_VIDEOS`` videos."""
    cumulative = with_cumulative_hours(filter_core_quarters(quarters, videos, settings))
    count_measures = {"n_videos": row_count()}
    curve = grouped_percentiles(
        cumulative, ["quarter_number"], "cumulative_hours", QUARTILES, count_measures
    )
    return curve.filter(col("n_videos") >= MIN_VIDEOS)


def fct_video_quarters(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the quarterly video fact table, with one row per video and quarter since publication."""
    return video_quarters(
        stg_video_daily(spark, landing), dim_videos(spark, landing, settings), settings
    )


def fct_decay_curve(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the decay curve: quartiles of core exercises' cumulative watch hours per quarter since publication."""
    return decay_curve(
        fct_video_quarters(spark, landing, settings),
        dim_videos(spark, landing, settings),
        settings,
    )
