"""Completeness checks for per-video metrics: revision lag and coverage of channel totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    max_by,
    trunc,
    try_divide,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import iso_date, utc_date, year_month
from martwright.marts.video import fct_channel_daily
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.staging.video import stg_video_daily


def revisions_by_age(video_metrics: DataFrame, lookback_days: int) -> DataFrame:
    """Aggregate the count and size of watch time revisions by days between metric date and reload date.

    Only the latest load of each day is used, so a video and date have at most one report per load day.
    """
    reports = (
        video_metrics.groupBy(
            "video_id",
            iso_date("date").alias("day"),
            utc_date("loaded_at").alias("load_day"),
        )
        .agg(
            null_to_zero(max_by("estimated_minutes_watched", "loaded_at")).alias(
                "minutes"
            )
        )
        .filter(isnotnull("day"))
    )
    revision_window = Window.partitionBy("video_id", "day").orderBy("load_day")
    return (
        reports.withColumn(
            "change", F.abs(col("minutes") - lag("minutes").over(revision_window))
        )
        .filter(isnotnull("change"))
        .groupBy(datediff("load_day", "day").alias("age_days"))
        .agg(
            *alias_columns(
                repeats=count("*"),
                revised=count_if(col("change") > 0),
                hours_revised=F.sum("change") / 60,
            )
        )
        .withColumn("is_in_lookback", col("age_days") <= lookback_days)
    )


def monthly_coverage(channel_daily: DataFrame, video_daily: DataFrame) -> DataFrame:
    """Compare monthly channel-level watch hours with the sum of per-video watch hours."""
    sources = {"channel_hours": channel_daily, "video_hours": video_daily}
    return (
        union_by_name(
            df.select("date", col("watch_hours").alias(name))
            for name, df in sources.items()
        )
        .groupBy(trunc("date", "month").alias("month"))
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in sources))
        .select(year_month("month").alias("year_month"), *sources)
        .withColumn("coverage", try_divide("video_hours", "channel_hours"))
    )


def video_revision_lag(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how late metrics are revised, to check that the daily load's lookback window is long enough."""
    return revisions_by_age(
        read_feed(spark, landing, "video_daily"), settings.lookback_days
    )


def channel_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Report the share of channel watch hours covered by video metrics; a drop indicates a missed video or load."""
    return monthly_coverage(
        fct_channel_daily(spark, landing), stg_video_daily(spark, landing)
    )
