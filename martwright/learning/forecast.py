"""Forecast the back catalogue's watch hours using the chain-ladder method.

Videos published in the same month form a cohort. Each cohort's recent daily rate is multiplied by a
development factor: the ratio of later to earlier rates observed in older cohorts at the same age.
After the first aggregation, table sizes depend only on the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lit,
    month,
    try_divide,
    when,
    year,
)

from martwright.analytics.decay import PUBLISHED_DECAY_RATE
from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import year_month
from martwright.marts.video import dim_videos
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.scratch import materialise
from martwright.staging.video import stg_video_daily

PUBLISHED_BEFORE = date(2026, 2, 1)
FIRST_MONTH = date(2026, 5, 1)
MONTHS_AHEAD = 5

# A cohort's level is its mean daily rate over this many months.
LEVEL_MONTHS = 3


def forecast_watch_hours(
    videos: DataFrame,
    video_daily: DataFrame,
    published_before: date = PUBLISHED_BEFORE,
    first_month: date = FIRST_MONTH,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Return monthly forecast and actual hours from ``first_month`` for videos published before the cutoff.

    Only earlier months are used for training, so the actual hours are an out-of-sample test of the forecast.
    """

    def to_month_offset(date_column: str) -> Column:
        return (
            (year(date_column) - first_month.year) * 12
            + month(date_column)
            - first_month.month
        )

    month_start = add_months(lit(first_month.replace(day=1)), "month")
    days_in_month = dayofmonth(last_day(month_start))
    catalogue = videos.filter(col("publish_date") < published_before)
    # Month offset 0 is the first forecast month.
    cohort_hours = materialise(
        video_daily.join(catalogue, "video_id")
        .groupBy(
            alias_columns(
                cohort=to_month_offset("publish_date"), month=to_month_offset("date")
            )
        )
        .agg(F.sum("watch_hours").alias("hours"))
    )
    history = cohort_hours.filter(col("month") < 0).select(
        alias_columns(
            cohort="cohort",
            seen="month",
            rate=greatest("hours", lit(0.0)) / days_in_month,
        )
    )
    video_counts = catalogue.agg(count("*").alias("n_videos")).withColumn(
        "month", _explode_range(months_ahead)
    )
    actuals = cohort_hours.filter(col("month").between(0, months_ahead - 1))
    return (
        union_by_name([video_counts, actuals, _forecast_rates(history, months_ahead)])
        .groupBy("month")
        .agg(
            *alias_columns(
                n_videos=F.max("n_videos"),
                actual_hours=null_to_zero(F.sum("hours")),
                rate=null_to_zero(F.sum("rate")),
            )
        )
        .select(
            year_month(month_start).alias("year_month"),
            "n_videos",
            "actual_hours",
            F.round(col("rate") * days_in_month, 2).alias("forecast_hours"),
        )
    )


def channel_watch_forecast(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the back catalogue's forecast and actual watch hours for a five-month holdout period."""
    return forecast_watch_hours(
        dim_videos(spark, landing, settings), stg_video_daily(spark, landing)
    )


def _forecast_rates(history: DataFrame, months_ahead: int) -> DataFrame:
    """Forecast each cohort's daily ``rate`` for each ``month`` in the forecast horizon.

    Every past month serves as a rolling forecast origin: the level before it is compared with the
    outcome at each horizon. Origin 0 is the current forecast origin, whose outcome is unknown.
    """
    horizon, origin = col("month"), col("origin")
    expanded = history.withColumn("month", _explode_range(months_ahead))
    levels = expanded.withColumn("lag", _explode_range(LEVEL_MONTHS)).select(
        "cohort",
        "month",
        *alias_columns(
            origin=col("seen") + 1 + col("lag"), level=col("rate") / LEVEL_MONTHS
        ),
    )
    outcomes = expanded.select(
        "cohort", "month", *alias_columns(origin=col("seen") - horizon, outcome="rate")
    )
    observations = (
        union_by_name([levels, outcomes])
        .groupBy("cohort", "month", "origin")
        .agg(
            *alias_columns(level=F.sum("level"), outcome=null_to_zero(F.sum("outcome")))
        )
        .filter(col("level") > 0)
    )
    development_factor = try_divide(
        F.sum("outcome"), F.sum(when(origin + horizon < 0, col("level")))
    )
    # The oldest cohorts have no earlier cohort to estimate from, so fall back to the published quarterly decay rate.
    fallback_factor = F.pow(
        lit(PUBLISHED_DECAY_RATE), (horizon + (LEVEL_MONTHS + 1) / 2) / 3
    )
    current_level = F.sum(when(origin == 0, col("level")))
    by_age = observations.groupBy("month", (origin - col("cohort")).alias("age"))
    return by_age.agg(
        (current_level * coalesce(development_factor, fallback_factor)).alias("rate")
    )


def _explode_range(limit: int) -> Column:
    return explode(lit(list(range(limit))))
