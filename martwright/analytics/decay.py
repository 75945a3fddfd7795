"""Video watch-hour decay rates and lifetime projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    get,
    log,
    max_by,
    percentile_approx,
    regr_slope,
    try_divide,
)

from martwright.functions.columns import alias_columns
from martwright.functions.json_text import typed_literal
from martwright.marts.cohorts import (
    LAST_QUARTER,
    MIN_VIDEOS,
    QUARTILES,
    filter_core_quarters,
    fct_video_quarters,
    filter_completed_quarters,
    with_cumulative_hours,
)
from martwright.marts.video import dim_videos
from martwright.operators.measures import row_count
from martwright.operators.percentiles import grouped_percentiles
from martwright.settings import DEFAULTS, Settings

# The range of quarters in which decay has stabilised, and its published quarter-on-quarter rate.
LATE_QUARTERS = (8, 11)
PUBLISHED_DECAY_RATE = 0.879

# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MIN_FITTED_QUARTERS = 4


def compute_late_decay_rate(quarters: DataFrame) -> DataFrame:
    """Compute each late quarter's median quarter-on-quarter ratio, and their mean weighted by video count."""
    quarter = col("quarter_number")
    first_quarter, last_quarter = LATE_QUARTERS
    prev_quarter_window = (
        Window.partitionBy("video_id").orderBy(quarter).rangeBetween(-1, -1)
    )
    quarter_pairs = (
        quarters.filter(quarter.between(first_quarter - 1, last_quarter))
        .withColumn("earlier_hours", F.max("watch_hours").over(prev_quarter_window))
        .filter(col("earlier_hours") > 0)
    )
    ratio = try_divide("watch_hours", "earlier_hours")
    medians = grouped_percentiles(
        quarter_pairs,
        ["quarter_number"],
        ratio,
        {"median_ratio": 0.5},
        {"n_videos": row_count()},
    )
    # An unpartitioned window is safe here: there is only one row per late quarter.
    global_window = Window.partitionBy()
    weighted_sum = F.sum(col("median_ratio") * col("n_videos")).over(global_window)
    return medians.withColumn(
        "decay_rate", weighted_sum / F.sum("n_videos").over(global_window)
    )


def project_lifetime(
    quarters: DataFrame, decay_rate: float = PUBLISHED_DECAY_RATE
) -> DataFrame:
    """Add each video's observed hours to a projection that decays its last completed quarter through year five."""
    multipliers = [
        sum(decay_rate**step for step in range(1, remaining + 1))
        for remaining in range(LAST_QUARTER)
    ]
    projection_multiplier = get(
        typed_literal(multipliers, "array<double>"),
        LAST_QUARTER - F.max("quarter_number"),
    )
    return (
        filter_completed_quarters(quarters)
        .groupBy("video_id")
        .agg(
            F.max("quarter_number").alias("last_quarter"),
            F.sum("watch_hours").alias("observed_hours"),
            (max_by("watch_hours", "quarter_number") * projection_multiplier).alias(
                "projected_hours"
            ),
        )
        .withColumn("lifetime_hours", col("observed_hours") + col("projected_hours"))
    )


def estimate_decay_curve(quarters: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate quartiles of cumulative hours per content type and quarter in a single aggregation."""
    quartiles = percentile_approx(
        "cumulative_hours", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_cumulative_hours(filter_completed_quarters(quarters))
        .join(videos, "video_id")
        .groupBy("content_type", "quarter_number")
        .agg(
            count("*").alias("n_videos"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
        .filter(col("n_videos") >= MIN_VIDEOS)
    )


def fit_decay(quarters: DataFrame) -> DataFrame:
    """Fit exponential decay to each video's completed quarters after the first, and predict the next quarter."""
    log_hours = log("watch_hours")
    quarter = col("quarter_number")
    slope = regr_slope(log_hours, quarter)
    next_quarter = F.max(quarter) + 1
    return (
        filter_completed_quarters(quarters)
        .filter((quarter > 1) & (col("watch_hours") > 0))
        .groupBy("video_id")
        .agg(
            *alias_columns(
                n_quarters=count("*"),
                decay_rate=exp(slope),
                next_quarter=next_quarter,
                next_quarter_hours=exp(
                    avg(log_hours) + slope * (next_quarter - avg(quarter))
                ),
            )
        )
        .filter(col("n_quarters") >= MIN_FITTED_QUARTERS)
    )


def late_stage_decay_rate(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the late-stage quarterly decay rate of the core exercise videos."""
    quarters = fct_video_quarters(spark, landing, settings)
    videos = dim_videos(spark, landing, settings)
    return compute_late_decay_rate(filter_core_quarters(quarters, videos, settings))


def lifetime_watch_projection(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each video's projected watch hours over five years."""
    return project_lifetime(fct_video_quarters(spark, landing, settings))


def approx_decay_curve(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the approximate decay curve by content type across all videos."""
    return estimate_decay_curve(
        fct_video_quarters(spark, landing, settings),
        dim_videos(spark, landing, settings),
    )


def video_decay_fit(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each video's fitted decay rate and predicted watch hours for the next quarter."""
    return fit_decay(fct_video_quarters(spark, landing, settings))
