"""Audience segmentation using k-means on email engagement and assessment scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    forall,
    get,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from martwright.functions.columns import is_finite, alias_columns
from martwright.functions.json_text import typed_literal
from martwright.marts.audience import dim_customers
from martwright.settings import DEFAULTS, Settings
from martwright.sources.scratch import materialise
from martwright.staging.audience import CLARITY_SCORES

FEATURES = (
    "avg_open_rate",
    "avg_click_rate",
    *(f"latest_{score}" for score in CLARITY_SCORES),
)
NUM_SEGMENTS = 5

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 1_000_000

Point = list[float]


def segment_customers(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each customer with complete features a ``segment`` and the ``distance`` to that segment's mean.

    Features are standardised first. No segment is empty as long as there are enough distinct points.
    """
    has_all_features = forall(array(*FEATURES), is_finite)
    points = _standardise_features(
        materialise(customers.filter(has_all_features).select("email", *FEATURES))
    )
    if points.isEmpty():
        return points.select("email", *alias_columns(segment=lit(0), distance=lit(0.0)))

    vectors = points.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50, solver="row").fit(
        vectors
    )
    assigned, means = _fill_empty_segments(
        points,
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
        num_segments,
    )
    segment_mean = get(typed_literal(means, "array<array<double>>"), "segment")
    return assigned.select(
        "email", "segment", sqrt(_squared_distance(segment_mean)).alias("distance")
    )


def audience_segments(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster members into five segments by engagement and assessment scores, for campaign targeting."""
    return segment_customers(dim_customers(spark, landing_dir, settings))


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Scale features to zero mean and unit variance in a ``point`` array. Constant features become 0.

    K-means samples its initial centroids per partition, so rows are repartitioned and sorted by email
    to make the result independent of the input file layout and the Spark cluster.
    """
    stat_exprs = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    num_rows, *stats = customers.agg(count("*"), *stat_exprs).first()
    scaled = [
        (col(name) - mean) / stddev if has_variance and stddev else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    ]
    partitioned = customers.repartition(
        max(_MIN_PARTITIONS, num_rows // _ROWS_PER_PARTITION), "email"
    )
    return materialise(
        partitioned.sortWithinPartitions("email").select(
            "email", array(*scaled).alias("point")
        )
    )


def _fill_empty_segments(
    points: DataFrame, centroids: Sequence[Point], num_segments: int
) -> tuple[DataFrame, list[Point]]:
    """Assign points to their nearest centroid and return them with the mean of each segment.

    K-means can leave a segment empty. In that case, its centroid is reseeded at the farthest outlier
    among the segments with more than one distinct point.
    """
    mean = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))
    outlier = when(
        F.min("point") != F.max("point"), F.max(struct("from_centre", "point"))
    )
    while True:
        assigned = _assign_nearest_centroid(points, centroids)
        # Safe to collect: one row per segment.
        segment_stats = sorted(
            assigned.groupBy("segment")
            .agg(*alias_columns(mean=mean, outlier=outlier))
            .collect()
        )
        outliers = (
            [row.outlier for row in segment_stats if row.outlier]
            if len(segment_stats) < num_segments
            else []
        )
        if len(segment_stats) == len(centroids) and not outliers:
            return assigned, [row.mean for row in segment_stats]
        centroids = [centroids[row.segment] for row in segment_stats] + (
            [max(outliers).point] if outliers else []
        )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add the nearest centroid's index as ``segment`` and the squared distance to it as ``from_centre``."""
    candidates = (
        alias_columns(
            from_centre=_squared_distance(typed_literal(centroid, "array<double>")),
            segment=lit(segment),
        )
        for segment, centroid in enumerate(centroids)
    )
    nearest = array_min(array(*map(struct, candidates)))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _squared_distance(centroid: Column) -> Column:
    return sum(
        F.pow(col("point")[axis] - centroid[axis], 2) for axis in range(len(FEATURES))
    )
