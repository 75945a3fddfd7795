"""Predict report purchase propensity for recent assessment takers, using a model trained on earlier takers."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from martwright.functions.dates import day_start, whole_hours
from martwright.functions.personality import COGNITIVE_FUNCTIONS
from martwright.marts.assessment import (
    RETAKE_GAP,
    cluster_measures,
    fct_assessment_conversion,
    filter_public_submissions,
)
from martwright.operators.gaps import cluster_by_gap
from martwright.operators.measures import Measure, row_count
from martwright.settings import DEFAULTS, Settings
from martwright.sources.scratch import materialise
from martwright.staging.audience import CLARITY_SCORES, stg_submissions

TRAINING_CUTOFF = date(2025, 7, 1)
MAX_SCORE = 100


def build_cluster_features(
    submissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build numeric ``features`` for each person, using only the submissions in their latest cluster.

    The features are the mean scores, personality type indicators, the share of each form after the
    first, the log submission count and the log duration in hours. A missing score is imputed with
    the mean of the other scores.
    """
    measures = cluster_measures()
    for score in CLARITY_SCORES:
        is_valid = col(score).between(0, MAX_SCORE)
        measures[f"{score}_sum"] = Measure(
            F.sum, when(is_valid, col(score)).otherwise(0.0)
        )
        measures[f"{score}_count"] = row_count(is_valid)
    forms = {f"form_{index}": form for index, form in enumerate(settings.forms[1:])}
    measures |= {
        name: row_count(col("submission_source") == form)
        for name, form in forms.items()
    }
    clusters = cluster_by_gap(
        filter_public_submissions(submissions, settings),
        "email",
        "submitted_at",
        RETAKE_GAP,
        measures,
    )

    personality_type = col("last.personality_type")
    is_known_type = personality_type.isin(*COGNITIVE_FUNCTIONS)
    type_flags = [
        is_known_type,
        *(is_known_type & personality_type.contains(letter) for letter in "INFJ"),
    ]
    features = array(
        *(
            coalesce(
                _mean_score(score), _mean_score(*CLARITY_SCORES), lit(MAX_SCORE / 2)
            )
            for score in CLARITY_SCORES
        ),
        *(when(flag, 1.0).otherwise(0.0) for flag in type_flags),
        *(col(name) / col("submission_count") for name in forms),
        log("submission_count"),
        log1p(whole_hours("started_at", "ended_at")),
    )
    return clusters.filter("is_latest").select("email", features.alias("features"))


def score_takers(
    conversions: DataFrame, features: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on takers before ``training_cutoff`` and score those on or after it.

    Falls back to the Laplace-smoothed conversion rate unless the training set contains both classes.
    """
    examples = materialise(
        conversions.filter(~col("superseded"))
        .join(features, "email")
        .withColumn(
            "is_training", col("last_submitted_at") < day_start(training_cutoff)
        )
        .select(
            "submission_id",
            "email",
            "converted",
            "is_training",
            array_to_vector("features").alias("features"),
        )
    )
    training_set = examples.filter("is_training")
    scoring_set = examples.filter(~col("is_training"))
    num_examples, num_converted = training_set.agg(
        F.count("*"), count_if("converted")
    ).first()
    if 0 < num_converted < num_examples:
        # Regularisation weakens as the training set grows, like a fixed prior on the coefficients.
        regression = LogisticRegression(
            regParam=10 / num_examples, maxIter=50, tol=1e-5
        )
        model = regression.fit(
            training_set.withColumn("label", col("converted").cast("double"))
        )
        scoring_set = model.transform(scoring_set)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((num_converted + 1) / (num_examples + 2))
    # Round to six decimals to hide floating-point differences caused by summation order.
    return scoring_set.select(
        "submission_id",
        "email",
        "converted",
        F.round(probability, 6).alias("probability"),
    )


def conversion_propensity(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each recent taker's probability of buying the matching report, with the actual outcome."""
    features = build_cluster_features(
        stg_submissions(spark, landing_dir, settings), settings
    )
    return score_takers(
        fct_assessment_conversion(spark, landing_dir, settings), features
    )


def _mean_score(*scores: str) -> Column:
    total, count = (
        sum(col(f"{score}_{suffix}") for score in scores) for suffix in ("sum", "count")
    )
    return try_divide(total, count)
