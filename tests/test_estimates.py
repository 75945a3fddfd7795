"""Compare sketch estimates with exact results and evaluate ML models on holdout data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.analytics.decay import approx_decay_curve
from martwright.analytics.web import approx_post_visitors
from martwright.learning.forecast import channel_watch_forecast, forecast_watch_hours
from martwright.learning.propensity import (
    build_cluster_features,
    conversion_propensity,
    score_takers,
)
from martwright.learning.segments import FEATURES, audience_segments, segment_customers
from martwright.marts.assessment import fct_assessment_conversion
from martwright.marts.audience import dim_customers
from martwright.marts.video import dim_videos
from martwright.staging.audience import stg_submissions
from martwright.staging.video import stg_video_daily
from martwright.statements import build_standalone_sql
from tests.comparing import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.feeds import create_df


def query_model(landing, model, sql_template):
    with connect_duckdb(landing) as connection:
        return connection.sql(
            sql_template.format(f"({build_standalone_sql(model)})")
        ).fetchall()


@pytest.fixture(params=["large_sample", "awkward"])
def landing(request):
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_tolerance(spark, landing):
    exact = {
        row[:2]: row[2:]
        for row in query_model(landing, "exact_post_visitors", "FROM {}")
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_post_visitors(spark, landing))
    }
    assert {key: views for key, (views, _) in estimates.items()} == {
        key: views for key, (views, _) in exact.items()
    }
    errors = [
        (abs(estimates[key][1] - visitors), visitors)
        for key, (_, visitors) in exact.items()
    ]
    assert all(
        error <= (max(0.05 * visitors, 2) if visitors else 0)
        for error, visitors in errors
    )


def test_approximate_quartile_rank_error_is_within_one_percent(spark, landing):
    sql_template = "SELECT content_type, quarter_number, list_sort(list(hours_so_far)) FROM {} GROUP BY ALL"
    exact = {
        row[:2]: row[2]
        for row in query_model(landing, "finished_quarters", sql_template)
        if len(row[2]) >= 10
    }
    curve = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_decay_curve(spark, landing))
    }
    assert exact and curve.keys() == exact.keys()
    for key, (size, *quartiles) in curve.items():
        assert size == len(exact[key]) and quartiles == sorted(quartiles)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = math.floor((quantile - 0.01) * size) - 1
            max_rank = math.ceil((quantile + 0.01) * size)
            assert exact[key][min_rank] - 1e-6 <= value <= exact[key][max_rank] + 1e-6


def assert_good_segments(segments_df, customers):
    features = {
        email: values
        for email, *values in customers
        if None not in values and np.isfinite(values).all()
    }
    emails, segments, distances = zip(*collect_sorted_rows(segments_df))
    expected_segments = range(min(5, len(set(map(tuple, features.values())))))
    assert sorted(emails) == sorted(features) and set(segments) == set(
        expected_segments
    )

    points, segments = np.array([features[email] for email in emails]), np.array(
        segments
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in expected_segments]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[segments], axis=1), abs=1e-9
    )
    nearest_segments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == segments).mean() >= 0.95
    assert np.square(distances).mean() <= 3


def test_segments_are_compact_and_report_distance_to_centroid(spark, landing):
    customers = query_model(
        landing, "dim_customers", f"SELECT email, {', '.join(FEATURES)} FROM {{}}"
    )
    assert_good_segments(audience_segments(spark, landing), customers)


def test_segments_are_independent_of_partitioning(spark, sample):
    customers = dim_customers(spark, sample)
    assert_rows_equal(
        segment_customers(customers.repartition(7)),
        collect_sorted_rows(segment_customers(customers)),
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 12])
def test_segmentation_handles_few_distinct_points_with_many_duplicates(
    spark, distinct_points
):
    rates = (
        [0.0] * 200
        + [3.0**-exponent for exponent in range(1, distinct_points)]
        + [float("nan"), float("inf"), None]
    )
    customers = [(str(i), *[rate] * 5, 0.1) for i, rate in enumerate(rates)]
    schema = "email string, " + ", ".join(f"{name} double" for name in FEATURES)
    assert_good_segments(
        segment_customers(create_df(spark, schema, customers)), customers
    )


def test_propensity_beats_base_rate_on_holdout_set(spark, large_sample):
    sql_fragment = "FROM {} WHERE NOT superseded AND last_submitted_at"
    ((base_rate,),) = query_model(
        large_sample,
        "fct_assessment_conversion",
        f"SELECT avg(converted::INT) {sql_fragment} < '2025-07-01'",
    )
    holdout_sql = (
        f"SELECT submission_id, email, converted {sql_fragment} >= '2025-07-01'"
    )
    predictions = conversion_propensity(spark, large_sample)
    assert_rows_equal(
        predictions.drop("probability"),
        query_model(large_sample, "fct_assessment_conversion", holdout_sql),
    )

    labels, probabilities = map(
        np.array, zip(*predictions.select("converted", "probability").collect())
    )

    def log_loss(predicted):
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.68
    assert log_loss(probabilities) <= 0.96 * log_loss(base_rate)


def test_propensity_ranks_converters_higher_on_small_sample(spark, sample):
    predictions = (
        conversion_propensity(spark, sample)
        .select("converted", "probability")
        .collect()
    )
    labels, probabilities = map(np.array, zip(*predictions))
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.6


def test_propensity_ignores_holdout_labels(spark, sample):
    conversions = fct_assessment_conversion(spark, sample)
    features = build_cluster_features(stg_submissions(spark, sample))
    flipped_conversions = conversions.withColumn(
        "converted", col("converted") != (col("last_submitted_at") >= "2025-07-01")
    )
    expected = collect_sorted_rows(
        score_takers(conversions, features).drop("converted")
    )
    assert_rows_equal(
        score_takers(flipped_conversions.repartition(3), features).drop("converted"),
        expected,
    )


@pytest.mark.parametrize(
    "trained_until", [date(2000, 1, 1), date(2025, 7, 1), date(2026, 3, 29)]
)
def test_propensity_returns_valid_probabilities_with_insufficient_training_data(
    spark, awkward, trained_until
):
    features = build_cluster_features(stg_submissions(spark, awkward))
    predictions = score_takers(
        fct_assessment_conversion(spark, awkward), features, trained_until
    ).collect()
    assert predictions and all(0 <= row.probability <= 1 for row in predictions)


def test_forecast_is_within_tolerance_on_holdout_months(spark, large_sample):
    with connect_duckdb(large_sample) as connection:
        videos_sql = f"FROM ({build_standalone_sql('dim_videos')}) WHERE publish_date < '2026-02-01'"
        expected = connection.sql(
            f"""SELECT strftime(date, '%Y-%m'), (SELECT count(*) {videos_sql}), sum(watch_hours)
            FROM ({build_standalone_sql("stg_video_daily")}) SEMI JOIN ({videos_sql}) USING (video_id)
            WHERE date BETWEEN '2026-05-01' AND '2026-09-30' GROUP BY 1"""
        ).fetchall()
    forecast = channel_watch_forecast(spark, large_sample)
    assert_rows_equal(forecast.drop("forecast_hours"), expected)
    monthly_rows = forecast.collect()
    assert sum(
        abs(row.forecast_hours - row.actual_hours) for row in monthly_rows
    ) <= 0.12 * sum(row[2] for row in expected)


def test_forecast_does_not_train_on_holdout_months(spark, awkward):
    videos = dim_videos(spark, awkward)
    daily_metrics = stg_video_daily(spark, awkward)
    expected = collect_sorted_rows(
        forecast_watch_hours(videos, daily_metrics).drop("actual_hours")
    )
    assert all(0 < hours < math.inf for _, _, hours in expected)
    assert_rows_equal(
        forecast_watch_hours(videos, daily_metrics.filter("date < '2026-05-01'")).drop(
            "actual_hours"
        ),
        expected,
    )
