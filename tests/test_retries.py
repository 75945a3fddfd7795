"""Verify that query results are unchanged when intermediate data is lost, as on executor failure."""

import pytest

from martwright.catalogue import discover_queries
from martwright.statements import build_standalone_sql
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and unpersist all cached RDDs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "fct_assessment_conversion",
        "category_performance",
        "discover_channel_videos",
        "identity_stitching",
    ],
)
def test_result_is_recomputed_from_feeds_and_checkpoints_after_executor_loss(
    spark, awkward, name
):
    result_df = discover_queries()[name](spark, awkward)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward, build_standalone_sql(name))
