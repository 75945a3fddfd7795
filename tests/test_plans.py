"""Tests for the physical plan properties that determine job performance at scale."""

import inspect
import re

import pytest

from martwright.session import run_concurrently
from martwright.sources.store import Transaction
from tests.queries import QUERIES

# These queries iterate or write tables, so their final plan shows little of the work they do.
QUERIES_WITH_TARGET = {
    name
    for name, query in QUERIES.items()
    if "target" in inspect.signature(query).parameters
}
MULTI_STEP_QUERIES = {
    "audience_segments",
    "conversion_propensity",
    "daily_refresh",
    "identity_stitching",
    *QUERIES_WITH_TARGET,
}

UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|Python|Pandas|Limit|\bpercentile\(|collect_list"
)

# These queries end in a global aggregate or window over a few rows: one per month, quarter or data test.
SINGLE_PARTITION_QUERIES = {
    "channel_watch_forecast",
    "cumulative_watch_hours",
    "empty_load_guard",
    "late_stage_decay_rate",
    "mart_key_tests",
    "source_data_tests",
}


def explain(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plan of every DataFrame checkpointed or written during the test."""
    df_class, captured = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    write = Transaction._write
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured.append(explain(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda *args: captured.append(explain(args[2])) or write(*args),
    )
    return captured


@pytest.fixture
def plan_of(spark, sample, configure, monkeypatch):
    """Return a function that gets a query's full plan, with auto-broadcast and checkpointing disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    return lambda name: explain(QUERIES[name](spark, sample))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - MULTI_STEP_QUERIES))
def test_plan_has_no_unscalable_operators_or_unexpected_single_partition(
    plan_of, side_by_side, name
):
    def check_plan(name):
        plan = plan_of(name)
        assert "Scan parquet" in plan
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
        assert ("SinglePartition" in plan) == (name in SINGLE_PARTITION_QUERIES)

    side_by_side(check_plan)


def test_load_stream_and_publish_plans_have_no_unscalable_operators(
    spark, awkward, as_on_a_cluster, plans
):
    names = [
        name
        for name in QUERIES_WITH_TARGET
        if name.startswith(("ingest", "load", "embed", "snapshot", "stream", "publish"))
    ]
    run_concurrently(spark, lambda name: QUERIES[name](spark, awkward), names)
    assert len(plans) > 3 * len(names)
    assert not [
        plan
        for plan in plans
        if re.search(f"{UNSCALABLE_PLAN_PATTERN}|SinglePartition", plan)
    ]


def test_assessment_takers_are_aggregated_once_per_email(plan_of):
    plan = plan_of("fct_assessment_takers")
    assert len(re.findall(r"\) Exchange", plan)) < 10 and "Window" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("stg_charges", "GreaterThanOrEqual(created,1640995200)"),
        ("stg_order_lines", "In(status, [completed,processing])"),
        ("fct_blog_performance", "EqualTo(event_name,page_view)"),
        ("fct_channel_daily", "EqualTo(feed,channel_report)"),
        ("plan_fetch_chunks", "LessThanOrEqual(date,2026-10-30)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("fct_assessment_conversion", ["estimated_revenue", "results_url"]),
        ("fct_blog_performance", ["content", "int_value", "user_pseudo_id"]),
        ("fct_monthly_watch_hours", ["views", "description"]),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan_of(name)))
    assert read_schemas and not [column for column in unread if column in read_schemas]


def test_report_body_is_validated_once_and_each_entry_is_parsed_once(plan_of):
    validation_expr, entries_expr, values_expr = re.findall(
        r"from_json\(.*", plan_of("fct_channel_daily")
    )
    assert (
        "xxhash64" in validation_expr
        and "rows" in entries_expr
        and "entry" in values_expr
    )


@pytest.mark.parametrize(
    "name", ["ingest_channel_daily", "ingest_podcast_episodes", "stg_episodes"]
)
def test_api_responses_are_scanned_once(spark, awkward, plans, name):
    plans.append(explain(QUERIES[name](spark, awkward)))
    assert "".join(plans).count("api_responses.parquet") == 1
