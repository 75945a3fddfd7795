"""Tests for building, rebuilding and refreshing the persisted warehouse."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error

from martwright import Settings
from martwright.plans.build import (
    build_marts,
    build_warehouse,
    read_months,
    rebuild_downstream,
)
from martwright.plans.documentation import document_marts
from martwright.plans.models import (
    DATED_MARTS,
    MARTS,
    MODELS,
    STAGING,
    find_downstream_marts,
)
from martwright.plans.refresh import daily_refresh
from martwright.plans.warehouse import warehouse_from_landing, warehouse_from_raw_tables
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore
from martwright.statements import build_standalone_sql
from tests.awkward_feeds import generate_edge_case_feeds
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.feeds import write_feeds
from tests.stopping import stopped_at_publication

VIDEO_DOWNSTREAM_MODELS = [
    "dim_videos",
    "fct_video_daily",
    "fct_video_calendar",
    "fct_monthly_watch_hours",
    "fct_video_quarters",
    "fct_decay_curve",
    "fct_content_calendar",
]


def test_models_are_in_topological_order():
    model_names = list(MODELS)
    for index, model in enumerate(MODELS.values()):
        assert not set(model.inputs) & set(model_names[index:])


def test_finds_marts_downstream_of_mart_view_and_source():
    assert (
        find_downstream_marts(["dim_videos"])
        == find_downstream_marts(["video_playlists"])
        == VIDEO_DOWNSTREAM_MODELS
    )
    assert find_downstream_marts(["stg_posts"]) == [
        "dim_blog_posts",
        "fct_content_calendar",
        "fct_blog_performance",
    ]
    with pytest.raises(ValueError, match="dim_vidoes"):
        find_downstream_marts(["dim_vidoes"])


def test_build_materializes_all_marts_and_registers_staging_views(
    spark, awkward, store
):
    build_warehouse(spark, awkward, store.root)
    assert store.tables() == sorted(MARTS)
    for name in MARTS:
        assert_matches_sql(store[name], awkward, build_standalone_sql(name))
    assert all(
        spark.catalog.tableExists(view) and not spark.catalog.isCached(view)
        for view in STAGING
    )

    for mart, date_col in DATED_MARTS.items():
        month = store.shards(mart)[0]
        month_df = read_months(store, mart, month, month)
        assert all(f"={month}/" in file for file in month_df.inputFiles())
        assert (
            collect_sorted_rows(month_df)
            == collect_sorted_rows(
                store[mart].filter(col(date_col).cast("string").startswith(month))
            )
            != []
        )

    data_dictionary_df = document_marts(spark, awkward, store.root)
    assert_rows_equal(
        data_dictionary_df.filter(
            "column_name = 'video_id' OR mart = 'fct_assessment_conversion' AND position = 1"
        ).drop("mart_description", "description"),
        [
            ("dim_videos", "video_id", 1, "string", "not_null,unique", ""),
            (
                "fct_video_daily",
                "video_id",
                2,
                "string",
                "not_null,relationships",
                "dim_videos",
            ),
            ("fct_video_calendar", "video_id", 2, "string", "", "dim_videos"),
            (
                "fct_video_quarters",
                "video_id",
                1,
                "string",
                "not_null,relationships",
                "dim_videos",
            ),
            (
                "fct_assessment_conversion",
                "submission_id",
                1,
                "string",
                "not_null,unique",
                "fct_assessment_takers,fct_revenue",
            ),
        ],
    )


def test_rebuild_rewrites_only_downstream_marts(spark, awkward, store):
    stale_warehouse = warehouse_from_landing(spark, awkward)
    stale_warehouse["video_playlists"] = stale_warehouse["video_playlists"].filter(
        lit(False)
    )
    build_marts(stale_warehouse, store)
    files_before = {name: store[name].inputFiles() for name in MARTS}

    report = {
        row.mart: row
        for row in rebuild_downstream(
            warehouse_from_landing(spark, awkward), store, "dim_videos"
        ).collect()
    }
    assert [
        name for name in MARTS if store[name].inputFiles() != files_before[name]
    ] == VIDEO_DOWNSTREAM_MODELS
    assert [name for name in MARTS if report[name].rebuilt] == VIDEO_DOWNSTREAM_MODELS
    assert (
        0
        == report["fct_decay_curve"].rows_before
        < report["fct_decay_curve"].rows_after
    )
    for name in VIDEO_DOWNSTREAM_MODELS:
        assert_matches_sql(store[name], awkward, build_standalone_sql(name))


def test_failed_mart_blocks_only_downstream_marts(spark, awkward, store):
    warehouse = warehouse_from_landing(spark, awkward)
    warehouse["posts"] = warehouse["posts"].withColumn(
        "slug", raise_error(lit("bad slug")).cast("string")
    )
    with pytest.raises(Exception, match="bad slug"):
        build_marts(
            warehouse,
            store,
            ["dim_blog_posts", "dim_campaigns", "fct_blog_performance"],
        )
    assert store.tables() == ["dim_campaigns"]


def test_run_day_determines_complete_quarters(spark, awkward):
    quarters_df = warehouse_from_landing(
        spark, awkward, Settings(run_day=date(2020, 4, 30))
    )["fct_video_quarters"]
    assert_rows_equal(
        quarters_df.filter("is_complete_quarter").select("quarter_number").distinct(),
        [(1,)],
    )


def test_refresh_recovers_after_two_interruptions(spark, awkward, tmp_path):
    raw_store, mart_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("raw", "marts")
    )
    for commit_number in (5, 18):
        with stopped_at_publication(commit_number):
            daily_refresh(spark, awkward, raw_store.root, mart_store.root)
    assert 0 < len(mart_store.tables()) < len(MARTS)
    stages = daily_refresh(spark, awkward, raw_store.root, mart_store.root).collect()

    assert len(stages) == 24
    with connect_duckdb(awkward) as conn:
        for stage in (stage for stage in stages if stage.layer == "raw"):
            assert stage.row_count == len(
                conn.sql(build_standalone_sql(stage.stage)).fetchall()
            ), stage
        conn.sql(
            f"CREATE TABLE merged AS {build_standalone_sql('ingest_video_metrics')}"
        )
        conn.sql("CREATE OR REPLACE VIEW video_daily AS FROM merged")
        for stage in (stage for stage in stages if stage.layer == "mart"):
            expected_rows = conn.sql(build_standalone_sql(stage.stage)).fetchall()
            assert stage.row_count == len(expected_rows), stage
            assert_rows_equal(mart_store[stage.stage], expected_rows)
    activity_df = warehouse_from_raw_tables(
        raw_store, read_feed(spark, awkward, "web_events")
    )["stg_email_activity"]
    assert_matches_sql(activity_df, awkward, build_standalone_sql("stg_email_activity"))


def test_failed_load_aborts_refresh_before_building_marts(spark, tmp_path):
    feeds = {
        name: rows
        for name, rows in generate_edge_case_feeds().items()
        if name != "charges"
    }
    raw_store, mart_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("raw", "marts")
    )
    with pytest.raises(Exception, match="charges.parquet"):
        daily_refresh(
            spark,
            write_feeds(tmp_path / "landing", **feeds),
            raw_store.root,
            mart_store.root,
        )
    assert "posts" in raw_store and "charges" not in raw_store
    assert mart_store.tables() == []
