"""Data quality check suites for the raw sources and the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from martwright.marts.content import PLATFORMS
from martwright.marts.revenue import COURSES, SHOP, VIDEO
from martwright.marts.video import EXERCISE, OTHER
from martwright.operators.nested import flatten
from martwright.operators.unions import union_by_name
from martwright.plans.warehouse import warehouse_from_landing
from martwright.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    get_failing_rows,
    run_checks,
    store_failures,
    read_stored_results,
)
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import Tables, TableStore, open_store


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [Check(table, column, NOT_NULL) for column in columns]


def _primary_key_checks(table: str, key: str, *not_null_columns: str) -> list[Check]:
    return [Check(table, key, UNIQUE), *_not_null_checks(table, key, *not_null_columns)]


def _video_foreign_key_check(table: str) -> Check:
    """Build a check that stores orphaned facts for review. It only warns, as deleted videos still have metrics."""
    return Check(
        table,
        "video_id",
        RELATIONSHIPS,
        parent="dim_videos",
        severity="warn",
        store_failures=True,
    )


SOURCE_CHECKS = [
    *_not_null_checks("video_daily", "video_id"),
    *_primary_key_checks("members", "email_address"),
    *_primary_key_checks("campaigns", "id"),
    *_not_null_checks("shop_orders", "billing__email"),
    *_primary_key_checks("submissions", "id"),
]

KEY_CHECKS = [
    *_primary_key_checks(
        "dim_videos", "video_id", "title", "publish_date", "content_type"
    ),
    *_primary_key_checks("dim_blog_posts", "post_id", "slug", "title"),
    *_primary_key_checks("dim_campaigns", "campaign_id"),
    *_primary_key_checks("dim_customers", "email"),
    *_primary_key_checks(
        "fct_assessment_takers", "submission_id", "email", "submitted_at"
    ),
    *_primary_key_checks(
        "fct_assessment_conversion", "submission_id", "email", "submitted_at"
    ),
    *_not_null_checks(
        "fct_assessment_conversion", "superseded", "conversion_type", "converted"
    ),
    *_primary_key_checks("fct_revenue", "transaction_id", "amount", "created_at"),
    *_not_null_checks("fct_video_quarters", "video_id", "quarter_number"),
    *_primary_key_checks("fct_channel_daily", "date"),
    *_not_null_checks("fct_video_daily", "date", "video_id"),
    *_not_null_checks(
        "fct_monthly_watch_hours", "year_month", "year_month_sort", "content_type"
    ),
    *_primary_key_checks("fct_decay_curve", "quarter_number", "n_videos"),
    *_primary_key_checks(
        "fct_content_calendar", "content_id", "published_at", "content_type", "platform"
    ),
    *_not_null_checks("fct_blog_performance", "date"),
]


def value_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return the accepted-values and relationship checks for the marts. A charge with an unknown platform fails."""
    accepted_values = {
        ("dim_videos", "content_type"): (EXERCISE, OTHER),
        ("fct_video_daily", "content_type"): (EXERCISE, OTHER),
        ("fct_monthly_watch_hours", "content_type"): (EXERCISE, OTHER),
        ("fct_assessment_takers", "submission_source"): settings.forms,
        ("fct_assessment_conversion", "conversion_type"): (
            "immediate",
            "delayed",
            "superseded",
            "non_converter",
        ),
        ("fct_revenue", "platform"): (SHOP, COURSES, VIDEO),
        ("fct_content_calendar", "content_type"): tuple(PLATFORMS),
    }
    return [
        *(
            Check(table, column, ACCEPTED_VALUES, values)
            for (table, column), values in accepted_values.items()
        ),
        _video_foreign_key_check("fct_video_quarters"),
        _video_foreign_key_check("fct_video_daily"),
        Check(
            "fct_blog_performance", "post_id", RELATIONSHIPS, parent="dim_blog_posts"
        ),
    ]


def check_marts(
    spark: SparkSession,
    marts: Tables,
    checks: Sequence[Check],
    failure_store: TableStore | None = None,
) -> DataFrame:
    """Run the checks and return one row per check with its ``mart``, ``failures`` and ``status``.

    If ``failure_store`` is given, checks with ``store_failures`` set write their failing rows to it.
    """
    stored_checks = [
        check for check in checks if check.store_failures and failure_store is not None
    ]
    results = []
    if stored_checks:
        store_failures(marts, stored_checks, failure_store)
        results.append(read_stored_results(stored_checks, failure_store))
    if remaining_checks := [check for check in checks if check not in stored_checks]:
        results.append(run_checks(spark, marts, remaining_checks).drop("rows_tested"))
    return union_by_name(results).withColumnRenamed("table_name", "mart")


def source_data_tests(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the landed feeds before downstream models are built. Only the first form's submissions are checked."""
    sources = {
        table: flatten(read_feed(spark, landing, table))
        for table in {check.table for check in SOURCE_CHECKS}
    }
    sources["submissions"] = sources["submissions"].filter(
        col("form") == settings.forms[0]
    )
    return run_checks(spark, sources, SOURCE_CHECKS)


def mart_key_tests(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the not-null and uniqueness checks on the marts built from the landed feeds."""
    marts = warehouse_from_landing(spark, landing, settings)
    with marts.sharing_staging(
        {check.table for check in KEY_CHECKS}, also=["dim_videos"]
    ):
        return check_marts(spark, marts, KEY_CHECKS)


def mart_value_tests(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the accepted-values and relationship checks on the marts, and store orphaned video facts."""
    marts = warehouse_from_landing(spark, landing, settings)
    checks = value_checks(settings)
    with marts.sharing_staging({check.table for check in checks}, also=["dim_videos"]):
        return check_marts(spark, marts, checks, open_store(spark, target))


def stored_orphan_failures(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store and return orphaned daily video facts. A video found in a playlist was missed by a load, not deleted."""
    marts = warehouse_from_landing(spark, landing, settings)
    check = _video_foreign_key_check("fct_video_daily")
    playlist_videos = (
        marts["stg_video_playlists"]
        .select("video_id", lit(True).alias("listed"))
        .distinct()
    )
    orphans = (
        get_failing_rows(marts, check)
        .join(playlist_videos, "video_id", "left")
        .withColumns(
            {"in_playlist": isnotnull("listed"), "severity": lit(check.severity)}
        )
        .select("video_id", "date", "views", "watch_hours", "in_playlist", "severity")
    )
    store = open_store(spark, target)
    store.replace({"orphan_video_days": orphans})
    return store["orphan_video_days"]
