"""Warehouse lineage: every model with its build function and upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.marts.assessment import attribute_conversions, profile_takers
from martwright.marts.audience import campaign_dimension, unify_customers
from martwright.marts.cohorts import decay_curve, video_quarters
from martwright.marts.content import blog_performance, content_calendar
from martwright.marts.revenue import unify_revenue
from martwright.marts.video import (
    classify_videos,
    label_video_days,
    monthly_watch_hours,
    video_calendar,
)
from martwright.staging.audience import (
    stage_campaigns,
    stage_email_activity,
    stage_members,
    stage_submissions,
)
from martwright.staging.commerce import stage_charges, stage_order_lines
from martwright.staging.content import stage_episodes, stage_page_views, stage_posts
from martwright.staging.video import (
    stage_channel_daily,
    stage_video_daily,
    stage_video_metadata,
    stage_video_playlists,
)


class Model(NamedTuple):
    """A model definition. ``build`` receives the ``inputs`` in order, then the settings if ``with_settings``."""

    build: Callable[..., DataFrame]
    inputs: list[str]
    with_settings: bool = False


def _identity(rows: DataFrame) -> DataFrame:
    return rows


STAGING = {
    "stg_page_views": Model(stage_page_views, ["web_events"]),
    "stg_submissions": Model(stage_submissions, ["submissions"]),
    "stg_members": Model(stage_members, ["members"]),
    "stg_campaigns": Model(stage_campaigns, ["campaigns"]),
    "stg_email_activity": Model(stage_email_activity, ["email_activity"]),
    "stg_charges": Model(stage_charges, ["charges"]),
    "stg_order_lines": Model(stage_order_lines, ["shop_orders"]),
    "stg_posts": Model(stage_posts, ["posts"]),
    "stg_episodes": Model(stage_episodes, ["episodes"], with_settings=True),
    "stg_video_daily": Model(stage_video_daily, ["video_daily"]),
    "stg_channel_daily": Model(stage_channel_daily, ["channel_daily"]),
    "stg_video_metadata": Model(stage_video_metadata, ["video_metadata"]),
    "stg_video_playlists": Model(stage_video_playlists, ["video_playlists"]),
}

# In dependency order: each mart is listed after all of its upstream marts.
MARTS = {
    "dim_videos": Model(
        classify_videos,
        ["stg_video_metadata", "stg_video_playlists"],
        with_settings=True,
    ),
    "dim_blog_posts": Model(_identity, ["stg_posts"]),
    "dim_campaigns": Model(campaign_dimension, ["stg_campaigns"]),
    "dim_customers": Model(
        unify_customers,
        ["stg_members", "stg_submissions", "stg_order_lines", "stg_charges"],
    ),
    "fct_revenue": Model(
        unify_revenue,
        ["stg_charges", "stg_order_lines", "stg_video_daily"],
        with_settings=True,
    ),
    "fct_assessment_takers": Model(
        profile_takers, ["stg_submissions", "fct_revenue"], with_settings=True
    ),
    "fct_assessment_conversion": Model(
        attribute_conversions,
        ["fct_assessment_takers", "fct_revenue"],
        with_settings=True,
    ),
    "fct_video_daily": Model(label_video_days, ["stg_video_daily", "dim_videos"]),
    "fct_video_calendar": Model(video_calendar, ["stg_video_daily", "dim_videos"]),
    "fct_channel_daily": Model(_identity, ["stg_channel_daily"]),
    "fct_monthly_watch_hours": Model(monthly_watch_hours, ["fct_video_daily"]),
    "fct_video_quarters": Model(
        video_quarters, ["stg_video_daily", "dim_videos"], with_settings=True
    ),
    "fct_decay_curve": Model(
        decay_curve, ["fct_video_quarters", "dim_videos"], with_settings=True
    ),
    "fct_content_calendar": Model(
        content_calendar, ["dim_videos", "dim_blog_posts", "stg_episodes"]
    ),
    "fct_blog_performance": Model(
        blog_performance, ["stg_page_views", "dim_blog_posts"]
    ),
}

# Fact tables that grow with time and traffic are sharded by month on the given column.
DATED_MARTS = {
    "fct_revenue": "created_at",
    "fct_video_daily": "date",
    "fct_video_calendar": "date",
    "fct_blog_performance": "date",
}

MODELS = STAGING | MARTS


def find_downstream_marts(selected: Iterable[str]) -> list[str]:
    """Return the selected marts and all marts that transitively depend on a selected model or source."""
    affected = set(selected)
    unknown = (
        affected
        - MODELS.keys()
        - {source for model in STAGING.values() for source in model.inputs}
    )
    if unknown:
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    for name, model in MODELS.items():
        if affected.intersection(model.inputs):
            affected.add(name)
    return [name for name in MARTS if name in affected]
