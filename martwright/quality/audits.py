"""Data quality audits for landed feeds: empty loads, bad API responses, date gaps and unreliable event parameters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    lead,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.dates import iso_date, utc_date
from martwright.functions.json_text import is_whole_json, json_list_size
from martwright.ingest import channel
from martwright.ingest.responses import classify_error, is_successful
from martwright.operators.joins import with_group_measures
from martwright.operators.measures import Measure
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import open_store

MIN_GAP_DAYS = 7


def audit_daily_pulls(
    video_metrics: DataFrame, channel_rows: DataFrame, run_day: date
) -> DataFrame:
    """Count video and channel rows loaded per day since the first load; a day fails if either count is zero."""
    video_loads = video_metrics.select(
        alias_columns(load_day=utc_date("loaded_at"), video_rows=lit(1))
    )
    channel_loads = channel_rows.select(
        alias_columns(load_day=utc_date("loaded_at"), channel_rows=lit(1))
    )
    counts = (
        union_by_name([video_loads, channel_loads])
        .groupBy("load_day")
        .agg(
            *alias_columns(
                video_rows=count("video_rows"), channel_rows=count("channel_rows")
            )
        )
    )
    date_spine = (
        video_metrics.agg(
            datediff(lit(run_day), utc_date(F.min("loaded_at"))).alias("span")
        )
        .filter(col("span") >= 0)
        .select(explode(sequence(lit(0), "span")).alias("days_ago"))
        .select(date_sub(lit(run_day), "days_ago").alias("load_day"))
    )
    status = when(least("video_rows", "channel_rows") > 0, "ok").otherwise("failed")
    return (
        date_spine.join(counts, "load_day", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``kind`` (failed, unreadable or usable) and, for usable responses, the ``entries`` count."""
    is_report = col("feed") == channel.FEED
    entry_count = when(is_report, json_list_size("body", "rows")).otherwise(
        json_list_size("body", "items")
    )
    with_counts = responses.withColumn(
        "entries", when(is_successful() & is_whole_json("body"), entry_count)
    )
    return with_counts.withColumn(
        "kind", when(isnotnull("entries"), "usable").otherwise(classify_error())
    )


def find_metric_gaps(
    video_metrics: DataFrame, last_day: date, min_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days between each video's first day and ``last_day``."""
    days = (
        video_metrics.select("video_id", iso_date("date").alias("day"))
        .filter(col("day") <= last_day)
        .distinct()
    )
    video_window = Window.partitionBy("video_id").orderBy("day")
    return (
        days.withColumn(
            "next_day",
            coalesce(lead("day").over(video_window), lit(last_day + timedelta(days=1))),
        )
        .select(
            "video_id",
            *alias_columns(
                gap_start=date_add("day", 1),
                gap_end=date_sub("next_day", 1),
                missing_days=datediff("next_day", "day") - 1,
                is_open=col("next_day") > last_day,
            ),
        )
        .filter(col("missing_days") >= min_days)
    )


def profile_event_parameters(events: DataFrame) -> DataFrame:
    """Count how often each parameter is present, missing, duplicated, a string or an integer, per event name.

    Events have no unique key to group by. Instead, each parameter array is sorted so that duplicate keys
    are adjacent, and the preceding entries identify a key's first and second occurrence within an event.
    """
    key, position = col("param_key"), col("place")
    matches_lag_1, matches_lag_2 = (
        key.eqNullSafe(get("sorted", position - offset)["key"]) for offset in (1, 2)
    )
    param_counts = (
        events.withColumn("sorted", sort_array("event_params"))
        .select(
            "event_name", "sorted", posexplode_outer("sorted").alias("place", "entry")
        )
        .withColumn("param_key", col("entry.key"))
        .groupBy("event_name", "param_key")
        .agg(
            *alias_columns(
                entries=count("*"),
                text_entries=count("entry.value.string_value"),
                int_entries=count("entry.value.int_value"),
                events_with_key=count_if(~matches_lag_1),
                events_with_repeat=count_if(matches_lag_1 & ~matches_lag_2),
                events_begun=count_if(null_to_zero(position) == 0),
            )
        )
    )
    # Possible skew: a tracking tag that sends data as parameter keys yields one row per event for its event name.
    totals = {"all_events": Measure(F.sum, "events_begun")}
    return (
        with_group_measures(
            materialise(param_counts), "event_name", totals, ["param_key"]
        )
        .filter(key.isNotNull())
        .withColumn("events_without_key", col("all_events") - col("events_with_key"))
        .drop("events_begun", "all_events")
    )


def empty_load_guard(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check for empty or missing daily video loads to detect silent outages."""
    channel_rows = channel.channel_rows(read_feed(spark, landing, "api_responses"))
    return audit_daily_pulls(
        read_feed(spark, landing, "video_daily"), channel_rows, settings.run_day
    )


def api_response_audit(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Store bad responses with their ``kind``, and count responses of each kind per feed and load day."""
    classified = classify_responses(read_feed(spark, landing, "api_responses"))
    kind = col("kind")
    # Materialise so that bodies are parsed once for both outputs. Only bad responses retain their body.
    responses = materialise(
        classified.withColumn("body", when(kind != "usable", col("body")))
    )
    open_store(spark, target).replace(
        {"bad_responses": responses.filter(kind != "usable").drop("entries")}
    )
    return responses.groupBy("feed", utc_date("loaded_at").alias("load_day")).agg(
        count("*").alias("responses"),
        *(
            count_if(kind == name).alias(name)
            for name in ("failed", "unreadable", "usable")
        ),
        null_to_zero(F.sum("entries")).alias("entries"),
    )


def video_metric_gaps(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report date gaps in each video's metrics to determine where a backfill should start."""
    return find_metric_gaps(
        read_feed(spark, landing, "video_daily"), settings.last_reported_day
    )


def event_param_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile web event parameters to show which are reliable for lookups."""
    return profile_event_parameters(read_feed(spark, landing, "web_events"))
