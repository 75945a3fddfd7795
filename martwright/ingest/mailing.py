"""Ingest mailing list members, campaigns and per-recipient email activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json

from martwright.functions.columns import null_to_zero
from martwright.functions.text import is_non_empty
from martwright.operators.joins import skew_aware_join
from martwright.operators.nested import flatten, split_lists
from martwright.operators.unions import union_by_name
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store


def filter_sent_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return sent campaigns, the only ones with meaningful activity or metrics."""
    return campaigns.filter(col("status") == "sent")


def build_activity_records(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return deduplicated activity records for sent campaigns, including those without an ``email_id``."""
    sent_ids = filter_sent_campaigns(campaigns).select(col("id").alias("campaign_id"))
    return skew_aware_join(
        activity.distinct(),
        sent_ids,
        "campaign_id",
        activity.columns,
        "left_semi",
        keys_from=activity,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return records with a non-empty ``email_id``."""
    return records.filter(is_non_empty("email_id"))


def load_mailing_list(
    store: TableStore, members: DataFrame, campaigns: DataFrame, activity: DataFrame
) -> None:
    """Overwrite all mailing tables in one transaction, quarantining activity records without an ``email_id``."""
    records = materialise(
        build_activity_records(activity, campaigns).withColumn(
            "id", _surrogate_key(activity)
        )
    )
    store.replace(
        {
            **split_lists("members", members, "id"),
            "campaigns": flatten(campaigns),
            **split_lists("email_activity", filter_valid_records(records), "id"),
            "email_activity_rejected": records.filter(~is_non_empty("email_id")),
        }
    )


def summarise_load(store: TableStore) -> DataFrame:
    """Count loaded records, rejected records, child rows and recipients who are members, per sent campaign."""
    records = store.read("email_activity")
    members = store.read("members").select(
        col("id").alias("email_id"), lit(1).alias("known_members")
    )
    child_counts = (
        store.read("email_activity__activity")
        .groupBy(col("parent_id").alias("id"))
        .agg(count("*").alias("child_rows"))
    )
    loaded = skew_aware_join(records, members, "email_id", ["id"]).join(
        child_counts, "id", "left"
    )
    count_dfs = [
        filter_sent_campaigns(store.read("campaigns")).select(
            col("id").alias("campaign_id")
        ),
        loaded.select(
            "campaign_id", lit(1).alias("records_loaded"), "child_rows", "known_members"
        ),
        store.read("email_activity_rejected").select(
            "campaign_id", lit(1).alias("records_rejected")
        ),
    ]
    metrics = ("records_loaded", "records_rejected", "child_rows", "known_members")
    return (
        union_by_name(count_dfs)
        .groupBy("campaign_id")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in metrics))
    )


def ingest_mailing_list(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the mailing list and return a load summary for each sent campaign."""
    store = open_store(spark, target)
    feeds = (
        read_feed(spark, landing, feed)
        for feed in ("members", "campaigns", "email_activity")
    )
    load_mailing_list(store, *feeds)
    return summarise_load(store)


def _surrogate_key(records: DataFrame) -> Column:
    """Hash all columns into a deterministic surrogate key, since the feed has no natural key."""
    row_json = to_json(
        struct(*records.columns),
        {"timestampFormat": "y-M-d H:m:s.SSSSSS", "timeZone": "UTC"},
    )
    return sha2(row_json, 256).substr(1, 32)
