"""Ingestion of assessment form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from martwright.operators.nested import flatten
from martwright.operators.unions import union_by_name
from martwright.settings import DEFAULTS, Settings
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store

TABLE_PREFIX = "submissions_"


def build_submission_records(
    submissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten submissions to the configured forms and deduplicate by ID, regardless of status."""
    return flatten(
        submissions.filter(col("form").isin(*settings.forms))
    ).dropDuplicates(["id"])


def load_form_submissions(
    store: TableStore, submissions: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Replace one table per form, so that deleted or edited submissions leave no stale rows."""
    store.replace(
        {
            TABLE_PREFIX
            + form: build_submission_records(
                submissions.filter(col("form") == form), settings
            )
            for form in settings.forms
        }
    )


def read_stored_submissions(
    store: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the submission tables of all configured forms."""
    return union_by_name(store.read(TABLE_PREFIX + form) for form in settings.forms)


def ingest_form_submissions(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the form submissions and return every stored submission with its table name."""
    store = open_store(spark, target)
    load_form_submissions(store, read_feed(spark, landing, "submissions"), settings)
    return (
        read_stored_submissions(store, settings)
        .withColumn("form", concat(lit(TABLE_PREFIX), "form"))
        .withColumnRenamed("form", "table_name")
        .drop("loaded_at")
    )
