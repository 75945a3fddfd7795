"""Publish marts with pseudonymised email addresses and monetary amounts scaled by a secret factor.

Row counts, joins, ratios and rates are preserved. First names and results links are published
unchanged, so the copy is pseudonymous, not anonymous.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, lit, when

from martwright.functions.columns import alias_columns
from martwright.functions.privacy import (
    ScaleFactor,
    validate_scale_factor,
    pseudonym,
    scale_amount,
)
from martwright.operators.unions import count_table_rows, union_by_name
from martwright.plans.warehouse import warehouse_from_landing
from martwright.session import run_concurrently
from martwright.settings import DEFAULTS, Settings
from martwright.sources.store import Tables, TableStore, open_store

log = logging.getLogger(__name__)

DESCRIPTION = "Shareable copy of the marts: addresses are pseudonyms, money is scaled, rates and ratios are true."

COPIED_MARTS = (
    "dim_videos",
    "dim_blog_posts",
    "dim_campaigns",
    "fct_video_quarters",
    "fct_content_calendar",
    "fct_blog_performance",
)

# Marts containing email addresses, mapped to their monetary columns. The summary reports the first column.
ANONYMISED_MARTS = {
    "fct_revenue": ("amount",),
    "dim_customers": ("total_stripe_spend", "total_wc_spend"),
    "fct_assessment_takers": (),
}


def with_pseudonyms(df: DataFrame, salt: str = "") -> DataFrame:
    """Replace ``email`` with its pseudonym."""
    return df.withColumn("email", pseudonym("email", salt))


def anonymise(
    df: DataFrame, amount_cols: Sequence[str], scale_factor: ScaleFactor, salt: str = ""
) -> DataFrame:
    """Replace ``email`` with its pseudonym and scale the monetary columns."""
    return with_pseudonyms(df, salt).withColumns(
        {name: scale_amount(name, scale_factor) for name in amount_cols}
    )


def publish(
    marts: Tables,
    target: TableStore,
    scale_factor: ScaleFactor,
    salt: str = "",
    tables: Sequence[str] = (*COPIED_MARTS, *ANONYMISED_MARTS),
) -> list[str]:
    """Atomically overwrite the published tables and return the ``COPIED_MARTS`` skipped as not yet built.

    The scale factor is validated before any write. Neither it nor the salt is stored.
    """
    factor = validate_scale_factor(scale_factor)
    if unknown := set(tables) - {*COPIED_MARTS, *ANONYMISED_MARTS}:
        raise ValueError(f"not cleared for publication: {', '.join(sorted(unknown))}")
    skipped = [name for name in tables if name in COPIED_MARTS and name not in marts]
    for name in skipped:
        log.warning("%s is not published because it has not been built", name)

    def prepare_table(name: str) -> DataFrame:
        return (
            marts[name]
            if name in COPIED_MARTS
            else anonymise(marts[name], ANONYMISED_MARTS[name], factor, salt)
        )

    with target.change() as txn:
        txn.notes["description"] = DESCRIPTION
        tables_to_publish = [name for name in tables if name not in skipped]
        run_concurrently(
            target.spark,
            lambda name: txn.replace(name, prepare_table(name)),
            tables_to_publish,
        )
    return skipped


def summarise_publication(store: TableStore) -> DataFrame:
    """Return each published table's treatment and row count, plus distinct emails and total amount if anonymised."""
    table_names = [name for name in (*COPIED_MARTS, *ANONYMISED_MARTS) if name in store]
    anonymised_df = union_by_name(
        store[name].select(
            *alias_columns(table_name=lit(name), email="email"),
            *(col(column).alias("money") for column in amount_cols[:1]),
        )
        for name, amount_cols in ANONYMISED_MARTS.items()
    )
    metrics_df = anonymised_df.groupBy("table_name").agg(
        *alias_columns(emails=countDistinct("email"), money_total=F.sum("money"))
    )
    is_copy = col("table_name").isin(*COPIED_MARTS)
    return (
        count_table_rows(
            store.spark, {name: store[name] for name in table_names}, "table_name"
        )
        .join(metrics_df, "table_name", "left")
        .select(
            "table_name",
            when(is_copy, "copied").otherwise("anonymised").alias("treatment"),
            "row_count",
            when(~is_copy, coalesce("emails", lit(0))).alias("distinct_emails"),
            "money_total",
        )
    )


def publish_anonymised_warehouse(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    scale_factor: ScaleFactor,
    salt: str = "",
) -> DataFrame:
    """Publish all nine tables and return a summary of the published copy."""
    marts = warehouse_from_landing(spark, landing, settings)
    store = open_store(spark, target)
    with marts.sharing_staging([*COPIED_MARTS, *ANONYMISED_MARTS]):
        publish(marts, store, scale_factor, salt)
    return summarise_publication(store)


def publish_revenue(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    scale_factor: ScaleFactor,
    salt: str = "",
) -> DataFrame:
    """Publish the revenue mart and return it."""
    marts = warehouse_from_landing(spark, landing, settings)
    return _publish_mart(
        "fct_revenue", marts, open_store(spark, target), scale_factor, salt
    )


def publish_customers(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    scale_factor: ScaleFactor,
    salt: str = "",
) -> DataFrame:
    """Publish the customer mart and return it."""
    marts = warehouse_from_landing(spark, landing, settings)
    return _publish_mart(
        "dim_customers", marts, open_store(spark, target), scale_factor, salt
    )


def publish_takers(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    scale_factor: ScaleFactor,
    salt: str = "",
) -> DataFrame:
    """Publish the assessment takers mart and return it. Pseudonyms match the revenue and customer marts."""
    marts = warehouse_from_landing(spark, landing, settings)
    return _publish_mart(
        "fct_assessment_takers", marts, open_store(spark, target), scale_factor, salt
    )


def _publish_mart(
    name: str, marts: Tables, store: TableStore, scale_factor: ScaleFactor, salt: str
) -> DataFrame:
    publish(marts, store, scale_factor, salt, [name])
    return store[name]
