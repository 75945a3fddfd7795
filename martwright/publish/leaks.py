"""Detect email addresses that survive pseudonymisation inside URLs, names or other free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from martwright.functions.columns import alias_columns
from martwright.functions.privacy import contains_email
from martwright.operators.unions import union_by_name
from martwright.plans.warehouse import warehouse_from_landing
from martwright.publish.anonymise import ANONYMISED_MARTS, with_pseudonyms
from martwright.settings import DEFAULTS, Settings


def find_email_leaks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null values and values containing an email address per string column of each non-empty table."""
    checks_df = union_by_name(
        df.select(
            inline(
                array(
                    *(
                        _leak_check_struct(table, column)
                        for column, dtype in df.dtypes
                        if dtype == "string"
                    )
                )
            )
        )
        for table, df in tables.items()
    )
    agg_exprs = alias_columns(
        filled_rows=count("reveals"), rows_with_address=count_if("reveals")
    )
    return checks_df.groupBy("table_name", "column_name").agg(*agg_exprs)


def publication_leak_audit(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the three marts containing PII for email leaks after pseudonymisation. Nothing is published."""
    marts = warehouse_from_landing(spark, landing, settings)
    return find_email_leaks(
        {name: with_pseudonyms(marts[name]) for name in ANONYMISED_MARTS}
    )


def _leak_check_struct(table: str, column: str) -> Column:
    return struct(
        *alias_columns(
            table_name=lit(table),
            column_name=lit(column),
            reveals=contains_email(column),
        )
    )
