"""Build the private mapping from every known email address to an unguessable, salted pseudonym."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from martwright.functions.privacy import pseudonym
from martwright.functions.text import clean_email, is_non_empty
from martwright.operators.unions import union_by_name
from martwright.sources.landing import read_feed

# Path to the email address field in each feed.
EMAIL_FIELDS = {
    "members": "email_address",
    "submissions": "email",
    "shop_orders": "billing.email",
    "charges": "customer.email",
}


def read_distinct_emails(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct, non-empty, normalised email addresses across all feeds."""
    emails_df = union_by_name(
        read_feed(spark, landing, feed).select(clean_email(field).alias("email"))
        for feed, field in EMAIL_FIELDS.items()
    )
    return emails_df.distinct().filter(is_non_empty("email"))


def build_pseudonym_map(emails_df: DataFrame, salt: str) -> DataFrame:
    """Map distinct emails to salted pseudonyms and flag collisions, which are possible with ten hex digits."""
    if not salt:
        raise ValueError("a pseudonym map needs a salt")
    emails_per_pseudonym = count("*").over(Window.partitionBy("pseudonym"))
    return emails_df.withColumn("pseudonym", pseudonym("email", salt)).withColumn(
        "collides", emails_per_pseudonym > 1
    )


def salted_pseudonym_map(spark: SparkSession, landing: str, *, salt: str) -> DataFrame:
    """Return the pseudonym map for all known email addresses. The salt is a secret and is never stored."""
    return build_pseudonym_map(read_distinct_emails(spark, landing), salt)
