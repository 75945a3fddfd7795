"""Ingestion of blog posts with their categories and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.columns import alias_columns
from martwright.operators.nested import flatten, split_lists
from martwright.operators.unions import union_by_name
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore, open_store


def build_post_records(posts: DataFrame) -> DataFrame:
    """Filter to published posts and flatten them, keeping their full content."""
    return flatten(posts.filter(col("status") == "publish"))


def load_blog_posts(store: TableStore, posts: DataFrame) -> None:
    """Replace the posts table and its category and tag child tables in one commit."""
    store.replace(split_lists("posts", build_post_records(posts), "id"))


def read_post_terms(store: TableStore) -> DataFrame:
    """Union the category and tag child tables, with each row's post ID, term ID and list index."""
    return union_by_name(
        store.read(table).select(
            alias_columns(
                post_id="parent_id",
                child_table=lit(table),
                list_index="list_index",
                term_id="value",
            )
        )
        for table in ("posts__categories", "posts__tags")
    )


def ingest_blog_posts(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load the blog posts and return the stored categories and tags joined to their posts."""
    store = open_store(spark, target)
    load_blog_posts(store, read_feed(spark, landing, "posts"))
    posts = store.read("posts").select(
        col("id").alias("post_id"), "slug", "title__rendered"
    )
    return read_post_terms(store).join(posts, "post_id")
