"""Test registering stored tables as views in the Spark catalog."""

import os

from pyspark.sql.functions import col, lit

from martwright.marts.glossary import GLOSSARY
from martwright.plans.models import MARTS
from martwright.sources.database import TableDescription, register_views
from martwright.sources.store import TableStore
from martwright.statements import build_standalone_sql
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.feeds import create_df


def test_view_returns_snapshot_from_last_registration(spark, store):
    store.replace({"numbers": spark.range(2)})
    register_views(store, "replaced")
    store.replace({"numbers": spark.range(7, 8).withColumn("added", lit("new"))})
    assert_rows_equal(spark.table("replaced.numbers"), [(0,), (1,)])
    register_views(store, "replaced")
    assert_rows_equal(spark.newSession().table("replaced.numbers"), [(7, "new")])


def test_views_preserve_rows_and_types_of_sharded_and_empty_tables(spark, store):
    rows = [("a/b=c", [1]), ("x,y}", None), ("50% {*", [])]
    df = create_df(spark, "key string, items array<int>", rows)
    with store.change() as transaction:
        transaction.append("sharded", df, col("key"))
        transaction.append("sharded", df, col("key"))
        transaction.append("no_shards", df.filter("false"), col("key"))
        transaction.replace("no_rows", df.filter("false"))
    register_views(store, "odd_tables")
    assert_rows_equal(spark.table("odd_tables.sharded"), rows * 2)
    for name in ("no_shards", "no_rows"):
        assert spark.table(f"odd_tables.{name}").dtypes == df.dtypes
        assert spark.table(f"odd_tables.{name}").isEmpty()


def test_view_uses_absolute_paths_when_store_root_is_relative(spark, tmp_path):
    store = TableStore(spark, os.path.relpath(tmp_path))
    store.replace({"numbers": spark.range(1)})
    register_views(store, "relative")
    assert (
        f"`file:{tmp_path}/"
        in spark.sql("SHOW CREATE TABLE relative.numbers").first()[0]
    )
    assert_rows_equal(spark.table("relative.numbers"), [(0,)])


def test_descriptions_are_registered_in_catalog(spark, store):
    store.replace({"numbers": spark.range(1)})
    register_views(
        store,
        "described",
        {"numbers": TableDescription("The day's numbers", {"id": "One \\ only"})},
    )
    assert (
        spark.catalog.getTable("described.numbers").description == "The day's numbers"
    )
    assert [
        column.description for column in spark.catalog.listColumns("described.numbers")
    ] == ["One \\ only"]


def test_glossary_covers_all_mart_columns(awkward):
    assert GLOSSARY.keys() == MARTS.keys()
    with connect_duckdb(awkward) as connection:
        for mart, description in GLOSSARY.items():
            assert description.columns.keys() == set(
                connection.sql(build_standalone_sql(mart)).columns
            ), mart
