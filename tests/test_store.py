"""Tests for the table store and its atomic commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from martwright.operators.merge import merge_into
from martwright.sources.scratch import get_scratch_dir
from martwright.sources.store import TableStore, open_store
from tests.comparing import assert_rows_equal
from tests.feeds import create_df


def test_replace_overwrites_all_rows_and_is_visible_to_other_readers(spark, store):
    reader = TableStore(spark, store.root)
    store.replace({"numbers": spark.range(3)})
    assert_rows_equal(reader["numbers"], [(0,), (1,), (2,)])
    store.replace({"numbers": spark.range(5, 6)})
    assert_rows_equal(reader["numbers"], [(5,)])


def test_previous_snapshot_remains_readable_after_replace(spark, store):
    store.replace({"numbers": spark.range(2)})
    snapshot_df = store["numbers"]
    store.replace({"numbers": snapshot_df.select((col("id") + 10).alias("id"))})
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(store["numbers"], [(10,), (11,)])


def test_failed_write_commits_no_tables(spark, store):
    store.replace({"parents": spark.range(1), "children": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error(lit("stopped")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace({"parents": spark.range(9), "children": failing_df})
    reopened_store = TableStore(spark, store.root)
    assert [reopened_store[table].count() for table in reopened_store.tables()] == [
        1,
        1,
    ]


def test_missing_table_raises_key_error(store):
    assert "numbers" not in store
    with pytest.raises(KeyError, match="numbers"):
        store.read("numbers")


def test_shard_pruning_handles_special_characters_in_names(spark, store):
    rows = [("a/b=c", 1), ("50%", 2), ("é x", 3)]
    with store.change() as txn:
        txn.append("rows", create_df(spark, "key string, n int", rows), col("key"))
    assert store.shards("rows") == sorted(key for key, _ in rows)
    assert len(store.read("rows", ["50%"]).inputFiles()) == 1
    assert_rows_equal(store.read("rows", ["a/b=c", "é x"]), [rows[0], rows[2]])
    assert_rows_equal(store.read("rows", []), [])


def test_merge_rewrites_only_affected_shards(spark, store):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def merge_rows(rows):
        with store.change() as txn:
            merge_into(
                txn,
                "sums",
                create_df(spark, "key string, n bigint", rows),
                col("key"),
                sum_by_key,
            )

    merge_rows([("a", 1), ("b", 2)])
    unaffected_files = store.read("sums", ["a"]).inputFiles()
    merge_rows([("b", 10), ("c", 5)])
    assert_rows_equal(store["sums"], [("a", 1), ("b", 12), ("c", 5)])
    assert store.read("sums", ["a"]).inputFiles() == unaffected_files


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    store.replace({"numbers": spark.range(1)})
    assert store.unused_folders() == []
    (original_dir,) = Path(store.root, "data").iterdir()
    store.replace({"numbers": spark.range(2)})
    assert store.unused_folders() == [str(original_dir)]
    assert original_dir.exists()


def test_new_reader_sees_latest_of_many_commits(spark, store):
    for number in range(40):
        with store.change() as txn:
            txn.notes["number"] = number
        assert TableStore(spark, store.root).note("number") == number


def test_manifest_cannot_be_overwritten(store):
    store.folder.create_text("manifests/taken", "first")
    with pytest.raises(FileExistsError):
        store.folder.create_text("manifests/taken", "second")
    assert store.folder.read_text("manifests/taken") == "first"


def test_scratch_stores_get_unique_roots_under_scratch_dir(spark):
    first_store = open_store(spark, None)
    second_store = open_store(spark, None)
    assert first_store.root != second_store.root
    assert first_store.root.startswith(get_scratch_dir(spark))


def test_cluster_requires_checkpoint_dir_unless_warehouse_is_on_shared_storage():
    def resolve_scratch_dir(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return get_scratch_dir(SimpleNamespace(sparkContext=context, conf=conf))

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_dir("yarn", {"spark.sql.warehouse.dir": "file:/tables"})
    assert (
        resolve_scratch_dir("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        == "hdfs:///scratch"
    )
    assert (
        resolve_scratch_dir("yarn", {"spark.sql.warehouse.dir": "hdfs:///tables"})
        == "hdfs:///tables/martwright-scratch"
    )
    assert (
        resolve_scratch_dir("local[2]", {"spark.sql.warehouse.dir": "file:/tables"})
        == "file:/tables/martwright-scratch"
    )
