"""Test the join, filter and connected-components helpers shared by the operators."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.llm.components import EDGE_SCHEMA, connected_components
from martwright.llm.frames import (
    BITMAP_BITS,
    SALT_COLUMN,
    broadcast_or_salted_join,
    find_hot_keys,
    map_batches,
    bitmap_prefilter,
    deduplicate_by_id,
    with_salt,
    exclude_ids,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import create_df
from tests.llm.corpora import documents, find_connected_components


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_salting_distributes_hot_and_null_keys(skewed):
    salted_df = with_salt(skewed, find_hot_keys(skewed, ["key"]), ["key"], "id")
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 300
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_above_broadcast_threshold_matches_plain_join(
    spark, skewed, monkeypatch, as_on_a_cluster, how
):
    monkeypatch.setattr("martwright.llm.frames.BROADCAST_BYTES", 10)
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (0, "twice"), (4, "cold"), (None, "null")],
    )
    assert_rows_equal(
        broadcast_or_salted_join(skewed, lookup_df, ["key"], "id", how),
        collect_sorted_rows(skewed.join(lookup_df, "key", how)),
    )


def test_bitmap_collisions_pass_prefilter_but_are_not_excluded(spark):
    docs = documents(
        spark, [(5, "a"), (5 + BITMAP_BITS, "b"), (6, "c"), (-1, "d"), (None, "e")]
    )
    ids = create_df(spark, "doc_id bigint", [(5,), (-1,), (None,)])
    assert_rows_equal(
        bitmap_prefilter(docs, ids).select("text"), [("a",), ("b",), ("d",)]
    )
    assert_rows_equal(
        exclude_ids(docs, ids),
        collect_sorted_rows(docs.filter("text IN ('b', 'c', 'e')")),
    )


def test_deduplicate_by_id_keeps_max_value_and_all_null_ids(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, None),
            (2, None),
            (3, "c"),
            (None, "d"),
            (None, "d"),
        ],
    )
    deduplicated_df = deduplicate_by_id(docs, "doc_id", col("text"))
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "b"), (2, None), (3, "c"), (None, "d"), (None, "d")],
    )


def test_connected_components_of_long_chain_star_and_small_graphs(spark):
    chain = Random(0).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 1600)),
        (7001, 7000),
        (7000, 7001),
        (8000, 8000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, EDGE_SCHEMA, edges).repartition(7)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_map_batches_uses_small_arrow_batches_unless_configured(spark):
    def get_max_batch_size(session):
        texts = session.range(0, 100, 1, 1).selectExpr("repeat('x', 200000) AS text")
        batch_sizes = map_batches(
            texts,
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        return max(row.n for row in batch_sizes.collect())

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_size(spark.newSession()) < 25
        and get_max_batch_size(configured_session) == 100
    )
