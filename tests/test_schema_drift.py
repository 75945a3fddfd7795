"""Tests for loading JSON without a predefined schema. Documents are synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from martwright.ingest.schema_drift import (
    COLUMNS,
    TABLES,
    profile_columns,
    read_inferred_table,
    load_with_schema_drift,
)
from martwright.session import run_concurrently
from martwright.sources.landing import read_feed
from tests.comparing import assert_rows_equal
from tests.feeds import create_feed_df, make_response


def load(store, *bodies):
    pages = [
        make_response(response_id, "shop", body)
        for response_id, body in enumerate(bodies, start=1)
    ]
    load_with_schema_drift(store, create_feed_df(store.spark, "api_responses", pages))


def iter_leaves(node, row_id, path):
    if isinstance(node, dict):
        for key, value in node.items():
            yield from iter_leaves(value, row_id, (*path, key))
    elif isinstance(node, list):
        for index, element in enumerate(node):
            yield from iter_leaves(element, f"{row_id}.{index}", (*path, None))
    elif node is not None:
        yield row_id, path, type(node), node


def read_stored_leaves(store):
    tables = store[TABLES].collect()
    rows_by_table = dict(
        run_concurrently(
            store.spark,
            lambda table: (
                table.table_path,
                read_inferred_table(store, table.name).collect(),
            ),
            tables,
        )
    )
    leaf_counts = Counter()
    for column in store[COLUMNS].collect():
        for row in rows_by_table[column.table_path]:
            value = (
                int(row[column.name])
                if isinstance(row[column.name], Decimal)
                else row[column.name]
            )
            if value is not None:
                leaf_counts[
                    row["_id"],
                    (*json.loads(column.table_path), *column["keys"]),
                    type(value),
                    value,
                ] += 1
    return leaf_counts


def test_objects_are_flattened_and_arrays_become_child_tables(store):
    load(
        store,
        {"orderId": 1, "card": {"brand": "x"}, "lines": [{"tags": ["a", "b"]}, None]},
        '{"orderId": ',
    )
    assert_rows_equal(
        read_inferred_table(store, "inferred_shop").select(
            "_id", "order_id", "card__brand"
        ),
        [("1", 1, "x")],
    )
    assert_rows_equal(
        read_inferred_table(store, "inferred_shop__lines").select("_id", "_parent_id"),
        [("1.0", "1"), ("1.1", "1")],
    )
    tags_df = read_inferred_table(store, "inferred_shop__lines__tags").select(
        "_parent_id", "_list_index", "value"
    )
    assert_rows_equal(tags_df, [("1.0", 0, "a"), ("1.0", 1, "b")])
    assert_rows_equal(store["drift_unusable_responses"].select("response_id"), [(2,)])
    with pytest.raises(KeyError, match="inferred_blog"):
        read_inferred_table(store, "inferred_blog")


def test_column_names_and_types_are_stable_across_loads(store):
    load(store, {"rate": 1, "old": True})
    load(store, {"rate": 0.25, "new": "x", "Old": False}, {"rate": "n/a"})
    assert_rows_equal(
        profile_columns(store)
        .drop("table_name")
        .filter("NOT startswith(column_name, 'old___')"),
        [
            ("rate", "bigint", False, 2, 0),
            ("rate__v_double", "double", True, 2, 1),
            ("rate__v_string", "string", True, 2, 1),
            ("old", "boolean", False, 2, 0),
            ("new", "string", False, 2, 1),
        ],
    )


def test_name_collisions_and_schema_changes_cause_no_data_loss(store):
    documents = [
        {
            "id": 1,
            "Id": 2,
            "_id": 3,
            "a b": 4,
            "a_b": 5,
            "": 6,
            "日本": 7,
            "q\"'.[`": 8,
            "x": {"y": 1.5},
            "n": None,
        },
        {"id": "1", "x": [1, "one", {"y": [[True], []]}, None], "X": [2], "value": {}},
        {"x": '{"y": 2}', "id": 2.0},
        [1, {"value": 2}],
        5,
    ]
    load(store, *documents)
    expected = (
        leaf
        for row_id, body in enumerate(documents, start=1)
        for leaf in iter_leaves(body, str(row_id), ("shop",))
    )
    assert read_stored_leaves(store) == Counter(expected)


@pytest.mark.parametrize("feed", ["api_responses", "resource_pages"])
def test_all_sample_response_values_are_stored(spark, sample, store, feed):
    responses_df = read_feed(spark, sample, feed)
    load_with_schema_drift(store, responses_df)
    expected = Counter()
    for row in responses_df.filter("http_status = 200 AND body IS NOT NULL").collect():
        try:
            expected.update(
                iter_leaves(json.loads(row.body), str(row.response_id), (row.feed,))
            )
        except json.JSONDecodeError:
            continue
    assert read_stored_leaves(store) == expected


def test_load_handles_dynamic_keys_duplicate_keys_and_large_integers(store):
    load(
        store,
        {f"visitor{number}": number for number in range(10_001)},
        '{"a": 1, "a": 2, "n": 12345678901234567890123}',
    )
    assert profile_columns(store).filter("filled_rows = 1").count() == 10_003
    columns = ["visitor10000", "a", "n"]
    df = read_inferred_table(store, "inferred_shop", columns).select("_id", *columns)
    assert_rows_equal(
        df,
        [("1", 10_000, None, None), ("2", None, 2, Decimal("12345678901234567890123"))],
    )
