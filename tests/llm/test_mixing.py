"""Test source mixing against manually computed targets and a sort-by-hash reference."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from martwright.llm.mixing import (
    assign_cyclic_weights,
    find_thresholds,
    plan_mix,
    count_words,
)
from tests.comparing import assert_rows_equal
from tests.feeds import create_df
from tests.llm.corpora import documents


def test_count_words_splits_on_ascii_whitespace(spark):
    texts = [None, "", " \t\n", "a\xa0b", "a\x0bb  c\r", "w " * 300_000]
    assert_rows_equal(
        count_words(documents(spark, enumerate(texts))).select("doc_id", "size"),
        enumerate([0, 0, 0, 1, 3, 300_000]),
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = create_df(
        spark,
        "source string",
        [("b",), (None,), ("B",), ("",), ("🌿",), ("\uffee",), ("b",)],
    )
    expected = [
        ("", 3.0),
        ("B", 1.0),
        ("b", 2.0),
        ("\uffee", 3.0),
        ("🌿", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(assign_cyclic_weights(sources, (3, 1, 2)), expected)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(
    spark, as_on_a_cluster
):
    # 1500 words at 3:1:2 would be 750, 250 and 500. Capping source a at 200 raises b to 433, above its own cap.
    word_counts = {"a": 100, "b": 200, None: 690, "unweighted": 10}
    sources = [
        source for source, total in word_counts.items() for _ in range(total // 5)
    ]
    docs = documents(
        spark,
        [(doc_id, "v w x y z", None, source) for doc_id, source in enumerate(sources)],
    )
    sizes = count_words(docs)
    weights = create_df(
        spark, "source string, weight int", [("a", 3), ("b", 1), (None, 2)]
    )
    mix = plan_mix(sizes, weights, scale=1.5, max_passes=2)

    decisions_df = mix.decisions(sizes)
    expected = [
        ("a", 100, 200.0, 200),
        ("b", 200, 400.0, 400),
        (None, 690, 900.0, 900),
        ("unweighted", 10, 0.0, 0),
    ]
    assert_rows_equal(
        decisions_df.groupBy("source", "source_size", "target").sum("taken"), expected
    )
    mixed_df = mix.apply(docs)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert copy_counts == Counter(
        {row.doc_id: row.copies for row in decisions_df.collect()}
    )
    assert (
        Counter(
            row.doc_id for row in plan_mix(sizes, weights, 0.4, 2).apply(docs).collect()
        )
        < copy_counts
    )


@pytest.mark.parametrize("hash_bits", [60, 12])
def test_thresholds_are_as_accurate_as_full_sort(spark, hash_bits):
    rng = Random(hash_bits)
    rows = [
        (key, rng.getrandbits(hash_bits), rng.choice([0, 1, 9, 400]))
        for key in "ab"
        for _ in range(4000)
    ]
    budgets = [(key, budget) for key in "ab" for budget in (1, 5000, 5001, 300_000)]
    hashed_df = create_df(spark, "key string, hash bigint, size bigint", rows)
    thresholds = find_thresholds(
        hashed_df, create_df(spark, "key string, budget bigint", budgets)
    ).collect()
    assert sorted(row[:2] for row in thresholds) == budgets
    for key, budget, threshold in thresholds:
        sizes = Counter()
        for _, hash_value, size in (row for row in rows if row[0] == key):
            sizes[hash_value] += size
        min_error = min(
            abs(total - budget)
            for total in accumulate(
                (sizes[hash_value] for hash_value in sorted(sizes)), initial=0
            )
        )
        assert (
            abs(
                sum(
                    size for hash_value, size in sizes.items() if hash_value < threshold
                )
                - budget
            )
            == min_error
        )


def test_mix_handles_duplicate_rows_null_ids_and_empty_source(spark):
    docs = documents(
        spark,
        [
            (1, "a b", None, "s"),
            (1, "a b", None, "s"),
            (None, "c", None, "s"),
            (2, None, None, "t"),
        ],
    )
    sizes = count_words(docs)
    decisions_df = plan_mix(
        sizes, assign_cyclic_weights(sizes, (1,)), scale=3, max_passes=2
    ).decisions(sizes)
    assert_rows_equal(
        decisions_df.select("doc_id", "target", "taken"),
        [(1, 10.0, 4), (1, 10.0, 4), (None, 10.0, 2), (2, 0.0, 0)],
    )
