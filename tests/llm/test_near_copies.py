"""Test the grouped prefix join against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import chain, combinations
from random import Random

import pytest

from martwright.llm.near_copies import (
    DOCUMENT_OVERHEAD,
    count_near_duplicates,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
)


def build_shingles_and_edges(texts, width, percent):
    shingles = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    nonempty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(nonempty_ids, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return shingles, edges


def brute_force_clusters(texts, width, percent):
    shingles, edges = build_shingles_and_edges(texts, width, percent)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def families(draw):
    """Generate edited and truncated copies, an edit chain, serial-number variants, and texts sharing boilerplate."""
    boilerplate, texts = generate_text(draw, 60), []
    for _ in range(12):
        base = generate_text(draw, draw.randint(10, 150))
        texts += [
            apply_random_edits(draw, base, draw.randint(0, 4))
            for _ in range(draw.choice([2, 5, 40]))
        ]
        texts.append(base[: len(base) * 5 // 6])
    revision = generate_text(draw, 100)
    texts += [revision := apply_random_edits(draw, revision, 2) for _ in range(30)]
    texts += [f"{boilerplate} number{serial}" for serial in range(30)]
    texts += [
        f"{generate_text(draw, draw.randint(5, 30))} {boilerplate}" for _ in range(60)
    ]
    draw.shuffle(texts)
    return texts


def few_words(draw):
    """Generate texts from a small vocabulary, so most pairs are candidates and many lie at the similarity threshold."""
    return [
        " ".join(draw.sample("abcdefghijklmnopqrstuv", draw.randint(1, 12)))
        for _ in range(250)
    ]


CASES = {
    "whole blocks": (families, 5, 80, 1_000_000),
    "tiny blocks": (families, 5, 80, 3 * DOCUMENT_OVERHEAD),
    "single words": (few_words, 1, 65, 5 * DOCUMENT_OVERHEAD),
    "equal sets only": (few_words, 1, 100, 1_000_000),
}


@pytest.mark.parametrize("name", CASES)
def test_clusters_match_brute_force(spark, side_by_side, monkeypatch, name):
    monkeypatch.setattr("martwright.llm.prefixes.COMMON_FROM", 30)

    def check(name):
        generate_corpus, width, percent, block_load = CASES[name]
        texts = generate_corpus(Random(name))
        expected = brute_force_clusters(texts, width, percent)
        assert (
            10
            < sum(is_representative for *_, is_representative in expected)
            < len(texts)
        )
        assert_rows_equal(
            find_near_duplicates(
                documents(spark, enumerate(texts)), width, percent, block_load
            ),
            expected,
        )

    side_by_side(check)


@pytest.mark.parametrize("name", CASES)
def test_near_duplicate_counts_match_brute_force(spark, side_by_side, name):
    def check(name):
        generate_corpus, width, percent, block_load = CASES[name]
        texts = [*generate_corpus(Random(name)), None, "", ""]
        texts += texts[:20]
        counts = Counter(
            chain.from_iterable(build_shingles_and_edges(texts, width, percent)[1])
        )
        docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
        assert_rows_equal(
            count_near_duplicates(docs, width, percent, block_load),
            [(doc_id, counts[doc_id]) for doc_id in range(len(texts))],
        )

    side_by_side(check)


def test_near_duplicate_counts_are_empty_for_empty_input(spark):
    assert count_near_duplicates(documents(spark, [])).isEmpty()


def test_clustering_handles_threshold_boundary_and_edge_cases(spark):
    long_text = generate_text(Random(1), 150_000)
    texts = [
        *("a b c d e f g h i", "a b c d e f g h"),
        *("k l m n o p q r", "k l m n o p q"),
        *("One  two", "one\ttwo\n", "two one", "É", "é", "x\xa0y", "x y"),
        *(None, "", " ", ""),
        *(
            long_text,
            apply_random_edits(Random(2), long_text, 50),
            "la " * 5,
            "la " * 500,
        ),
    ]
    components = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 15, 17, 17]
    expected = brute_force_clusters(texts, 5, 80)
    assert [row[2] for row in expected] == components
    assert_rows_equal(
        find_near_duplicates(documents(spark, enumerate(texts))), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_rows_with_null_id(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (None, "a b")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "a b"), (3, None), (None, "a b")]
    )


def test_zero_threshold_raises(spark):
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicates(documents(spark, []), percent=0)
