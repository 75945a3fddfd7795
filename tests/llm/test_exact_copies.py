"""Test exact deduplication against a reference that groups by the full text."""

from collections import defaultdict

from martwright.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents


def test_only_identical_texts_are_duplicates(spark, as_on_a_cluster):
    long_text = "word " * 400_000
    texts = [None, "", " ", "abc", "abd", "Abc", "abc", "é", "e\u0301"]
    texts += [long_text + "a", long_text + "b", long_text + "a", *["hot"] * 900]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, enumerate(texts)), prefix_bytes=2),
        expected,
    )


def test_deduplicates_repeated_ids_and_keeps_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, None), (None, "a")]
    )
    assert_rows_equal(
        find_exact_duplicates(docs),
        [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(2, "a", "kept"), (3, "b", "kept"), (None, "a", "kept")],
    )
