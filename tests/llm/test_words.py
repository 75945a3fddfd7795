"""Test word and shingle hashes against regex tokenization of arbitrary texts."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import rebatch_by_text_size
from martwright.llm.words import ALPHANUMERIC, NOT_SPACE, hash_shingles, split_words
from tests.llm.corpora import ascii_lower

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "abcdefgh",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "-",
    "7",
    "🌿",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)
PATTERNS = {
    NOT_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def assert_one_to_one(hashes, offsets, expected):
    assert [end - start for start, end in pairwise(offsets)] == [
        len(row) for row in expected
    ]
    values = [value for row in expected for value in row]
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)), st.integers(1, 5))
def test_hashes_map_one_to_one_to_words_and_shingles(texts, char_table, width):
    expected = [re.findall(PATTERNS[char_table], ascii_lower(text)) for text in texts]
    words = split_words(pa.array(["skipped", *texts])[1:], char_table)
    assert_one_to_one(words.hashes, words.offsets, expected)
    expected_shingles = [
        [
            tuple(row[start : start + width])
            for start in range(max(len(row) - width + 1, bool(row)))
        ]
        for row in expected
    ]
    assert_one_to_one(
        *hash_shingles(words.hashes, words.offsets, width), expected_shingles
    )


def test_rebatching_does_not_split_texts():
    texts = ["", "abc", "x" * 100, "", "de", "fgh", ""]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})], 5)
    ]
    assert batches == [["", "abc", "x" * 100], ["", "de", "fgh"], [""]]
