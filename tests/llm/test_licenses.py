"""Test the license scan against a brute-force comparison of every block with every template."""

import re
from itertools import pairwise
from random import Random

import pytest

from martwright.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpora import ascii_lower, documents


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_bigrams(words):
    return set(pairwise(words)) if words[1:] else set(words)


def brute_force_license_matches(text, phrases, templates, percent):
    words = words_of(text)
    phrase_matches = [
        (label, start)
        for start in range(len(words))
        for label, phrase in phrases
        if phrase and words[start : start + len(words_of(phrase))] == words_of(phrase)
    ]
    notices, start = [], 0
    for block in map(words_of, re.split(r"(?<=[.!?\n])\r?\n", text)):
        for template_index, (label, template) in enumerate(templates):
            bigrams = get_bigrams(words_of(template))
            if bigrams and 100 * (
                overlap := len(bigrams & get_bigrams(block))
            ) >= percent * len(bigrams):
                notices.append(
                    (label, start, len(block), template_index, overlap / len(bigrams))
                )
        start += len(block)
    return len(words), phrase_matches, notices


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_scan_matches_brute_force(spark, percent):
    rng = Random(percent)

    def random_text(num_words, separators):
        return "".join(
            rng.choice("aAbcdé7") + rng.choice(separators) for _ in range(num_words)
        )

    templates = [(f"t{i}", random_text(i % 12, " ")) for i in range(30)]
    phrases = [("aa", "a a"), ("abc", "A-b c"), ("b", "b"), ("none", "")]
    texts = [
        random_text(rng.randint(0, 80), [*" " * 20, "-", "\n", ".\n", "\r\n\r\n"])
        for _ in range(200)
    ]
    actual = sorted(
        scan_licenses(
            documents(spark, enumerate(texts)), phrases, templates, percent
        ).collect()
    )
    assert sum(len(row.notices) for row in actual) > 200
    assert [row[1:] for row in actual] == [
        brute_force_license_matches(text, phrases, templates, percent) for text in texts
    ]


def test_scan_handles_real_notices_and_edge_cases(spark):
    wrapped_notice = """# Permission is hereby granted, free of charge, to anyone obtaining
        # a copy of this software and associated documentation files (the
        # "Software"), to deal in the Software without restriction."""
    rows = [
        (0, None),
        (1, "all rights"),
        (2, "reserved, under the old license"),
        (3, wrapped_notice),
        (3, wrapped_notice),
        (None, "filler " * 300_000 + "\n\nCC BY-SA. ALL RIGHTS\nRESERVED"),
    ]
    result_df = scan_licenses(documents(spark, rows).coalesce(1))
    expected = [
        *((doc_id, [], []) for doc_id in range(3)),
        *[(3, [], ["mit"])] * 2,
        (None, [300_000, 300_003], ["cc-by-sa"]),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "phrases.word", "notices.label"), expected
    )


def test_empty_phrases_and_templates_return_no_matches(spark):
    assert_rows_equal(
        scan_licenses(documents(spark, [(1, "CC BY")]), [], []), [(1, 2, [], [])]
    )
