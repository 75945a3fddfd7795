"""Test language models against the reference Kneser-Ney formula and check predictions on unseen texts."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, unhex

from martwright.llm.kneser_ney import ALPHABET_SIZE, DISCOUNT, KneserNey
from martwright.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_models,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    rows = [
        (None, generate_text(rng, rng.randint(3, 80), language), language)
        for language in list(SYLLABLES) * 150
    ]
    return documents(
        spark,
        [
            *rows,
            (None, "привет мир", None),
            (None, None, "silent"),
            (None, "123", "silent"),
        ],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return train_language_models(labelled)


def reference_probability(counts, ngram):
    lower_order_prob = (
        reference_probability(Counter(observed[1:] for observed in counts), ngram[1:])
        if ngram[1:]
        else 1 / ALPHABET_SIZE
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = b"abracadabra cadabra abba"
    counts = Counter(zip(text, text[1:], text[2:]))
    model = KneserNey.from_counts(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )
    for context in (b"ab", b"zb", b"zz"):
        ngrams = np.array(
            [(*context, code) for code in range(ALPHABET_SIZE)], np.uint32
        )
        probabilities = model.probabilities(ngrams)
        assert probabilities.sum() == pytest.approx(1)
        assert probabilities[:128] == pytest.approx(
            [reference_probability(counts, (*context, code)) for code in range(128)]
        )


def test_unseen_texts_are_identified_and_not_rejected(spark, models):
    rng = Random(1)
    languages = list(SYLLABLES) * 40
    docs = documents(
        spark,
        [
            (doc_id, generate_text(rng, rng.randint(4, 300), language), "wrong")
            for doc_id, language in enumerate(languages)
        ],
    )
    predictions = identify_languages(docs, models)
    assert models.languages == ("east", "north", "south")
    assert_rows_equal(
        predictions.filter("NOT rejected AND score BETWEEN 0.9 AND 1").select(
            "doc_id", "lang_pred"
        ),
        enumerate(languages),
    )
    assert_rows_equal(
        identify_languages(docs.repartition(3), models),
        collect_sorted_rows(predictions),
    )


def test_handles_edge_case_texts(spark, models):
    rng = Random(2)
    noisy_uppercase = generate_text(rng, 30, "south").upper().replace(" ", "!! 42 ")
    mostly_east = f"{generate_text(rng, 60_000)} {generate_text(rng, 200_000, 'east')}"
    docs = documents(
        spark,
        [
            (0, None),
            (1, ""),
            (2, "12 + \u0301🌿"),
            (3, noisy_uppercase),
            (3, noisy_uppercase),
            (None, mostly_east),
        ],
    )
    predictions = identify_languages(docs, models)
    undetermined_rows = [(doc_id, "und", 0.0, True) for doc_id in range(3)]
    expected = [
        *undetermined_rows,
        *[(3, "south", 1.0, False)] * 2,
        (None, "east", 1.0, True),
    ]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", "score", "rejected"), expected
    )


def test_drops_texts_in_unknown_languages(spark, models):
    rng = Random(3)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400))
    docs = documents(
        spark,
        [
            (0, generate_text(rng, 50)),
            (1, "это совсем другой язык " * 5),
            (2, noise),
            (3, None),
        ],
    )
    # Deliberately append an invalid UTF-8 byte.
    invalid_utf8_df = docs.withColumn(
        "text", concat("text", unhex(lit("FF")).cast("string"))
    )
    assert drop_rejected(docs, models).collect() == docs.filter("doc_id = 0").collect()
    assert_rows_equal(drop_rejected(invalid_utf8_df, models).select("doc_id"), [(0,)])


def test_models_respect_max_grams(spark, labelled):
    pruned_models = train_language_models(labelled, max_grams=600)
    assert (
        300 < sum(len(model.levels[-1].grams) for model in pruned_models.models) <= 600
    )
    docs = documents(spark, [(0, generate_text(Random(4), 40, "east"))])
    assert identify_languages(docs, pruned_models).first().lang_pred == "east"


def test_pruned_ngrams_count_toward_totals_and_lower_orders(labelled, models):
    for pruned_model, full_model in zip(
        train_language_models(labelled, max_grams=600).models,
        models.models,
        strict=True,
    ):
        for level, expected in zip(
            pruned_model.levels[:-1], full_model.levels[:-1], strict=True
        ):
            np.testing.assert_equal(vars(level), vars(expected))
        pruned_top = pruned_model.levels[-1]
        full_top = full_model.levels[-1]
        assert len(pruned_top.grams) < len(full_top.grams)
        np.testing.assert_equal(
            pruned_top.shares[:-1],
            full_top.shares[:-1][np.isin(full_top.grams, pruned_top.grams)],
        )
        assert pruned_top.shares.sum() + pruned_top.backoffs[
            :-1
        ].sum() == pytest.approx(len(pruned_top.contexts))


def test_letters_seen_only_in_pruned_ngrams_still_identify_language(spark):
    training_df = documents(
        spark, [(0, "abc " * 50 + "xyz", "a"), (1, "abc " * 50 + "щюя", "b")]
    )
    docs = documents(spark, [(0, "xyz"), (1, "щюя")])
    predictions = identify_languages(
        docs, train_language_models(training_df, max_grams=8)
    )
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), [(0, "a"), (1, "b")])


def test_ties_pick_first_language_and_empty_training_set_yields_undetermined(spark):
    docs = documents(spark, [(0, "same words", "b"), (1, "same words", "a")])
    for training_df, expected in (
        (docs, ("a", 0.5, False)),
        (docs.filter("false"), ("und", 0.0, False)),
    ):
        predictions = identify_languages(docs, train_language_models(training_df))
        assert_rows_equal(
            predictions.select("lang_pred", "score", "rejected"), [expected] * 2
        )
