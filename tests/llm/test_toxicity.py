"""Test the toxicity classifier's gradients and its scores on unseen texts. The insults are synthetic."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import toxicity
from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.convnet import backpropagate, train_convnet, fit_noisy_or
from martwright.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_toxicity
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import create_df
from tests.llm.corpora import documents, generate_text

INSULTS = {"north": ["grobble", "snarfwit"], "south": ["zopenquín", "burrángano"]}


def examples(rng, count):
    """Generate document and label rows. Every fifth text has an insult in its language at a random position."""
    rows = []
    for doc_id in range(count):
        language = rng.choice(list(INSULTS))
        words = generate_text(rng, rng.randint(5, 120), language).split()
        if doc_id % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[language]))
        rows.append((doc_id, " ".join(words), language))
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = examples(Random(0), 2000)
    edge_case_labels = [(0, 0), (1, None), (None, 1), (99_999, 1), (5000, 0)]
    return train_toxicity(
        documents(spark, [*rows, rows[0], (5000, None, None)]),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [rng.integers(12, size=size).astype(np.uint32) for size in (0, 1, 7, 20, 9)]
    labels = np.array([0, 1, 1, 0, 1])
    net = train_convnet(texts, 1 - labels, epochs=1, seed=0)
    # Randomize the weights: trained weights produce max-pooling ties, where the loss is not differentiable.
    embeddings, filters = (
        rng.normal(size=param.shape) * (param != 0)
        for param in (net.embeddings, net.filters)
    )
    net = replace(net, embeddings=embeddings, filters=filters)
    dense_grads, embedding_indices, sparse_grads = backpropagate(
        net, [net.rows(text) for text in texts], labels
    )
    embedding_grad = np.zeros_like(net.embeddings)
    np.add.at(embedding_grad, embedding_indices, sparse_grads)

    def compute_loss(param, step):
        param += step
        logits = net.logits(
            np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
        )
        param -= step
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    params = (
        net.filters,
        net.filter_biases,
        net.output,
        net.output_bias,
        net.embeddings,
    )
    for param, grad in zip(params, (*dense_grads, embedding_grad)):
        step = 1e-7 * rng.normal(size=param.shape) * (param != 0)
        assert (
            compute_loss(param, step) - compute_loss(param, -step)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-3)


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = np.arange(1200) % 2
    texts = [
        np.insert(rng.integers(3, 9, 6), 3, [1, 2] if toxic else [2, 1]).astype(
            np.uint32
        )
        for toxic in labels
    ]
    net = train_convnet(texts[:1000], labels[:1000], epochs=40, seed=0)
    assert (
        (net.logits(np.concatenate(texts[1000:]), np.arange(201) * 8) > 0)
        == labels[1000:]
    ).mean() > 0.95


def test_noisy_or_assigns_risk_to_rare_word_only_if_no_predictive_word_explains_label():
    predictive, incidental, rare, common = range(4)
    positives = (
        [[predictive, common]] * 30
        + [[predictive, incidental, common]] * 3
        + [[rare, common]] * 3
    )
    risks = fit_noisy_or(list(map(np.array, positives)), np.array([33, 3, 3, 400]))
    assert risks[predictive] > 0.8 and risks[rare] > 0.3
    assert risks[incidental] < 0.01 and risks[common] < 0.01


def test_unseen_documents_are_classified_from_text_alone(spark, model):
    rows, labels = examples(Random(1), 300)
    docs = documents(spark, rows)
    scored_df = score_toxicity(docs, model)
    expected = [(doc_id, bool(toxic), bool(toxic)) for doc_id, toxic in labels]
    assert_rows_equal(
        scored_df.select("doc_id", "flagged", col("score") >= DEFAULT_THRESHOLD),
        expected,
    )
    assert {row.lang for row in model.thresholds.collect()} == INSULTS.keys()

    null_lang_df = score_toxicity(docs.withColumn("lang", lit(None)), model)
    assert_rows_equal(
        null_lang_df.select("doc_id", "score"),
        collect_sorted_rows(scored_df.select("doc_id", "score")),
    )
    assert_rows_equal(
        null_lang_df.select("threshold").distinct(), [(DEFAULT_THRESHOLD,)]
    )


def test_scoring_handles_edge_case_texts(spark, model):
    rows = [
        (0, None),
        (0, ""),
        (None, "..."),
        (1, "th er " * 300_000 + "ZOPENQUÍN!"),
        (2, "th er " * 300_000),
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert_rows_equal(
        scored_df.select("doc_id", "flagged"),
        [(0, False), (0, False), (None, False), (1, True), (2, False)],
    )
    assert len({row.score for row in scored_df.collect() if not row.doc_id}) == 1


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_labels = []
    monkeypatch.setattr(
        toxicity,
        "train_convnet",
        lambda *args: sampled_labels.append(args[1]) or train_convnet(*args),
    )
    rows, labels = examples(Random(2), 500)
    docs = documents(
        spark,
        [(doc_id, text[:20].ljust(20), language) for doc_id, text, language in rows],
    )
    train_toxicity(docs, create_labels_df(spark, labels), sample_rows=40)
    train_toxicity(docs, create_labels_df(spark, labels), sample_bytes=200)
    assert (
        len(sampled_labels[0]) == 2 * sampled_labels[0].sum() == 40
        and 5 < len(sampled_labels[1]) <= 10
    )


def test_model_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, [(0, "grobble"), (1, None)])
    assert_rows_equal(
        score_toxicity(docs, train_toxicity(docs, create_labels_df(spark, []))).select(
            "flagged"
        ),
        [(False,)] * 2,
    )
