"""A small convolutional text classifier in NumPy.

Hashed word embeddings pass through filters of several widths, global max pooling and a logistic output
layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). A text is an array of hash
buckets, one per word. Only buckets seen in training are stored; all others get a zero embedding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import factorise, find_sorted, lengths_to_offsets

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

_MAX_WIDTH = max(WIDTHS)
_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.05
_PRIOR_COUNT = 4
_EM_ITERATIONS = 10
_LOW_RISK_THRESHOLD = 0.02
_LEAK_PROBABILITY = 0.001


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ConvNet:
    """Classifier weights and forward pass.

    ``embeddings`` has one row per sorted bucket plus a final zero row. Narrower filters are right-padded with zeros.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each text in a ragged array."""
        token_ids, window_offsets = _pad_texts(self.rows(words), offsets)
        pooled = np.maximum.reduceat(
            self.filters @ self.windows(token_ids).T, window_offsets[:-1], axis=1
        ).T
        return (
            np.maximum(pooled + self.filter_biases, 0).astype(np.float64) @ self.output
            + self.output_bias
        )

    def rows(self, words: np.ndarray) -> np.ndarray:
        """Return each word's token id (its row in ``embeddings``), or -1 if it is out of vocabulary."""
        unique_words, inverse = factorise(words)
        return find_sorted(self.buckets, unique_words).astype(np.int32).take(inverse)

    def windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each sliding window of ``_MAX_WIDTH`` tokens."""
        embedded = self.embeddings.take(token_ids, axis=0).ravel()
        return np.ascontiguousarray(
            sliding_window_view(embedded, _MAX_WIDTH * EMBEDDING_DIM)[::EMBEDDING_DIM]
        )


def train_convnet(
    texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int, seed: int
) -> ConvNet:
    """Train on minibatches, using Adam for the filters and output layer and plain SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    net = _initialise_net(texts, labels, rng)
    if not texts:
        return net
    encoded_texts = [net.rows(words) for words in texts]
    params = (net.filters, net.filter_biases, net.output, net.output_bias)
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    num_steps = max(_MIN_STEPS, epochs * len(texts) // _BATCH_SIZE)
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        dense_grads, active_ids, embedding_grads = backpropagate(
            net, [encoded_texts[i] for i in batch], labels[batch]
        )
        lr_scale = 1 - (step - 1) / num_steps
        for param, grad, m, v in zip(
            params, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                lr_scale
                * _LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
        np.subtract.at(
            net.embeddings,
            active_ids,
            lr_scale * _EMBEDDING_LEARNING_RATE * embedding_grads,
        )
        net.embeddings[-1] = 0
    return net


def backpropagate(
    net: ConvNet, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Compute the gradients of the mean log loss for texts encoded as token ids.

    Returns the dense parameter gradients, the indices of the embedding rows to update and those rows' gradients.
    """
    token_ids, window_offsets = _pad_texts(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    windows = net.windows(token_ids)
    feature_maps = net.filters @ windows.T
    max_indices = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(window_offsets)
        ]
    )
    features = np.maximum(
        np.take_along_axis(feature_maps.T, max_indices, axis=0) + net.filter_biases, 0
    )
    logit_grads = (sigmoid(features @ net.output + net.output_bias) - labels) / len(
        texts
    )
    pooled_grads = logit_grads[:, None] * net.output * (features > 0)
    filter_grads = (
        np.einsum("tf,tfk->fk", pooled_grads, windows[max_indices]) * _filter_mask()
    )
    dense_grads = (
        filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ features,
        logit_grads.sum(keepdims=True),
    )
    active_ids = token_ids[max_indices[..., None] + np.arange(_MAX_WIDTH)].ravel()
    return (
        dense_grads,
        active_ids,
        (pooled_grads[..., None] * net.filters).reshape(-1, EMBEDDING_DIM),
    )


def fit_noisy_or(
    positive_texts: Sequence[np.ndarray], doc_freqs: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximisation, returning the probability that each word alone makes a text positive.

    ``positive_texts`` holds the distinct words of each positive text, and ``doc_freqs`` each word's document
    frequency over all texts. Responsibility for a positive label is shared among the text's words, so a rare
    word does not score highly just because it co-occurs with a strongly predictive one.
    """
    word_probs = np.full(len(doc_freqs), _LEAK_PROBABILITY)
    for _ in range(_EM_ITERATIONS):
        expected_counts = np.zeros(len(doc_freqs))
        for words in positive_texts:
            probs = word_probs[words]
            expected_counts[words] += probs / (
                1 - (1 - _LEAK_PROBABILITY) * np.prod(1 - probs)
            )
        word_probs = expected_counts / (doc_freqs + _PRIOR_COUNT)
    return word_probs


def _initialise_net(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialise weights randomly, except for one embedding dimension derived from the noisy-OR probabilities.

    Max pooling only propagates gradients to the words with the highest activations, so a purely random
    initialisation would find the few predictive words in a long text only by chance.
    """
    unique_words = [np.unique(words) for words in texts]
    buckets, doc_freqs = np.unique(
        np.concatenate([np.empty(0, np.uint32), *unique_words]), return_counts=True
    )
    buckets, doc_freqs = buckets[doc_freqs > 1], doc_freqs[doc_freqs > 1]
    positive_texts = (
        find_sorted(buckets, unique_words[i]) for i in np.flatnonzero(labels)
    )
    word_probs = fit_noisy_or(
        [token_ids[token_ids >= 0].astype(np.int32) for token_ids in positive_texts],
        doc_freqs,
    )
    positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    prior_logit = np.log(positive_rate / (1 - positive_rate))

    embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
    # Initialise rare words near zero, since they get too few updates to correct the initial noise.
    embeddings[:-1] = (
        rng.normal(0, 0.5, (len(buckets), EMBEDDING_DIM))
        * np.sqrt(doc_freqs / max(len(texts), 1))[:, None]
    )
    embeddings[:-1, 0] = np.log1p(word_probs / _LOW_RISK_THRESHOLD)
    mask = _filter_mask()
    filters = rng.normal(0, 0.1, mask.shape)
    filters[:, ::EMBEDDING_DIM] += EMBEDDING_DIM / mask.sum(axis=1, keepdims=True)
    biases = np.tile(np.linspace(0.5, -2, FILTERS_PER_WIDTH), len(WIDTHS))
    output_weights = np.full(len(mask), 0.1)
    return ConvNet(
        buckets,
        embeddings,
        (filters * mask).astype(np.float32),
        biases,
        output_weights,
        np.array([prior_logit]),
    )


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_WIDTH * EMBEDDING_DIM)
        < EMBEDDING_DIM * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )


def _pad_texts(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with the zero embedding so that no window spans two, returning the padded ids and window offsets."""
    return np.insert(
        token_ids, np.repeat(offsets, _MAX_WIDTH)[:-1], -1
    ), offsets + _MAX_WIDTH * np.arange(len(offsets))
