"""Toxicity scores from a convolutional classifier, with a decision threshold per language.

The network is trained on a bounded sample of the labelled texts. One eighth of all labelled texts is held
out; Spark scores these and aggregates them into histograms, which are used to calibrate the network's
output to a probability and to select the threshold that maximises F1 for each language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm.arrays import Batches, from_binary, rebatch_by_text_size, to_binary
from martwright.llm.convnet import ConvNet, sigmoid, train_convnet
from martwright.llm.frames import (
    broadcast_or_salted_join,
    map_batches,
    bitmap_prefilter,
    valid_utf8_text,
)
from martwright.llm.sharing import PortableBroadcast
from martwright.llm.words import ALPHANUMERIC, split_words
from martwright.sources.scratch import materialise

DEFAULT_THRESHOLD = 0.3

# Minimum number of held-out texts per class for a language to get its own threshold.
MIN_EXAMPLES = 10

_HOLDOUT_MODULUS = 8
_LOGIT_LIMIT = 50.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, its Platt scaling coefficients, and per-language ``thresholds`` (lang, threshold)."""

    net: ConvNet
    slope: float
    intercept: float
    thresholds: DataFrame


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 100 << 20,
    epochs: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the rows of ``docs`` (doc_id, text, lang) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Training uses at most ``sample_rows`` distinct, untruncated texts totalling at most ``sample_bytes``, sampled
    by hash; the minority class gets up to half of the rows. Null labels are ignored, and a text with
    conflicting labels counts as toxic. If there are no labels, every text gets the same low score.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .dropna()
    )
    examples = _build_labelled_examples(docs, materialise(doc_labels))
    is_held_out = pmod("hash", lit(_HOLDOUT_MODULUS)) == 0
    net = train_convnet(
        *_sample_examples(examples.filter(~is_held_out), sample_rows, sample_bytes),
        epochs,
        seed,
    )

    logit_bin = greatest(
        lit(-_LOGIT_LIMIT), least(lit(_LOGIT_LIMIT), floor(col("logit") * 10) / 10)
    )
    scored_df = _with_logits(
        examples.filter(is_held_out).select("lang", "toxic", "text"), net
    )
    counts = (F.sum("toxic").alias("toxic"), count("*").alias("texts"))
    histogram = materialise(
        scored_df.groupBy("lang", logit_bin.alias("logit")).agg(*counts)
    )
    slope, intercept = _fit_platt_scaling(histogram)
    return ToxicityModel(
        net,
        slope,
        intercept,
        _tune_thresholds(
            histogram.withColumn("score", _calibrated_score(slope, intercept))
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` per row of ``docs`` (doc_id, text, lang).

    The score depends only on the full text; null text is scored as an empty string. Scores at or above the
    threshold are flagged. Null or uncalibrated languages use ``DEFAULT_THRESHOLD``. Rows with duplicate
    or null ids are scored normally, other columns are ignored, and empty input produces empty output.
    """
    scored_df = _with_logits(
        docs.select("doc_id", col("lang").cast("string"), valid_utf8_text()), model.net
    )
    score = _calibrated_score(model.slope, model.intercept)
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return broadcast_or_salted_join(
        scored_df, model.thresholds, ["lang"], "doc_id", "left"
    ).select(
        "doc_id",
        score.alias("score"),
        threshold.alias("threshold"),
        (score >= threshold).alias("flagged"),
    )


def _build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and add a text ``hash`` that keeps duplicates in the same split."""
    texts = bitmap_prefilter(
        docs.select("doc_id", col("lang").cast("string"), "text"), labels
    )
    labelled_df = broadcast_or_salted_join(texts, labels, ["doc_id"], "text").select(
        "lang", "toxic", valid_utf8_text()
    )
    return labelled_df.withColumn("hash", xxhash64("text"))


def _sample_examples(
    examples: DataFrame, rows: int, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word hashes and labels of a sample limited to ``rows`` texts and ``size`` bytes."""
    aggregations = alias_columns(
        toxic=F.max("toxic"), bytes=F.max(octet_length("text"))
    )
    distinct_df = materialise(examples.groupBy("hash").agg(*aggregations))
    rows_by_class = [
        distinct_df.filter(col("toxic") == toxic).orderBy("hash").limit(rows).collect()
        for toxic in (0, 1)
    ]
    labels_by_hash: dict[int, int] = {}
    for row in chain.from_iterable(zip_longest(*rows_by_class)):
        if row and len(labels_by_hash) < rows and row.bytes <= size:
            labels_by_hash[row.hash], size = row.toxic, size - row.bytes

    def hash_words(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"hash": chunk["hash"], "words": to_binary(*_hash_words(chunk["text"]))}
            )

    sampled_hashes = examples.sparkSession.createDataFrame(
        pa.table({"hash": pa.array(labels_by_hash, pa.int64())})
    )
    texts = examples.join(broadcast(sampled_hashes), "hash").select("hash", "text")
    sample = (
        map_batches(texts, hash_words, "hash bigint, words binary")
        .dropDuplicates(["hash"])
        .toArrow()
    )
    words_by_hash = {}
    for batch in sample.to_batches():
        word_hashes, offsets = from_binary(batch["words"], "u4")
        words_by_hash.update(
            zip(batch["hash"].to_pylist(), np.split(word_hashes, offsets[1:-1]))
        )
    return [words_by_hash[text_hash] for text_hash in labels_by_hash], np.array(
        list(labels_by_hash.values())
    )


def _with_logits(rows: DataFrame, net: ConvNet) -> DataFrame:
    """Replace the ``text`` column with the network's ``logit``."""
    broadcast_net = PortableBroadcast(rows.sparkSession, net)

    def score_batches(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            logits = broadcast_net.value.logits(*_hash_words(chunk["text"]))
            yield chunk.drop_columns("text").append_column("logit", pa.array(logits))

    return map_batches(
        rows, score_batches, rows.drop("text").schema.add("logit", "double")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return words.hashes.astype(np.uint32), words.offsets


def _fit_platt_scaling(histogram: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label on the logit, regularised towards the identity for small samples."""
    # Collects only one row per logit bin of width 0.1.
    bins = histogram.groupBy("logit").agg(F.sum("toxic"), F.sum("texts")).collect()
    logits, toxic_counts, total_counts = np.reshape(sorted(bins), (-1, 3)).T
    features = np.stack([logits + 0.05, np.ones_like(logits)], axis=1)
    identity = np.array([1.0, 0.0])
    coefficients = identity
    penalty = np.diag([10.0, 1.0])
    for _ in range(200):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (total_counts * predicted - toxic_counts) + penalty @ (
            coefficients - identity
        )
        step = np.linalg.solve(
            (features.T * total_counts * predicted * (1 - predicted)) @ features
            + penalty,
            gradient,
        )
        coefficients = coefficients - step / max(1, 10 * np.abs(step).max())
    return max(float(coefficients[0]), 0.01), float(coefficients[1])


def _tune_thresholds(histogram: DataFrame) -> DataFrame:
    """Select the best-F1 threshold per language with enough examples, breaking ties by closeness to the default."""
    language_window = Window.partitionBy("lang")
    descending_window = language_window.orderBy(desc("logit"))
    toxic_count = F.sum("toxic").over(language_window)
    total_count = F.sum("texts").over(language_window)
    candidates = histogram.dropna().select(
        "lang",
        ((col("score") + lead("score", default=0.0).over(descending_window)) / 2).alias(
            "threshold"
        ),
        (
            2
            * F.sum("toxic").over(descending_window)
            / (F.sum("texts").over(descending_window) + toxic_count)
        ).alias("f1"),
        least(toxic_count, total_count - toxic_count).alias("examples"),
    )
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_threshold = F.max(ranking_key)["threshold"].alias("threshold")
    return materialise(
        candidates.filter(col("examples") >= MIN_EXAMPLES)
        .groupBy("lang")
        .agg(best_threshold)
    )


def _calibrated_score(slope: float, intercept: float) -> Column:
    return 1 / (1 + exp(-(col("logit") * slope + intercept)))
