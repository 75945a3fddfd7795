"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy per character. It is
rejected if that value exceeds the language's baseline by more than a tolerance calibrated on holdout
texts. Input is normalised to lower-case letters and combining marks; any run of other characters becomes one space.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from martwright.llm.arrays import (
    Batches,
    factorise,
    from_binary,
    lengths_to_offsets,
    reduce_rows,
    rebatch_by_text_size,
    to_binary,
)
from martwright.llm.frames import (
    broadcast_or_salted_join,
    limit_arrow_batches,
    map_batches,
    valid_utf8_text,
)
from martwright.llm.kneser_ney import KneserNey, PrunedNgramStats, hash_ngrams
from martwright.llm.sharing import PortableBroadcast
from martwright.sources.scratch import materialise

UNDETERMINED = "und"

# At this length, sampling noise roughly equals the topic variation between long texts in one language.
STABLE_LENGTH_CHARS = 100

# Allow long texts at least one excess bit per character, however little the holdout texts vary.
MIN_TOLERANCE = STABLE_LENGTH_CHARS**0.5

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, characters bigint, rejected boolean"
_HOLDOUT_MODULUS = 10
# Each distinct n-gram is scored once per chunk, so larger chunks need fewer model lookups overall.
_CHUNK_BYTES = 3 << 19
_SPACE = ord(" ")
_SYMBOL_BYTES = 4


@dataclass(frozen=True)
class LanguageModels:
    """The model, baseline bits per character and rejection tolerance for each language, in code point order."""

    order: int
    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    usual: np.ndarray
    tolerances: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text."""
        ngrams, ngram_ids, offsets, char_counts = _extract_ngrams(texts, self.order)
        # The last row is a sentinel for an undetermined language. It is the minimum only if there are no models.
        bits = np.full(
            (len(self.models) + 1, len(texts)), np.finfo(np.float32).max, np.float64
        )
        for row, model in zip(bits, self.models):
            neg_log_probs = np.where(
                ngrams[:, -1] > 0, -np.log2(model.probabilities(ngrams)), 0
            )
            row[:] = reduce_rows(np.add, neg_log_probs.take(ngram_ids), offsets)
        best = np.where(char_counts > 0, bits.argmin(axis=0), len(self.models))
        is_unknown = best == len(self.models)
        lengths = np.maximum(char_counts, 1)
        entropy = bits.min(axis=0) / lengths
        excess = (entropy - np.append(self.usual, 0)[best]) / np.sqrt(
            1 / lengths + 1 / STABLE_LENGTH_CHARS
        )
        prediction = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": np.where(
                is_unknown, 0, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            ),
            "cross_entropy": pa.array(entropy, mask=is_unknown),
            "characters": char_counts,
            "rejected": (char_counts == 0)
            | (excess > np.append(self.tolerances, np.inf)[best]),
        }
        return pa.record_batch(prediction).to_struct_array()


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Train on the full text of every row of ``docs`` (text, lang) with a language label and at least one letter.

    At most ``max_grams`` highest-order n-grams are stored, split evenly across languages. Each language
    keeps its most frequent n-grams, and the pruned probability mass goes to the back-off. Context totals
    and lower orders use every n-gram, and lower orders have no size limit. Rejection is calibrated on a
    10% holdout set, scored by models trained without it, so that at most ``false_rejection_rate`` of it
    would be rejected. A language with no holdout texts rejects nothing.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_utf8_text()
    )
    labelled = labelled.withColumn(
        "held_back", pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    )
    ngram_counts = (
        _prune_ngrams(_count_ngrams(labelled, order), order, max_grams)
        .toArrow()
        .sort_by("gram")
    )
    languages = tuple(sorted(ngram_counts["lang"].unique().to_pylist()))
    tables = [
        ngram_counts.filter(pc.field("lang") == language) for language in languages
    ]

    def fit_models(
        count_col: str, calibration: dict[str, tuple[float, float]]
    ) -> LanguageModels:
        models = (_build_model(table, count_col, order) for table in tables)
        baselines, tolerances = np.reshape(
            [calibration.get(language, (0, np.inf)) for language in languages], (-1, 2)
        ).T
        return LanguageModels(order, languages, tuple(models), baselines, tolerances)

    return fit_models(
        "count",
        _calibrate(
            labelled.filter("held_back"),
            fit_models("count_in_trial", {}),
            false_rejection_rate,
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy``, ``characters`` and ``rejected``.

    Predictions use the full text and no other features. ``score`` is the language's probability among
    the trained languages; ties are broken by code point order. Null texts and texts without letters are
    labelled ``und`` with score 0 and rejected. If no languages were trained, all other texts are also
    ``und`` but are not rejected. Rows with duplicate or null ids are scored normally, extra columns are
    ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, models).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.filter(~_predict_language(docs.sparkSession, models)["rejected"])


def _predict_language(spark: SparkSession, models: LanguageModels) -> Column:
    limit_arrow_batches(spark)
    broadcast_models = PortableBroadcast(spark, models)

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        chunks = rebatch_by_text_size([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays(
            [broadcast_models.value.classify(chunk["text"]) for chunk in chunks]
        )

    return classify(valid_utf8_text())


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``, both with (``count``) and without (``count_in_trial``) the holdout set."""
    keys = ["lang", "held_back"]

    def count_batches(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(
            _split_batches_by_key(batches, keys), _CHUNK_BYTES
        ):
            ngrams, ngram_ids, _, _ = _extract_ngrams(chunk["text"], order)
            valid_ids = np.flatnonzero(ngrams[:, -1])
            packed = to_binary(
                ngrams[valid_ids].ravel(), np.arange(len(valid_ids) + 1) * order
            )
            key_columns = {
                key: pa.repeat(chunk[key][0], len(valid_ids)) for key in keys
            }
            yield pa.record_batch(
                key_columns
                | {"gram": packed, "count": np.bincount(ngram_ids)[valid_ids]}
            )

    counts = map_batches(
        labelled,
        count_batches,
        "lang string, held_back boolean, gram binary, count bigint",
    )
    train_count = F.sum(when(col("held_back"), 0).otherwise(col("count"))).alias(
        "count_in_trial"
    )
    return materialise(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"), train_count)
    )


def _split_batches_by_key(batches: Batches, keys: list[str]) -> Batches:
    """Split batches so that all rows in each output batch have the same values for ``keys``."""
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        for row_indices in indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "list")]
        )["row_list"]:
            yield batch.take(row_indices.values)


def _prune_ngrams(counts: DataFrame, order: int, max_grams: int) -> DataFrame:
    """Use a histogram to keep each language's most frequent n-grams within its quota of ``max_grams``.

    Retained n-grams have ``kind`` set to ``stored``. The rest are summed per ``context`` and counted per ``ending``.
    """
    quota = max_grams // max(1, counts.select("lang").distinct().count())
    # Bands are powers of two, each split 16 ways by hash, so a language has at most about 1,000 bands.
    banded = counts.withColumn(
        "band", floor(log2("count")) * 16 + pmod(xxhash64("gram"), lit(16))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    bands = (
        banded.groupBy("lang", "band")
        .count()
        .select("lang", "band", (running_total <= quota).alias("is_stored"))
    )
    count_cols = ("count", "count_in_trial")
    lower_order_bytes = (order - 1) * _SYMBOL_BYTES
    occurrences = [col(name) for name in count_cols]
    indicators = [least(name, lit(1)).alias(name) for name in count_cols]

    def build_entry(kind: str, ngram: Column, values: list[Column]) -> Column:
        return struct(lit(kind).alias("kind"), ngram.alias("gram"), *values)

    stored = build_entry("stored", col("gram"), occurrences)
    context = build_entry(
        "context", substring("gram", 1, lower_order_bytes), occurrences
    )
    suffix = build_entry(
        "ending", substring("gram", 1 + _SYMBOL_BYTES, lower_order_bytes), indicators
    )
    entries = inline(
        when(col("is_stored"), array(stored)).otherwise(array(context, suffix))
    )
    exploded = broadcast_or_salted_join(
        banded, materialise(bands), ["lang", "band"], "gram"
    ).select("lang", entries)
    return exploded.groupBy("lang", "kind", "gram").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _build_model(entries: pa.Table, count_col: str, order: int) -> KneserNey:
    """Build a model from one language's ``_prune_ngrams`` output, using the counts in ``count_col``."""

    def read_entries(kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = entries.filter(pc.equal(entries["kind"], kind))
        return (
            from_binary(rows["gram"], "<u4")[0].reshape(len(rows), width),
            rows[count_col].to_numpy(),
        )

    pruned = PrunedNgramStats(
        *read_entries("context", order - 1), *read_entries("ending", order - 1)
    )
    return KneserNey.from_counts(*read_entries("stored", order), pruned)


def _calibrate(
    holdout: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Compute each language's baseline cross-entropy and tolerance from correctly classified holdout texts."""
    predictions = holdout.select(
        "lang", _predict_language(holdout.sparkSession, models).alias("prediction")
    )
    correct = materialise(predictions.select("lang", "prediction.*")).filter(
        "lang = lang_pred AND characters > 0"
    )
    mean_entropy = F.round(
        F.sum(col("cross_entropy") * col("characters")) / F.sum("characters"), 3
    )
    baselines = materialise(correct.groupBy("lang").agg(mean_entropy.alias("usual")))
    excess = (col("cross_entropy") - col("usual")) / sqrt(
        1 / col("characters") + 1 / STABLE_LENGTH_CHARS
    )
    with_baselines = broadcast_or_salted_join(
        correct, baselines, ["lang"], "cross_entropy"
    )
    histogram = with_baselines.groupBy(
        "lang", "usual", ceil(excess).alias("excess")
    ).count()
    lang_window = Window.partitionBy("lang")
    coverage = F.sum("count").over(lang_window.orderBy("excess")) / F.sum("count").over(
        lang_window
    )
    upper_tail = histogram.withColumn("covered", coverage).filter(
        col("covered") >= 1 - false_rejection_rate
    )
    # Collects only one row per trained language.
    calibration = upper_tail.groupBy("lang", "usual").agg(F.min("excess")).collect()
    return {
        lang: (baseline, max(tolerance, MIN_TOLERANCE))
        for lang, baseline, tolerance in calibration
    }


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the n-gram id at each position, text offsets into the ids, and character counts.

    Each text is left-padded with zeros to give its first characters a context. N-grams ending in zero are padding.
    """
    symbols, offsets = _encode_symbols(texts)
    padded = np.insert(
        symbols,
        np.repeat(np.append(0, offsets[:-1]), [order - 1] + [order] * len(texts)),
        0,
    )
    windows = sliding_window_view(padded, order)
    unique_hashes, ngram_ids = factorise(hash_ngrams(windows))
    window_indices = np.empty(len(unique_hashes), np.int64)
    window_indices[ngram_ids] = np.arange(len(ngram_ids))
    return (
        windows[window_indices],
        ngram_ids,
        offsets + order * np.arange(len(offsets)),
        np.diff(offsets),
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points, with one space after each word, and the text offsets into them."""
    strings = texts.cast(pa.string())
    with_letters = pc.if_else(pc.match_substring_regex(strings, r"\p{L}"), strings, "")
    padded = pc.binary_join_element_wise(with_letters, "", " ")
    code_points = np.frombuffer(
        str(from_binary(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lookup = np.full(code_points.max() + 1, _SPACE, "<u4")
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    symbols = lookup.take(code_points)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    lengths = np.add.reduceat(
        keep_mask,
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1],
        dtype=np.int64,
    )
    return symbols[keep_mask], lengths_to_offsets(lengths)
