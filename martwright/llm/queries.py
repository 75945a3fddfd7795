"""Queries that run each operator with production parameters on a full table from a directory of Parquet tables."""

from __future__ import annotations

import uuid
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from martwright.llm.arrays import Batches
from martwright.llm.exact_copies import find_exact_duplicates
from martwright.llm.extraction import extract_main_text, infer_wrappers
from martwright.llm.frames import map_batches, text_or_empty
from martwright.llm.language import identify_languages, train_language_models
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import Mix, assign_cyclic_weights, plan_mix, count_words
from martwright.llm.near_copies import find_near_duplicates
from martwright.llm.near_vectors import find_near_duplicate_vectors
from martwright.llm.packing import tokenize_and_split, pack_pieces
from martwright.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from martwright.llm.tokens import TOKEN_DTYPE, resolve_vocabulary_path
from martwright.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_toxicity
from martwright.sources.scratch import materialise, get_scratch_dir

SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def plan_standard_mix(word_counts: DataFrame) -> Mix:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 150% of all words and at most two passes per source."""
    return plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, (3, 1, 2)),
        scale=1.5,
        max_passes=2,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled by the standard mix."""
    word_counts = count_words(read_table(spark, folder, "documents"))
    decisions = plan_standard_mix(word_counts).decisions(word_counts)
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and rejection flag, using models fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence phrase positions and the labels of its matched phrases and templates.

    ``score`` is the highest containment; a phrase match counts as full containment.
    """

    def join_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    max_containment = when(size("phrases") > 0, 1.0).otherwise(
        array_max("notices.containment")
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        join_labels(col("phrases.label")).alias("base_labels"),
        join_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(max_containment, lit(0.0)).alias("score"),
    )


def pack_standard_sequences(
    docs: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of ``SEQUENCE_TOKENS`` and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        docs,
        resolve_vocabulary_path("word_bpe_49k.json", vocabularies),
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Pack all documents into sequences with the standard parameters."""
    return pack_standard_sequences(read_table(spark, folder, "documents"), vocabularies)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labels in the training split.

    ``predicted`` uses a global threshold, while ``flagged`` uses the threshold for the document's language.
    """
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "flagged"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its duplicate cluster, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingles and its duplicate cluster at Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), width=5, percent=80
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy, the number of copies, and the SHA-256 of its text."""
    docs = read_table(spark, folder, "documents")
    digests = docs.select("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    return find_exact_duplicates(docs).join(digests, "doc_id")


def token_file_index(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's start offset, length and checksum.

    ``target`` defaults to a new directory under the shared scratch directory.
    """
    target = target or f"{get_scratch_dir(spark)}/tokens-{uuid.uuid4().hex}"
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json", vocabularies)
    write_token_files(
        read_table(spark, folder, "documents"), target, vocabulary_path, end_id=2
    )
    token_df = read_token_files(spark, target)
    checksum_df = map_batches(
        token_df, _compute_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return with_token_offsets(materialise(checksum_df)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _is_held_out() -> Column:
    """Flag the deterministic 25% of documents that are excluded from all model training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["token_ids"].values.to_numpy().view(TOKEN_DTYPE)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["token_ids"].offsets.to_numpy())
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
