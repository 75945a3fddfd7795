"""Exact deduplication by progressive refinement.

Duplicate candidates are narrowed down by length and then by prefix hash. Only the remaining
candidates are read again and hashed in full. Document text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from martwright.llm.frames import (
    bitmap_prefilter,
    deduplicate_by_id,
    salted_join,
    text_or_empty,
    exclude_ids,
)
from martwright.sources.scratch import materialise


def find_exact_duplicates(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document in ``docs`` (doc_id, text).

    Byte-identical texts are duplicates, and the largest id in each group is kept. Null text is treated
    as an empty string. ``prefix_bytes`` only affects performance: texts of any length are compared by SHA-256.
    Rows that share an id count as one document with the lexicographically greatest text. Rows with a null
    id are excluded. Other columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(
        docs.select("doc_id", text_or_empty()).dropna(), "doc_id", col("text")
    )
    prefix_hash = xxhash64(substring(col("text").cast("binary"), 1, prefix_bytes))
    fingerprints = materialise(
        texts.select(
            "doc_id", octet_length("text").alias("length"), prefix_hash.alias("opening")
        )
    )

    same_length = _filter_duplicate_candidates(fingerprints, ["length"])
    same_prefix = _filter_duplicate_candidates(same_length, ["length", "opening"])
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialise(bitmap_prefilter(texts, same_prefix).select("doc_id", digest))

    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = salted_join(
        digests, groups.filter(col("group_size") > 1), ["digest"], "doc_id"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per document kept by ``find_exact_duplicates``. Rows with a null id pass through."""
    unique_docs = deduplicate_by_id(docs, "doc_id", col("text"))
    return exclude_ids(
        unique_docs, find_exact_duplicates(unique_docs).filter(~col("kept"))
    )


def _filter_duplicate_candidates(fingerprints: DataFrame, keys: list[str]) -> DataFrame:
    """Return the fingerprints that match at least one other on ``keys``."""
    duplicate_keys = (
        fingerprints.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )
    return materialise(
        salted_join(fingerprints, duplicate_keys, keys, "doc_id", "left_semi")
    )
