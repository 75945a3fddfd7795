"""Weighted source mixing with hash-threshold histograms, using only DataFrame operations.

Each source's target is split into full passes and a remainder. The remainder is filled by sampling the
documents whose hash is below a threshold. To find it, sizes are summed by source and hash bucket, and
the bucket that crosses the budget is subdivided until one document remains; documents are never sorted.
The hash is independent of the budget, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.llm.frames import broadcast_or_salted_join, text_or_empty
from martwright.operators.numbering import number_rows
from martwright.sources.scratch import materialise

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` has one row per source, with no limit on the number of sources."""

    sources: DataFrame
    seed: int

    def decisions(self, sizes: DataFrame) -> DataFrame:
        """Return ``sizes`` (doc_id, source, size) with ``source_size``, ``target``, ``copies`` and ``taken`` added."""
        sampled_size = (null_to_zero("row.size") * col("copies")).alias("taken")
        with_copies = self._with_copies(sizes.select("doc_id", "source", "size"))
        return with_copies.select(
            "row.*", "source_size", "target", "copies", sampled_size
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` (doc_id, source), emitting each row's planned number of copies with all columns."""
        repeats = array_repeat(lit(0), col("copies").cast("int"))
        return self._with_copies(docs).select("row", explode(repeats)).select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        keyed = docs.select(struct("*").alias("row"), _source_key(), _hash(self.seed))
        copies = col("passes") + (col("hash") < col("threshold")).cast("long")
        return broadcast_or_salted_join(
            keyed, self.sources, ["key"], "hash"
        ).withColumn("copies", copies)


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the count of words delimited by ASCII whitespace (0 for null text)."""
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return materialise(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(
        materialise(sizes.select("source", _source_key()).distinct()), "key", "place"
    )
    weight = get(
        lit([float(value) for value in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, scale: float, max_passes: float, seed: int = 0
) -> Mix:
    """Allocate ``scale`` times the total of ``sizes`` (doc_id, source, size) by ``weights`` (source, weight).

    Each target is capped at ``max_passes`` times the source's size, and the excess is redistributed by
    weight among the other sources. A source's sampled size is within half a document of its target.

    Null is treated as a regular source, sources without a weight contribute nothing, and null sizes count as 0.
    Within a source, rows with the same id (including null) all count and get the same number of copies.
    Extra columns are ignored, and empty input produces an empty mix. ``sizes`` is read several times, so
    materialise it first if it is expensive to compute.
    """
    hashed = sizes.select(
        _source_key(), _hash(seed), null_to_zero("size").alias("size")
    )
    source_sizes = hashed.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialise(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    size_cap = col("source_size") * float(max_passes)
    target = least(
        size_cap, col("weight") * _solve_size_per_weight(sources, scale, size_cap)
    )
    rounded_target = F.round(target).cast("long")
    size = greatest("source_size", lit(1))
    allocation_cols = alias_columns(
        target=target,
        passes=call_function("div", rounded_target, size),
        budget=rounded_target % size,
    )
    targets = sources.select("key", "source_size", *allocation_cols)
    thresholds = find_thresholds(hashed, targets.filter(col("budget") > 0))
    return Mix(
        materialise(
            targets.join(thresholds, ["key", "budget"], "left").fillna({"threshold": 0})
        ),
        seed,
    )


def find_thresholds(hashed: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``key`` and ``budget``, find the hash ``threshold`` below which the total size is closest to the budget.

    ``hashed`` has columns key, hash and size. A key may have any number of budgets, each less than its
    total size. All budgets share the same scans of the data, and their samples are nested.
    """
    pending = budgets.select(
        "key",
        "budget",
        col("budget").alias("missing"),
        lit(0).cast("long").alias("parent"),
    )
    has_single_hash = col("lowest") == col("highest")
    nearest_threshold = col("lowest") + (2 * col("missing") >= col("size")).cast("long")
    candidates, thresholds = hashed, []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("hash", shift))
        boundaries = materialise(_find_boundary_buckets(candidates, pending))
        thresholds.append(
            boundaries.filter(has_single_hash).select(
                "key", "budget", nearest_threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter(~has_single_hash)
        if unresolved.isEmpty():
            break
        candidates = materialise(
            broadcast_or_salted_join(
                candidates,
                unresolved.select("key", "bucket"),
                ["key", "bucket"],
                "hash",
                "left_semi",
            )
        )
        pending = unresolved.select(
            "key", "budget", "missing", col("bucket").alias("parent")
        )
    return reduce(DataFrame.unionByName, thresholds)


def _find_boundary_buckets(candidates: DataFrame, pending: DataFrame) -> DataFrame:
    """Find the bucket that exhausts each search's remaining budget (``missing``), and the budget left at its start."""
    histogram = candidates.groupBy("key", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    # Window partitions stay small: each parent has at most 2 ** BUCKET_BITS buckets.
    preceding_size = F.sum("size").over(
        Window.partitionBy("key", "parent").orderBy("bucket")
    ) - col("size")
    return (
        histogram.withColumn("parent", shiftright("bucket", BUCKET_BITS))
        .withColumn("before", preceding_size)
        .join(pending, ["key", "parent"])
        .withColumn("missing", col("missing") - col("before"))
        .filter((col("missing") >= 0) & (col("missing") < col("size")))
    )


def _solve_size_per_weight(sources: DataFrame, scale: float, size_cap: Column) -> float:
    """Compute the target size per unit of weight, redistributing the excess until no more sources reach their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = size_cap <= col("weight") * size_per_weight
        remaining_size, uncapped_weight = sources.agg(
            F.sum("source_size") * float(scale)
            - F.sum(when(is_capped, size_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_size / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_size / uncapped_weight


def _source_key() -> Column:
    """Build a non-null string join key from ``source`` that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "key"
    )


def _hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - HASH_BITS).alias(
        "hash"
    )
