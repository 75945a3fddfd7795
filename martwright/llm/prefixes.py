"""Shingle sets and their prefixes, ordered by corpus frequency, for prefix filtering in an exact similarity join.

Under any global ordering, two sets with a Jaccard similarity of ``t`` share an element among the first
``size - ceil(t * size) + 1`` of each. With the rarest shingles first, most prefixes contain only
shingles unique to their document, and those documents are pruned from the join immediately.

Frequencies are counted over every shingle. To keep that shuffle near the size of the corpus, each shingle
is encoded as a bucket number plus 32 bits and packed into binary blocks. Colliding shingles are counted
as one, which can add false-positive candidates but never causes false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from martwright.llm.arrays import (
    Batches,
    find_sorted,
    from_binary,
    lengths_to_offsets,
    ranges,
    mix64,
    rebatch_by_text_size,
    to_binary,
)
from martwright.llm.frames import map_batches, bitmap_prefilter, shard_count
from martwright.llm.words import NOT_SPACE, hash_shingles, split_words
from martwright.sources.scratch import materialise

SHINGLES_PER_BUCKET = 1_000_000

# The most common shingles would skew their buckets, so they bypass the frequency count and sort last.
MAX_COMMON_SHINGLES = 200_000
COMMON_FROM = 1000

_CHUNK_BYTES = 1 << 21
_REPEATS_IN_CHUNK = 3
_COMMON_RANK = 1 << 31


def summarise_shingle_sets(
    texts: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the set ``size`` and ``digest`` per ``doc_id``, and the most common shingles by ascending frequency."""

    def summarise_batches(batches: Batches) -> Batches:
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, width):
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {"key": doc_ids, "size": np.diff(offsets), "digest": digests}
            )
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            repeated_idx = np.flatnonzero(counts >= _REPEATS_IN_CHUNK)
            null_digests = pa.nulls(len(repeated_idx), pa.binary())
            yield pa.record_batch(
                {
                    "key": unique_shingles[repeated_idx],
                    "size": counts[repeated_idx],
                    "digest": null_digests,
                }
            )

    # Compute both in one pass: rows with a digest are document summaries, the rest are per-chunk shingle counts.
    stats = materialise(
        map_batches(texts, summarise_batches, "key bigint, size bigint, digest binary")
    )
    shingle_counts = (
        stats.filter(col("digest").isNull())
        .groupBy("key")
        .agg(F.sum("size").alias("size"))
    )
    common_shingles = (
        shingle_counts.filter(col("size") >= COMMON_FROM)
        .orderBy(desc("size"), "key")
        .limit(MAX_COMMON_SHINGLES)
    )
    summaries = stats.filter(col("digest").isNotNull()).withColumnRenamed(
        "key", "doc_id"
    )
    return summaries, np.array(
        [row.key for row in reversed(common_shingles.collect())], np.int64
    )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``shingles``: each text's sorted, distinct 64-bit shingle hashes as bytes."""

    def serialise_shingles(batches: Batches) -> Batches:
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, width):
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingles": to_binary(shingles, offsets)}
            )

    return map_batches(texts, serialise_shingles, "doc_id bigint, shingles binary")


def find_shared_prefixes(
    texts: DataFrame,
    sizes: DataFrame,
    common_shingles: np.ndarray,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the documents in ``sizes`` (doc_id, size) whose prefix contains a shingle shared with another document.

    Adds ``shared``, the number of shared shingles in the whole set, and ``prefix``, the ordered shared
    shingles in the prefix. Shingles unique to the document sort before all of them.
    """
    n_buckets = shard_count(
        sizes, sizes.agg(F.sum("size")).first()[0] or 0, SHINGLES_PER_BUCKET
    )
    broadcast_common = texts.sparkSession.sparkContext.broadcast(
        (np.sort(common_shingles), np.argsort(common_shingles))
    )

    def bucket_by_doc_id(doc_ids: np.ndarray) -> np.ndarray:
        return mix64(doc_ids.view(np.uint64)).view(np.int64) % n_buckets

    def partition_shingles(batches: Batches) -> Batches:
        keys, ranks = broadcast_common.value
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, width):
            docs = np.repeat(doc_ids.to_numpy(), np.diff(offsets))
            routes = (shingles >> 32) % n_buckets
            codes = shingles.astype(np.uint32)
            common_idx = find_sorted(keys, shingles)
            is_common = common_idx >= 0
            routes[is_common] = n_buckets + bucket_by_doc_id(docs[is_common])
            codes[is_common] = ranks[common_idx[is_common]]
            yield _pack_by_route(routes, docs=docs, codes=codes)

    def rank_by_frequency(blocks: pa.Table) -> pa.Table:
        bucket = blocks["route"][0].as_py()
        docs, codes = (
            from_binary(blocks["docs"], "i8")[0],
            from_binary(blocks["codes"], "u4")[0],
        )
        if bucket >= n_buckets:
            ranks, tokens = codes + np.uint32(_COMMON_RANK), -1 - codes.astype(np.int64)
        else:
            _, inverse, counts = np.unique(
                codes, return_inverse=True, return_counts=True
            )
            ranks, tokens = (
                counts.astype(np.uint32)[inverse],
                codes.astype(np.int64) | bucket << 32,
            )
        docs, tokens, ranks = (column[ranks > 1] for column in (docs, tokens, ranks))
        return pa.table(
            _pack_by_route(
                bucket_by_doc_id(docs), docs=docs, tokens=tokens, ranks=ranks
            )
        )

    def build_prefixes(blocks: pa.Table) -> pa.Table:
        docs = from_binary(blocks["docs"], "i8")[0]
        tokens = from_binary(blocks["tokens"], "i8")[0]
        order = np.lexsort((tokens, from_binary(blocks["ranks"], "u4")[0], docs))
        doc_ids, starts, shared_counts = np.unique(
            docs[order], return_index=True, return_counts=True
        )
        # Set sizes are not known here, so use the upper bound: a prefix is longest when all shingles are shared.
        max_lengths = shared_counts + (-percent * shared_counts // 100) + 1
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(max_lengths), tokens[order[ranges(starts, max_lengths)]]
        )
        return pa.table(
            {"doc_id": doc_ids, "shared": shared_counts, "prefix": prefixes}
        )

    prefix_length = expr(f"int(shared - (size * {percent} + 99) div 100 + 1)")
    return (
        map_batches(
            bitmap_prefilter(texts, sizes),
            partition_shingles,
            "route bigint, docs binary, codes binary",
        )
        .groupBy("route")
        .applyInArrow(
            rank_by_frequency, "route bigint, docs binary, tokens binary, ranks binary"
        )
        .groupBy("route")
        .applyInArrow(
            build_prefixes, "doc_id bigint, shared bigint, prefix array<bigint>"
        )
        .join(sizes, "doc_id")
        .filter(prefix_length > 0)
        .select(
            *sizes.columns,
            "shared",
            F.slice("prefix", 1, prefix_length).alias("prefix"),
        )
    )


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk's document ids, their sorted distinct shingle hashes, and the per-document offsets."""
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"], NOT_SPACE)
        hashes, offsets = hash_shingles(words.hashes, words.offsets, width)
        shingles = hashes.view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, np.bool_)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_idx = np.flatnonzero(is_first)
        yield chunk["doc_id"], shingles[unique_idx[:-1]], np.searchsorted(
            unique_idx, offsets
        )


def _pack_by_route(routes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shuffle key (``route``), with each column's values for that key packed as bytes."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    sorted_routes = routes[order]
    starts = np.flatnonzero(np.diff(sorted_routes, prepend=-1))
    offsets = np.append(starts, len(routes))
    packed = {
        name: to_binary(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"route": sorted_routes[starts]} | packed)
