"""Bin packing of documents into training sequences, with repacking guided by a lower bound.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing.
Dual-feasible functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing
problems", 2001) give a lower bound on the number of sequences a partition needs. A partition that
meets the bound is provably optimal and is final. The others reshuffle and repack the pieces of their
least-filled sequences, keeping the new packing only if it uses fewer sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.arrays import Batches, lengths_to_offsets, ranges, to_binary
from martwright.llm.frames import (
    SALT_COLUMN,
    find_hot_keys,
    map_batches,
    valid_utf8_text,
    with_salt,
)
from martwright.llm.tokens import broadcast_encoder
from martwright.sources.scratch import materialise

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"

# Maximum fraction of a partition's pieces to repack when it does not meet its lower bound.
REPACK_FRACTION = 0.5

_ROUNDING_STEPS = 20
_PIECE_KEY = ["doc_id", "piece"]


def tokenize_and_split(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id``, and split only documents longer than ``capacity``.

    The output follows ``PIECE_SCHEMA``; ``token_ids`` holds little-endian unsigned 32-bit integers. All but
    a document's last piece are full, and a null or empty text yields one single-token piece. Every row is
    processed, including those with a duplicate or null id. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)

    def split_into_pieces(batches: Batches) -> Batches:
        for doc_ids, token_ids, offsets in encoder.value.encode(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "token_ids": to_binary(token_ids, piece_offsets),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), valid_utf8_text()),
        split_into_pieces,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 20_000, exchanges: int = 3
) -> DataFrame:
    """Assign every row of ``pieces`` (doc_id, piece, and a length from 1 to ``capacity``) to a sequence.

    Adds ``sequence_id``, the ``offset`` within it (pieces are contiguous), and ``certified``: whether the
    partition that last packed the piece met its lower bound. Existing columns with these names are replaced;
    others are preserved. Ties in length are broken by id and piece, so the result is deterministic.
    Duplicate rows are all packed, and empty input gives empty output.
    """
    with_row_ids = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    )
    materialised = materialise(with_row_ids)
    # Pack only the keys and lengths; the remaining columns are joined back at the end.
    sizes = materialised.select(
        "serial",
        "row.doc_id",
        "row.piece",
        col("row.length").cast("long").alias("length"),
    )
    null_assignment = dict.fromkeys(("sequence_id", "offset"), lit(None).cast("long"))
    pending = with_salt(
        sizes, find_hot_keys(sizes, _PIECE_KEY), _PIECE_KEY, "serial"
    ).withColumns(null_assignment)

    finalised, n_pending = [], materialised.count()
    for attempt in range(exchanges + 1):
        n_partitions = max(1, -(-n_pending // partition_pieces))
        packed = materialise(
            _pack_partitions(pending, capacity, n_partitions, attempt, exchanges + 1)
        )
        finalised.append(packed.filter(~col("offered")))
        pending = packed.filter("offered")
        if n_partitions == 1 or not (n_pending := pending.count()):
            break
    added_cols = ["sequence_id", "offset", "certified"]
    assigned = materialised.join(
        reduce(DataFrame.unionByName, finalised, pending), "serial"
    )
    return assigned.withColumn("row", col("row").dropFields(*added_cols)).select(
        "row.*", *added_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``PIECE_SCHEMA`` rows into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    # The collected list is bounded: a sequence has at most as many pieces as tokens.
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin it fits in or to a new bin. Return the bins and offsets."""
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        bins.append(bin_id)
        offsets.append(capacity - residual)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function maps lengths so that any set that fits in a bin still fits. This tries the
    identity and rounding to steps of ``1 / k``, each composed with every cutoff. Lengths below the cutoff
    count as zero, and those whose residual capacity is below it count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
    full_bins = len(lengths) - lengths_to_offsets(counts)[capacity - cutoffs + 1]
    dual_feasible_functions = [(sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        dual_feasible_functions.append(
            (np.where(remainders == 0, sizes * k, steps * capacity), k * capacity)
        )
    best_bound = 0
    for mapped_sizes, mapped_capacity in dual_feasible_functions:
        prefix_sums = lengths_to_offsets(mapped_sizes * counts)
        best_bound = max(
            best_bound,
            int(
                (
                    full_bins
                    - (prefix_sums[cutoffs] - prefix_sums[capacity - cutoffs + 1])
                    // mapped_capacity
                ).max()
            ),
        )
    return best_bound


def _pack_partitions(
    pieces: DataFrame, capacity: int, n_partitions: int, attempt: int, max_attempts: int
) -> DataFrame:
    """Hash-partition the pieces, keeping existing sequences together, and pack each partition."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = table["length"].to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"a piece must hold from 1 to {capacity} tokens")
        bins, offsets = pack_best_fit(lengths, capacity)
        if attempt:
            previous_bins = np.unique(
                table["sequence_id"].to_numpy(), return_inverse=True
            )[1]
            if previous_bins.max() <= bins.max():
                bins = previous_bins
                offsets = table["offset"].to_numpy()
        meets_lower_bound = bins.max() + 1 == bin_count_lower_bound(lengths, capacity)
        assignment = {
            "sequence_id": (bins * n_partitions + table["partition"][0].as_py())
            * max_attempts
            + attempt,
            "offset": offsets,
            "certified": np.full(len(bins), meets_lower_bound),
            "offered": _underfilled_bin_mask(lengths, bins, capacity)
            & ~meets_lower_bound,
        }
        return pa.table({name: table[name] for name in passthrough_cols} | assignment)

    passthrough_cols = ["serial", *_PIECE_KEY, "length"]
    schema = pieces.selectExpr(
        *passthrough_cols,
        "sequence_id",
        "offset",
        "true AS certified",
        "true AS offered",
    ).schema
    partition_hash = (
        xxhash64("sequence_id") if attempt else xxhash64(*_PIECE_KEY, SALT_COLUMN)
    )
    partitioned = pieces.withColumn(
        "partition", pmod(partition_hash, lit(n_partitions))
    )
    return partitioned.groupBy("partition").applyInArrow(pack_partition, schema)


def _underfilled_bin_mask(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the pieces in the least-filled bins, up to ``REPACK_FRACTION`` of all pieces."""
    bin_loads = np.bincount(bins, lengths)
    order = np.argsort(bin_loads, kind="stable")
    selected_bins = order[
        np.cumsum(np.bincount(bins)[order]) <= REPACK_FRACTION * len(bins)
    ]
    return np.isin(bins, selected_bins[bin_loads[selected_bins] < capacity])
