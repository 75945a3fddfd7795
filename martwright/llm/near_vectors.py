"""Near-duplicate embeddings: candidates from an inverted multi-index, verified by exact cosine similarity.

Identical vectors are deduplicated into one weighted vector. Each distinct vector is indexed in its nearest
cell and probes only those neighbouring cells with a higher id, so a pair is compared at most once. Large
cells are split into tiles of bounded size, each computed as one matrix product.

Vectors are first shuffled with int8 quantisation, which is precise enough to rule out most probes.
Only the remaining probes are repeated at full precision, and they return match counts and a spanning
forest instead of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.llm.arrays import (
    Batches,
    from_binary,
    lengths_to_offsets,
    ranges,
    to_binary,
)
from martwright.llm.components import connected_components, min_component_labels
from martwright.llm.frames import (
    broadcast_or_salted_join,
    map_batches,
    bitmap_prefilter,
    deduplicate_by_id,
    salted_join,
    exclude_ids,
)
from martwright.llm.multi_index import MultiIndex, fit_multi_index
from martwright.llm.sharing import PortableBroadcast
from martwright.sources.scratch import materialise

# The grid has at most MAX_CODEWORDS squared cells, with at least SAMPLES_PER_CODEWORD sampled vectors per codeword.
MAX_CODEWORDS = 16_384
SAMPLES_PER_CODEWORD = 8

_VECTORS_PER_BATCH = 1024
_INT8_MAX = 127
_FLOAT_TOLERANCE = 1e-9
_PROBE_COLUMNS = ["cell", "is_host", "at_home"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    cell_rows: int = 256,
    tile_rows: int = 1500,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each vector in ``vectors`` (vec_id, embedding).

    Vectors of equal dimension match when the index makes them candidates and their cosine similarity, in double
    precision, is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and that
    vector is kept. Every row is indexed; the codebooks and the probe count needed to reach ``recall`` at the
    threshold are fitted on at most ``sample_rows`` distinct vectors. Recall is higher for closer pairs, and
    identical vectors are always found. Use ``measure_recall`` to check a result.

    A vector that is null, empty, zero or has a null or non-finite element matches nothing. Rows are
    deduplicated by id, keeping the embedding that sorts last; rows with a null id are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "threshold must be from -1 to 1, and recall above 0 and at most 1"
        )
    deduplicated = _deduplicate_by_id(vectors)
    # Use two 64-bit hashes to avoid collisions between different vectors, even on very large tables.
    digest = when(
        _is_usable(), struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    ).alias("digest")
    digests = materialise(deduplicated.select("vec_id", digest))
    distinct = materialise(
        digests.dropna()
        .groupBy("digest")
        .agg(*alias_columns(node=F.min("vec_id"), weight=count("*")))
    )
    n_duplicates = col("weight") - 1
    components = distinct.select(
        "digest", *alias_columns(root="node", n_links=n_duplicates)
    )
    if (n_distinct := distinct.count()) > 1:
        embeddings = deduplicated.withColumnRenamed("vec_id", "node")
        sample = _sample_vectors(embeddings, distinct, sample_rows)
        n_codewords = min(
            math.ceil(math.sqrt(n_distinct / cell_rows)),
            MAX_CODEWORDS,
            -(-len(sample) // SAMPLES_PER_CODEWORD),
        )
        index_dim = max(2, pc.mode(pc.list_value_length(sample))[0]["mode"].as_py())
        index = fit_multi_index(
            _to_unit_vectors(sample, index_dim), n_codewords, threshold, recall, seed
        )
        excluded_nodes = digests.select(col("vec_id").alias("node")).join(
            distinct, "node", "left_anti"
        )
        quantised_probes = _build_quantised_probes(
            exclude_ids(embeddings, excluded_nodes, "node"), index
        )
        candidates = materialise(
            _screen_tiles(
                _group_into_tiles(quantised_probes, tile_rows), threshold
            ).join(distinct, "node")
        )
        matches = materialise(
            _verify_tiles(
                _group_into_tiles(
                    _build_full_precision_probes(embeddings, candidates), tile_rows
                ),
                threshold,
            )
        )
        components = (
            distinct.join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(connected_components(matches), "node", "left")
            .select(
                "digest",
                *alias_columns(
                    root=coalesce("root", "node"),
                    n_links=null_to_zero("links") + n_duplicates,
                ),
            )
        )
    component_id = coalesce("root", "vec_id")
    return salted_join(digests, components, ["digest"], "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    query_every: int = 100,
    tile_rows: int = 1500,
) -> float:
    """Return the recall of ``result``, using the vectors whose id is divisible by ``query_every`` as queries.

    Queries are compared with all rows by brute force, tile by tile. Recall is 1 if there are no true matches.
    """
    valid_vectors = _deduplicate_by_id(vectors).filter(_is_usable())
    is_query = col("vec_id") % query_every == 0
    # Index all rows in cell 1 and probe it with every query.
    roles = when(is_query, lit([True, False])).otherwise(lit([True]))
    probes = valid_vectors.select(
        "embedding",
        _length(),
        *alias_columns(node="vec_id", cell=lit(1), is_host=explode(roles)),
    )

    def count_matches(tile: pa.Table) -> pa.Table:
        queries, indexed, cosines = _tile_cosines(tile)
        is_match = (cosines >= threshold) & (
            queries["node"].to_numpy()[:, None] != indexed["node"].to_numpy()
        )
        return pa.table({"links": [int(is_match.sum())]})

    exact_count = (
        _group_into_tiles(probes, tile_rows)
        .applyInArrow(count_matches, "links bigint")
        .agg(F.sum("links"))
        .first()[0]
    )
    return (
        result.filter(is_query).agg(F.sum("n_links")).first()[0] / exact_count
        if exact_count
        else 1.0
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
    )
    return deduplicate_by_id(df, "vec_id", col("embedding"))


def _is_usable() -> Column:
    # Spark sorts NaN above infinity.
    max_abs = greatest(F.abs(array_min("embedding")), F.abs(array_max("embedding")))
    return (max_abs > 0) & (max_abs < math.inf) & ~exists("embedding", isnull)


def _length() -> Column:
    return size("embedding").alias("length")


def _sample_vectors(
    embeddings: DataFrame, distinct: DataFrame, sample_rows: int
) -> pa.ChunkedArray:
    """Collect the distinct vectors with the smallest digests, in an order independent of partitioning."""
    sampled = embeddings.join(
        broadcast(distinct.orderBy("digest").limit(sample_rows)), "node", "left_semi"
    )
    return (
        sampled.withColumn("hash", xxhash64("embedding"))
        .toArrow()
        .sort_by("hash")["embedding"]
    )


def _build_quantised_probes(embeddings: DataFrame, index: MultiIndex) -> DataFrame:
    """Return one query row per vector and probed ``cell``, plus one indexed row for the vector's own cell.

    A vector also probes its own cell (``at_home``). Every row holds the int8-quantised vector in ``code``.
    """
    broadcast_index = PortableBroadcast(embeddings.sparkSession, index)

    def assign_and_quantise(batches: Batches) -> Batches:
        dim = (
            broadcast_index.value.first.shape[1] + broadcast_index.value.second.shape[1]
        )
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                cells = broadcast_index.value.nearest_cells(
                    _to_unit_vectors(chunk["embedding"], dim)
                )
                probe_mask = cells >= cells[:, :1]
                probed_cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(axis=1)), cells[probe_mask]
                )
                values, offsets = _scale_by_max_abs(chunk["embedding"])
                codes = to_binary(np.rint(values * _INT8_MAX).astype(np.int8), offsets)
                yield pa.record_batch(
                    {"node": chunk["node"], "code": codes, "cells": probed_cells}
                )

    quantised = materialise(
        map_batches(
            embeddings,
            assign_and_quantise,
            "node bigint, code binary, cells array<int>",
        )
    )
    probes = quantised.select(
        "*", posexplode(array_prepend("cells", col("cells")[0])).alias("stop", "cell")
    )
    roles = alias_columns(is_host=col("stop") == 0, at_home=col("stop") == 1)
    return probes.select(
        "node", "code", octet_length("code").alias("length"), "cell", *roles
    )


def _build_full_precision_probes(
    embeddings: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Explode each candidate's probes (``stops``) into rows with its ``weight`` and full-precision ``embedding``."""
    candidate_embeddings = materialise(
        bitmap_prefilter(embeddings, candidates, "node").join(candidates, "node")
    )
    return candidate_embeddings.select(
        "node", "weight", "embedding", _length(), inline("stops")
    )


def _group_into_tiles(probes: DataFrame, tile_rows: int) -> GroupedData:
    """Group rows so that each query/indexed pair with the same cell and dimension shares one size-bounded tile."""
    slice_counts = probes.groupBy("cell").agg(
        ceil(count_if("is_host") / tile_rows).alias("host_slices"),
        ceil(count_if(~col("is_host")) / tile_rows).alias("guest_slices"),
    )
    tiled = broadcast_or_salted_join(
        probes,
        materialise(slice_counts.filter("host_slices * guest_slices > 0")),
        ["cell"],
        "node",
    )
    for slice_col, is_own_side in (
        ("host_slices", col("is_host")),
        ("guest_slices", ~col("is_host")),
    ):
        own_slice = array(pmod(xxhash64("node"), col(slice_col)))
        all_slices = sequence(lit(0), col(slice_col) - 1)
        tiled = tiled.withColumn(
            slice_col, explode(when(is_own_side, own_slice).otherwise(all_slices))
        )
    return tiled.groupBy("cell", "host_slices", "guest_slices", "length")


def _screen_tiles(tiles: GroupedData, threshold: float) -> DataFrame:
    """Return the probes (``stops``) of each ``node`` that may yield a match, allowing for quantisation error."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        is_indexed = tile["is_host"].to_numpy()
        codes = (
            from_binary(tile["code"], "i1")[0].reshape(len(tile), -1).astype(np.float64)
        )
        norms = np.linalg.norm(codes, axis=1, keepdims=True)
        unit_vectors = codes / norms
        # Rounding error is at most 0.5 per element, which bounds the angle between a vector and its code.
        angle_errors = np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
        max_angles = np.minimum(
            math.acos(threshold)
            + angle_errors[~is_indexed]
            + angle_errors[is_indexed].max(initial=0),
            math.pi,
        )
        queries, indexed = _split_queries_and_indexed(tile)
        may_match = (
            unit_vectors[~is_indexed] @ unit_vectors[is_indexed].T
            >= np.cos(max_angles) - _FLOAT_TOLERANCE
        )
        may_match &= ~_redundant_pair_mask(queries, indexed)
        candidates = [
            queries.filter(may_match.any(axis=1)),
            indexed.filter(may_match.any(axis=0)),
        ]
        return pa.concat_tables(candidates).select(["node", *_PROBE_COLUMNS])

    screened = tiles.applyInArrow(
        screen_tile, "node bigint, cell int, is_host boolean, at_home boolean"
    )
    # The collected set is bounded by the index's probe count plus one.
    return screened.groupBy("node").agg(
        collect_set(struct(*_PROBE_COLUMNS)).alias("stops")
    )


def _verify_tiles(tiles: GroupedData, threshold: float) -> DataFrame:
    """Return ``links`` (matches, including duplicates) and ``root`` (minimum connected id) per tile and matched ``node``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        queries, indexed, cosines = _tile_cosines(tile)
        query_ids = queries["node"].to_numpy()
        indexed_ids = indexed["node"].to_numpy()
        query_pos, indexed_pos = np.nonzero(
            (cosines >= threshold) & ~_redundant_pair_mask(queries, indexed)
        )
        nodes, inverse = np.unique(
            np.concatenate([query_ids, indexed_ids]), return_inverse=True
        )
        src = inverse[query_pos]
        dst = inverse[len(queries) + indexed_pos]
        match_counts = np.zeros(len(nodes), np.int64)
        np.add.at(match_counts, src, indexed["weight"].to_numpy()[indexed_pos])
        np.add.at(match_counts, dst, queries["weight"].to_numpy()[query_pos])
        roots = nodes[min_component_labels(len(nodes), src, dst)]
        return pa.table({"node": nodes, "root": roots, "links": match_counts}).filter(
            match_counts > 0
        )

    return tiles.applyInArrow(verify_tile, "node bigint, root bigint, links bigint")


def _split_queries_and_indexed(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(pc.invert(tile["is_host"])), tile.filter(tile["is_host"])


def _redundant_pair_mask(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
    """Return a mask of self-pairs and of one ordering of each pair indexed in the same cell."""
    return queries["at_home"].to_numpy()[:, None] & (
        queries["node"].to_numpy()[:, None] >= indexed["node"].to_numpy()
    )


def _tile_cosines(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    queries, indexed = _split_queries_and_indexed(tile)
    dim = tile["length"][0].as_py()
    return (
        queries,
        indexed,
        _to_unit_vectors(queries["embedding"], dim)
        @ _to_unit_vectors(indexed["embedding"], dim).T,
    )


def _scale_by_max_abs(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of usable vectors, each max-abs scaled so that squaring cannot overflow."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    return (
        values
        / np.repeat(
            np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
        ),
        offsets,
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalise usable vectors and return them as a matrix, truncated or zero-padded to ``dim`` columns."""
    values, offsets = _scale_by_max_abs(vectors)
    starts, lengths = offsets[:-1], np.diff(offsets)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        ranges(starts, np.minimum(lengths, dim))
    ]
    return matrix
