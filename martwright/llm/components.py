"""Connected components over integer node ids, using edge contraction within tasks and pointer jumping across them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, pmod, xxhash64

from martwright.llm.arrays import Batches
from martwright.llm.frames import salted_join, shard_count
from martwright.sources.scratch import materialise

EDGE_SCHEMA = "node bigint, root bigint"

EDGES_PER_SHARD = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``input_edges`` follows ``EDGE_SCHEMA``. Root nodes get no output row.
    """
    edges = materialise(
        input_edges.select("node", "root").mapInArrow(_contract_batches, EDGE_SCHEMA)
    )
    while True:
        nodes = materialise(_summarise_nodes(edges))
        if nodes.filter(
            (col("parent") != col("last_parent")) | col("is_parent")
        ).isEmpty():
            return nodes.select("node", col("parent").alias("root"))
        parents = nodes.select(col("node").alias("root"), "parent")
        joined = salted_join(edges, parents, ["root"], "node", "left")
        shard = pmod(
            xxhash64("node"), lit(shard_count(edges, edges.count(), EDGES_PER_SHARD))
        )
        sharded = joined.select(
            "node", coalesce("parent", "root").alias("root"), shard.alias("shard")
        )
        edges = materialise(
            sharded.groupBy("shard").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with their component's smallest id, given undirected edges ``(src[i], dst[i])``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _summarise_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-root node's minimum and maximum parent, and whether it is itself a parent."""
    endpoints = edges.unionByName(
        edges.select(col("root").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.min("root").alias("parent"),
            F.max("root").alias("last_parent"),
            bool_or(col("root").isNull()).alias("is_parent"),
        )
        .dropna()
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract each connected component into a star centred on its smallest node id."""
    nodes, node_indices = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = nodes[min_component_labels(len(nodes), *node_indices.reshape(2, -1))]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _contract_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()
