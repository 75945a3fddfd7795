"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in few iterations even on long chains and never increases the edge count. It only needs each node's
minimum neighbour, so a high-degree node's edges are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.operators.joins import with_group_measures
from martwright.operators.measures import Measure
from martwright.sources.scratch import materialise


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component.

    Roots have no row of their own. Edges are undirected; those with a null endpoint are ignored.
    """
    oriented_edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        alias_columns(node=greatest(src_col, dst_col), root=least(src_col, dst_col))
    )
    edges = materialise(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.select(_edges(("node", "root"), ("root", "node")))
    return (
        _with_min_neighbour(neighbours)
        .filter(col("root") > col("node"))
        .select(alias_columns(node="root", root=least("node", "least")))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(alias_columns(node=relinked_node, root="least"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_measures(
        edges, "node", {"least": Measure(F.min, "root")}, spread_by=["root"]
    )


def _edges(*pairs: tuple[Column | str, Column | str]) -> Column:
    return inline(
        array(*(struct(*alias_columns(node=node, root=root)) for node, root in pairs))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: no node has multiple roots, or both has a root and is one."""
    endpoints = edges.select(_edges(("node", "root"), ("root", lit(None))))
    node_counts = endpoints.groupBy("node").agg(
        count("root").alias("roots"), count("*").alias("mentions")
    )
    return node_counts.filter((col("roots") > 0) & (col("mentions") > 1)).isEmpty()
