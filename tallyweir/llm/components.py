"""Distributed connected components over a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from tallyweir.session import freeze


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``member`` with its minimum reachable id, ``component``. Root nodes are omitted.

    ``input_edges`` has two id columns and is treated as undirected. Every node takes its minimum
    neighbour as its parent, and each edge is then rewired to the parents of its endpoints. This
    roughly halves every path and is repeated until the graph is a star forest. Adjacency lists are
    never collected: the minimum is partially aggregated before the shuffle, and adaptive query
    execution can split both joins on a skewed id.
    """
    src, dst = input_edges.columns
    edges = freeze(
        input_edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("member"), least(src, dst).alias("component"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = freeze(_shortcut_edges(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.select(
        posexplode(array("member", "component")).alias("is_target", "node")
    )
    out_degree = count_if(col("is_target") == 0)
    node_counts = endpoints.groupBy("node").agg(
        (out_degree + F.max("is_target")).alias("uses")
    )
    return node_counts.filter(col("uses") > 1).count() == 0


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = freeze(edges.groupBy("member").agg(F.min("component").alias("least")))
    src_parent = col("near")
    dst_parent = coalesce("far", "component")
    min_parent = least(src_parent, dst_parent).alias("component")
    max_parent = greatest(src_parent, dst_parent).alias("member")
    rewired_edges = array(struct("member", min_parent), struct(max_parent, min_parent))
    return (
        edges.join(parents.toDF("member", "near"), "member")
        .join(parents.toDF("component", "far"), "component", "left")
        .select(inline(rewired_edges))
        .filter(col("member") != col("component"))
        .distinct()
    )
