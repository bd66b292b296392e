"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import vector
from upkeep.functions.draws import random_bits
from upkeep.operators.joins import join_lookup
from upkeep.sources.workspace import materialize, materialize_with_aggregates

# Graphs with at most this many edges are processed in a single task.
SMALL_GRAPH_EDGES = 1_000_000


def union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Run union-find on the edges (`first`, `second`). `roots` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_small_graph(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([vector(edges["a"]), vector(edges["b"])]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                union_sets(np.arange(len(nodes)), *np.split(endpoints, 2))
            ],
        }
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `labels` with that node's `component`."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        join_lookup(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the smallest node in its `component`, ignoring self-loops.

    Large graphs are contracted first: each node becomes a hub with probability 1/2, and non-hubs merge into a
    neighbouring hub. Each round is expected to remove at least a quarter of the nodes, even from a long chain.
    """
    normalized_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges, (edge_count,) = materialize_with_aggregates(
        normalized_edges.distinct(), F.count("*")
    )
    if edge_count <= SMALL_GRAPH_EDGES:
        return edges.groupBy().applyInArrow(
            _label_small_graph, "node bigint, component bigint"
        )

    a_is_hub, b_is_hub = (
        random_bits(f"hubs at depth {depth}", endpoint) > 0 for endpoint in ("a", "b")
    )
    edges_by_non_hub = edges.filter(a_is_hub != b_is_hub).groupBy(
        F.when(a_is_hub, F.col("b")).otherwise(F.col("a")).alias("node")
    )
    min_hub = F.min(F.when(a_is_hub, F.col("a")).otherwise(F.col("b")))
    node_to_hub = materialize(edges_by_non_hub.agg(min_hub.alias("component")))

    contracted_labels = connected_components(
        relabel(relabel(edges, "a", node_to_hub), "b", node_to_hub), depth + 1
    )
    hub_labels = node_to_hub.union(node_to_hub.select("component", "component"))
    labels = materialize(
        relabel(hub_labels, "component", contracted_labels)
        .unionByName(contracted_labels)
        .distinct()
    )
    canonical_labels = (
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize(relabel(labels, "component", canonical_labels))
