"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import rebatch_by_rows
from starloom.operators.joins import join_lookup
from starloom.runtime import checkpoint

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots and isolated nodes are omitted.

    `edges` has two integer columns and is treated as undirected; duplicates and self-loops are allowed. Each task
    first contracts its own edges into stars. Large-star and small-star steps (Kiveris et al., 2014) then merge stars
    across tasks, in a number of iterations logarithmic in the length of the longest chain. These steps use only
    aggregations and joins, so a high-degree node is never left to a single task.
    """

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_rows(batches, links_per_task):
            yield local_star_edges(table["node"].to_numpy(), table["root"].to_numpy())

    while True:
        edges = checkpoint(edges.toDF("node", "root"))
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        forest = checkpoint(
            edges.coalesce(num_partitions).mapInArrow(contract_edges, EDGE_SCHEMA)
        )
        if _has_converged(forest):
            return forest
        edges = _small_star(_large_star(forest))


def local_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal spanning forest of stars, with an edge from each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(forest)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("*").alias("links"))
    )
    return (
        degrees.filter((F.col("least") < F.col("node")) & (F.col("links") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_lookup(edges, min_roots, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired = (
        join_lookup(edges, min_roots, "node", "inner")
        .filter(F.col("root") != F.col("least"))
        .select("root", "least")
    )
    return min_roots.union(rewired).distinct()
