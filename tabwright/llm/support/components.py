"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from tabwright.llm.support.frames import salted_join, materialise

_COMPONENT_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each node that is not the smallest in its component.

    ``edges`` has two columns of node ids, and ``component`` is the smallest reachable node id.
    Each task contracts its local edges into stars. Large-star and small-star steps (Kiveris et
    al., 2014) then merge stars across tasks, and this repeats until the graph is a star forest.
    No task has to hold an entire component or all the edges of one node.
    """
    edges = materialise(_orient_edges(edges), "links")
    while num_edges := edges.count():
        contract = partial(_contract_partition, limit=edges_per_task)
        num_tasks = math.ceil(num_edges / edges_per_task)
        edges = materialise(
            edges.coalesce(num_tasks).mapInArrow(contract, _COMPONENT_SCHEMA), "stars"
        )
        if _is_star_forest(edges):
            break
        edges = materialise(
            _small_star(materialise(_large_star(edges), "links")), "links"
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its larger node to its smaller one."""
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", lit(1).alias("points")).union(
        edges.select("component", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    joined = salted_join(
        edges, min_neighbours, "component", spread_by="node", how="left"
    )
    return joined.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    rewired = salted_join(edges, min_neighbours, "node", spread_by="component").select(
        "component", "lowest"
    )
    return _orient_edges(rewired.union(min_neighbours)).distinct()


def _contract_partition(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= limit:
            yield _compute_local_components(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _compute_local_components(np.hstack(buffer))


def _compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parent[is_non_root]]}
    )
