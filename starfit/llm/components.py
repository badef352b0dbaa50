"""Distributed connected components for graphs that do not fit on one machine.

Large-star and small-star steps alternate until every component is a star centered on its smallest node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of rounds is logarithmic in the length of the longest
path, the edge count never grows, and no step collects a node's adjacency list. Before each round, every task contracts
bounded batches of its own edges into stars, which shortens paths and reduces the number of rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm.tables import store
from starfit.operators.joins import lookup_join
from starfit.sources.scratch import release_materialized

EDGES_PER_TASK = 1 << 20


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with the smallest node in its component as ``root``.

    ``input_edges`` is a materialized DataFrame with columns ``left`` and ``right``. ``edges_per_task`` affects only
    how the work is partitioned, not the result.
    """
    edges = _contract_edges(
        input_edges.selectExpr("left AS node", "right AS other"), edges_per_task
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbor_bounds = store(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("lowest"), F.max("other").alias("highest")
            )
        )
        roots = neighbor_bounds.selectExpr("node", "least(node, lowest) AS root")
        if neighbor_bounds.where("lowest < node AND lowest != highest").isEmpty():
            release_materialized(edges)
            return roots
        large_star_edges = _large_star(edges, roots)
        release_materialized(edges, neighbor_bounds)
        small_star_edges = _small_star(large_star_edges)
        edges = _contract_edges(small_star_edges, edges_per_task)
        release_materialized(large_star_edges, small_star_edges)


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to its root, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges into stars within each partition, preserving connectivity without increasing the edge count.

    Each output edge points from a ``node`` to a smaller ``other``.
    """

    def to_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(reduce_to_star_edges(*endpoints)), ["node", "other"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield to_star_edges(buffer)
                buffer = []
        if buffer:
            yield to_star_edges(buffer)

    return store(
        edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
            contract_partition, "node long, other long"
        )
    )


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbors."""
    joined = lookup_join(edges, roots.withColumnRenamed("node", "other"), ["other"])
    return store(joined.selectExpr("node", "root AS other").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to the smallest of them."""
    min_neighbors = store(edges.groupBy("node").agg(F.min("other").alias("lowest")))
    rewired = lookup_join(edges, min_neighbors, ["node"]).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    star_edges = store(rewired.distinct())
    release_materialized(min_neighbors)
    return star_edges
