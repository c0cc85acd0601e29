"""Distributed connected components, computed without collecting the graph.

Two steps alternate until the graph is a star forest: each task contracts its local edges to stars,
and the large-star step of Kiveris et al. (2014) links each node's larger neighbours to its smallest
neighbour. Neither step increases the edge count, and path lengths shrink geometrically.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.llm.tasks import Batches, Columns, map_partitions
from quotevane.operators.joins import join_lookup
from quotevane.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows, given edges from ``node`` to a smaller ``parent``.

    Each component is identified by its smallest node, which is omitted from the output rows.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        return contract_to_stars(
            np.stack([batch["node"], batch["parent"]]) for batch in batches
        )

    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(
            map_partitions(
                _large_star(edges).repartition("node"), contract_partition, EDGE_SCHEMA
            )
        )
    return edges.withColumnRenamed("parent", "component").distinct()


def contract_to_stars(edge_lists: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Contract a stream of 2 x n edge lists to stars, preserving connectivity.

    Edges are buffered in bounded batches, and each batch yields fewer edges than it has nodes.
    """
    buffer, n_buffered = [], 0
    for edges in edge_lists:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _EDGE_BATCH_SIZE:
            yield _build_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_stars(np.hstack(buffer))


def _build_stars(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]}


def _large_star(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = join_lookup(
        edges, min_parents.withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one parent, treating a node with children as its own parent."""
    with_self_loops = edges.unionByName(edges.withColumn("node", F.col("parent")))
    conflicts = with_self_loops.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("torn")
    )
    return conflicts.filter("torn").count() == 0
