"""Connected components of a large graph using block-wise contraction.

Edges are hash-partitioned into blocks of bounded size, and each task finds the components of its
own block. Each node is then assigned to one of its local roots by a random priority redrawn every
round, which shrinks even a long chain by a constant factor. This recurses on the contracted graph
until it fits into one block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from halfstar.llm.arrays import mix64
from halfstar.operators.frames import store, store_with_metrics
from halfstar.operators.lookup import Dimension, join_dimensions

EDGES_PER_BLOCK = 2**20


def component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for a small graph numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with the minimum node id in its ``component``."""
    edges, metrics = store_with_metrics(edges.select("a", "b"), n=count("*"))
    n_blocks = max(1, math.ceil(metrics["n"] / edges_per_block))

    def find_local_roots(block: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
        )
        hashes = mix64(
            nodes.view(np.uint64) ^ mix64(np.array([metrics["n"]], np.uint64))
        ).view(np.int64)
        priority = nodes if n_blocks == 1 else hashes
        order = np.argsort(priority)
        roots = order[
            component_roots(len(nodes), *np.argsort(order)[endpoints.reshape(2, -1)])
        ]
        return pa.table(
            {"node": nodes[order], "root": nodes[roots], "priority": priority[roots]}
        )

    block_id = pmod(xxhash64("a", "b"), lit(n_blocks))
    blocks = edges.withColumn("block", block_id).groupBy("block")
    forest = store(
        blocks.applyInArrow(
            find_local_roots, "node BIGINT, root BIGINT, priority BIGINT"
        )
    )
    if n_blocks == 1:
        return forest.select("node", col("root").alias("component"))

    clusters = _cluster_by_root(forest)
    contracted = join_dimensions(
        forest,
        clusters.renamed(cluster="a"),
        clusters.renamed(node="root", cluster="b"),
    )
    cross_edges = contracted.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    components = Dimension.store(
        connected_components(cross_edges.distinct(), edges_per_block), "node"
    )
    labelled = join_dimensions(clusters.frame, components.renamed(node="cluster"))
    return labelled.select("node", coalesce("component", "cluster").alias("component"))


def _cluster_by_root(forest: DataFrame) -> Dimension:
    """Group nodes by their minimum-priority root, using the minimum node as the ``cluster`` id."""
    best_roots = store(
        forest.groupBy("node").agg(min_by("root", "priority").alias("root"))
    )
    labels = Dimension.store(
        best_roots.groupBy("root").agg(F.min("node").alias("cluster")), "root"
    )
    return Dimension.store(join_dimensions(best_roots, labels).drop("root"), "node")
