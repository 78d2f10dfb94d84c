"""Connected components: in memory for small graphs within a task, distributed for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.keyed import salted_join
from botsieve.storage.folders import checkpoint


def local_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. ``edges`` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges.compress(edges[0] != edges[1], axis=1)
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Find each node's smallest reachable root, given edges from ``node`` to a smaller ``root``.

    The smallest node of a component has no output row. Each iteration keeps a node's smallest
    root, connects its other roots to it, and applies pointer jumping. This halves path lengths, so
    iterations are logarithmic in the longest path. All joins are salted because one root may have
    most of the nodes.
    """
    node, root, min_root, next_root = map(F.col, ("node", "root", "best", "above"))
    edges = checkpoint(edges.select("node", "root").filter(node != root).distinct())
    while True:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("best"))
        with_min = checkpoint(salted_join(edges, min_roots, ["node"], spread_by="root"))
        joined = salted_join(
            with_min, min_roots.toDF("root", "above"), ["root"], spread_by="node"
        )
        updated = joined.select(
            F.when(root == min_root, node).otherwise(root).alias("node"),
            F.when(root == min_root, F.coalesce(next_root, root))
            .otherwise(min_root)
            .alias("root"),
            ((root != min_root) | next_root.isNotNull()).alias("changed"),
        )
        updated = checkpoint(
            updated.groupBy("node", "root").agg(F.max("changed").alias("changed"))
        )
        edges = updated.drop("changed")
        if not updated.filter("changed").count():
            return edges
