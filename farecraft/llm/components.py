"""Distributed connected components that never collects all of a node's edges in one place."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from farecraft.operators.skew import skew_safe_join
from farecraft.session import checkpoint_reliably

EDGE_SCHEMA = "node long, parent long"

_LINKS_AT_ONCE = 2**20


def merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find ``roots``; return each node's smallest connected node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    parents = nodes[
        merged(np.arange(len(nodes)), *endpoint_indices.reshape(edges.shape))
    ]
    is_child = parents != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _merge_parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert node-sorted edges to stars, in bounded chunks that keep a node's edges together."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        if buffer.shape[1] >= _LINKS_AT_ONCE:
            chunk, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield to_star_edges(chunk)
    yield to_star_edges(buffer)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles_df = edges_df.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    role_count = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        not roles_df.groupBy("node")
        .agg(role_count.alias("duties"))
        .filter("duties > 1")
        .count()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, returned as ``parent``.

    The smallest node has no row of its own. Two steps alternate until the graph is a star forest:
    each task merges the parents of the nodes in its partition, then pointer jumping replaces each
    parent with the grandparent. A task emits one edge per node per chunk, so a high-degree node's
    edges are never collected in one place. Only the join on ``parent`` has skewed keys, and
    adaptive query execution splits those partitions.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = checkpoint_reliably(
            partitioned_df.mapInArrow(_merge_parents, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = skew_safe_join(edges_df, grandparents_df, ["parent"]).select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
