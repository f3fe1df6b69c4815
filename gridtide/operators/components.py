"""Connected components of a graph whose edges are mostly local, such as overlaps in time.

In each iteration, every task contracts the nodes connected by its own edges. This leaves a much
smaller graph between the local components that share nodes across tasks, which the next iteration
contracts over wider neighbourhoods. No task ever needs to hold a whole component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gridtide.operators.joins import sized
from gridtide.operators.shipping import register_pickle_by_value
from gridtide.store.scratch import stage

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 2_000_000
NEIGHBOURHOOD_GROWTH = 16


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label every `node` that has an edge with its `component`, the smallest connected node id.

    Args:
        edges: Long columns `node` and `other` for the endpoints, and `place`, a long locality key
            that is similar for edges likely to share a node. `place` only affects performance.
        links_per_block: Number of edges a task holds in memory at a time.
    """
    parent_mappings = []
    while True:
        roots = stage(
            edges.select("node", "other", "place")
            .hint("rebalance", "place")
            .sortWithinPartitions("place", "node")
            .mapInArrow(
                lambda batches: _find_local_roots(batches, links_per_block),
                "node long, root long, place long",
            )
        )
        parents = stage(
            roots.groupBy("node").agg(
                F.min("root").alias("component"),
                (F.min("root") < F.max("root")).alias("is_split"),
            )
        )
        parent_mappings.append(parents.drop("is_split"))
        boundary_nodes = parents.filter("is_split")
        boundary_count = boundary_nodes.count()
        if not boundary_count:
            return _propagate_labels(parent_mappings)
        edges = (
            roots.join(sized(boundary_nodes, boundary_count), "node")
            .filter(col("root") != col("component"))
            .groupBy(col("root").alias("node"), col("component").alias("other"))
            .agg((F.min("place") / NEIGHBOURHOOD_GROWTH).cast("long").alias("place"))
        )


def _propagate_labels(parent_mappings: list[DataFrame]) -> DataFrame:
    """Propagate component labels from the contracted graphs back to the original nodes."""
    labels = parent_mappings[-1]
    for parents in reversed(parent_mappings[:-1]):
        merged = labels.toDF("component", "merged_into")
        labels = stage(
            parents.join(sized(merged), "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    block, row_count = [], 0
    for batch in batches:
        block.append(batch)
        row_count += batch.num_rows
        if row_count >= block_size:
            yield _merge_block(pa.Table.from_batches(block))
            block, row_count = [], 0
    if row_count:
        yield _merge_block(pa.Table.from_batches(block))


def local_connected_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Map each of the nodes 0, 1, ... to the smallest node in its component, within one task."""
    root = np.arange(node_count)
    # Union-find: attach each edge's larger root to the smaller until its endpoints share a root.
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    return root


def _merge_block(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, first_indices, local_ids = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    root = local_connected_components(*local_ids.reshape(2, -1), len(nodes))
    locality_keys = edges["place"].to_numpy()[first_indices % edges.num_rows]
    return pa.record_batch({"node": nodes, "root": nodes[root], "place": locality_keys})
