"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpoint_and_release

LINKS_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``left``, ``right``: long) with its ``component``, an arbitrary member's id.

    Each iteration finds the local components within each partition and contracts them into the nodes of a smaller
    graph, with edges between components that share a node. Edges are range-partitioned by both endpoints, which
    co-locates a node's edges but spreads those of a high-degree node across partitions. Each local component is
    labeled with a random member, so long chains shrink by a constant factor per iteration regardless of id order.
    Local components that share a node are connected to the one with the lowest hash in the next iteration, so those
    around a high-degree node merge in one step, however many partitions they span.
    """
    edges_df = checkpoint_and_release(edges_df.select("left", "right"))
    label_mappings = []
    while (edge_count := edges_df.count()) or not label_mappings:
        partitioned_df = edges_df.repartitionByRange(
            math.ceil(edge_count / links_per_task) or 1, "left", "right"
        )
        members_df = partitioned_df.mapInArrow(
            partial(_contract_partition, seed=len(label_mappings)),
            "node long, local long, next_draw long",
        )
        # Each task emits at most one row per node, which bounds the window size.
        node_window = Window.partitionBy("node").orderBy("next_draw")
        label_columns = {
            "component": F.first("local").over(node_window),
            "first": F.row_number().over(node_window) == 1,
        }
        members_df = checkpoint_and_release(
            members_df.withColumns(label_columns).drop("next_draw")
        )
        label_mappings.append(
            members_df.filter(F.col("first")).select("node", "component")
        )
        edges_df = checkpoint_and_release(
            members_df.selectExpr("component AS left", "local AS right")
            .filter("left != right")
            .distinct()
        )
    components_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        merged_df = mapping_df.join(
            components_df.toDF("component", "merged"), "component", "left"
        )
        components_df = checkpoint_and_release(
            merged_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components_df


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Incrementally update components with edges between their labels or new nodes, contracting only those edges."""
    edges_df = checkpoint_and_release(edges_df)
    if edges_df.isEmpty():
        return components_df
    merged_df = components_df.join(
        connected_components(edges_df).toDF("component", "merged"), "component", "full"
    )
    return checkpoint_and_release(
        merged_df.selectExpr(
            "coalesce(node, component) AS node",
            "coalesce(merged, component) AS component",
        )
    )


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest node reachable from each node, given edges between nodes in ``range(n_nodes)``."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective hash to 64-bit integers."""
    # Constants are from the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        _, first_indices, node_indices = np.unique(
            mix64(endpoints, seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        local_labels = nodes[
            min_reachable_nodes(*np.split(node_indices, 2), len(nodes))
        ]
        yield pa.record_batch(
            {
                "node": nodes,
                "local": local_labels,
                "next_draw": mix64(local_labels, seed + 1).view(np.int64),
            }
        )
