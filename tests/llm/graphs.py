"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in mismatched_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
