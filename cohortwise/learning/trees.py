"""Flat-array representation of decision trees, used for traversal in tasks and for storage in tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from io import BytesIO
from typing import NamedTuple

import numpy as np

from cohortwise.learning.bitmaps import BitmapIndex, pack_bitmap
from cohortwise.learning.stretches import ColumnStore, Segments, count_flags

# Process rows in tiles, a few trees at a time, so that both stay in CPU cache.
_PAIRS_PER_STEP = 2**15
_TILE_BYTES = 2**17
_MIN_TILE_ROWS = 2**9

# Split a node as a bitmap while it has at least this many rows per word. A sample of words is enough to estimate this.
_ROWS_PER_WORD = 0.5
_PROBED_WORDS = 2**5


class Trees(NamedTuple):
    """Decision trees stored as flat arrays.

    A pointer ``p`` in ``roots`` or ``children`` refers to split ``p`` or, if negative, to the leaf ``shares[~p]``.
    ``left_weight`` is the fraction of each split's training weight that went to its left child.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    left_weight: np.ndarray = np.zeros(0, np.float32)

    def steps(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each tree and depth, yield the rows still at a split, with pointers to it and to the child taken."""
        flat_values = values.ravel()
        feature = self.feature.astype(np.intp)
        pointers = self.children.astype(np.intp)
        for root in self.roots[self.roots >= 0]:
            rows = np.arange(len(values))
            parents = np.full(len(values), root, np.intp)
            while len(rows):
                goes_right = flat_values.take(
                    rows * values.shape[1] + feature.take(parents)
                ) > self.threshold.take(parents)
                children = pointers.take(2 * parents + goes_right)
                yield rows, parents, children
                parents = children
                if parents.min() < 0:
                    active = np.flatnonzero(parents >= 0)
                    rows = rows.take(active)
                    parents = parents.take(active)

    def node_shares(self) -> np.ndarray:
        """Return the weighted class distribution of the training rows at every split and leaf, indexed by pointer."""
        if len(self.left_weight) != len(self.feature):
            raise ValueError(
                "These trees were saved without the weights of their splits. Train them again."
            )
        distributions = np.vstack(
            [np.zeros((len(self.feature), self.shares.shape[1])), self.shares[::-1]]
        )
        for splits in reversed(self._levels()):
            left, right = distributions[self.children[splits].T]
            distributions[splits] = (
                right + (left - right) * self.left_weight[splits, None]
            )
        return distributions

    def votes(self, trees: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities, summed over the given trees."""
        return TreeTraversal(self).votes(trees, values)

    def compact(self) -> Trees:
        """Deduplicate pure leaves to one row per class, which halves the size of a fully grown tree."""
        num_classes = self.shares.shape[1]
        is_impure = np.count_nonzero(self.shares, axis=1) != 1
        new_indices = np.where(
            is_impure,
            num_classes + np.cumsum(is_impure) - 1,
            self.shares.argmax(axis=1),
        )
        distributions = np.concatenate(
            [np.eye(num_classes, dtype=np.float32), self.shares[is_impure]]
        )
        return self._redirect(~new_indices.astype(np.int32))._replace(
            shares=distributions
        )

    def towards(self, leaves: np.ndarray) -> Trees:
        """Prune to the paths that reach ``leaves``, renumbered in order. All other paths end in one final leaf.

        Splits are sorted in leaf order, so each tree's splits are contiguous. Class distributions are dropped.
        """
        first_leaf = np.full(
            len(self.feature) + len(self.shares), len(leaves), np.int32
        )
        first_leaf[~leaves] = np.arange(len(leaves))
        for splits in reversed(self._levels()):
            first_leaf[splits] = np.minimum(*first_leaf[self.children[splits].T])
        retained = np.flatnonzero(first_leaf[: len(self.feature)] < len(leaves))
        retained = retained[np.argsort(first_leaf[retained], kind="stable")]
        pointers = ~first_leaf
        pointers[retained] = np.arange(len(retained))
        children = pointers[self.children[retained]]
        distributions = np.zeros((len(leaves) + 1, 0), np.float32)
        return Trees(
            pointers[self.roots],
            self.feature[retained],
            self.threshold[retained],
            children,
            distributions,
        )

    def with_members(self, members: np.ndarray) -> tuple[tuple, np.ndarray]:
        """Return the trees and each tree's member forest as plain tuples that can be broadcast."""
        return tuple(self), np.asarray(members)

    def to_bytes(self) -> bytes:
        """Serialise the arrays without pickle."""
        buffer = BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Trees:
        """Deserialise the output of ``to_bytes``."""
        return cls(**np.load(BytesIO(data)))

    def _levels(self) -> list[np.ndarray]:
        """Return the split indices at each depth."""
        levels, pointers = [], self.roots
        while len(splits := pointers[pointers >= 0]):
            levels.append(splits)
            pointers = self.children[splits].ravel()
        return levels

    def _redirect(self, pointer_by_leaf: np.ndarray) -> Trees:
        def remap_leaves(pointers: np.ndarray) -> np.ndarray:
            return np.where(
                pointers >= 0, pointers, pointer_by_leaf[~np.minimum(pointers, -1)]
            )

        return self._replace(
            roots=remap_leaves(self.roots), children=remap_leaves(self.children)
        )


class TreeTraversal:
    """Vectorised tree traversal. Each leaf points to itself, so finished rows can be filtered out in bulk."""

    def __init__(self, trees: Trees):
        self._splits = len(trees.feature)
        self.leaf_count = len(trees.shares)
        self._shares = trees.shares
        self._roots, children = (
            np.where(pointers >= 0, pointers, self._splits + ~pointers).astype(np.intp)
            for pointers in (trees.roots, trees.children.ravel())
        )
        self._children = np.concatenate(
            [children, self._splits + np.arange(self.leaf_count).repeat(2)]
        )
        self._feature = np.pad(trees.feature.astype(np.intp), (0, self.leaf_count))
        self._threshold = np.pad(trees.threshold, (0, self.leaf_count))

    def encoded(self, encode: Callable[[np.ndarray], np.ndarray]) -> TreeTraversal:
        """Return a copy that traverses encoded feature values, with ``encode`` applied to its thresholds."""
        traversal = copy(self)
        traversal._threshold = encode(self._threshold)
        return traversal

    def leaves(
        self, trees: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each pair of a tree and a row of ``values``."""
        return self._descend(
            self._roots.take(trees), values.ravel(), rows * values.shape[1]
        )

    def votes(self, trees: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities, summed over the given trees."""
        totals = np.zeros((len(values), self._shares.shape[1]))
        for rows, tile_trees in iter_tiles(values, trees):
            tile_totals = totals[rows]
            num_rows = len(totals[rows])
            tile_leaves = self.leaves(
                tile_trees.repeat(num_rows),
                np.tile(np.arange(num_rows), len(tile_trees)),
                values[rows],
            )
            for leaves in tile_leaves.reshape(len(tile_trees), num_rows):
                tile_totals += self._shares.take(leaves, axis=0)
        return totals

    def leaves_by_column(
        self, tree: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return one tree's leaf index for each of ``rows``. ``columns`` has shape (features, rows)."""
        root_part = (
            self._roots[tree : tree + 1] - self._splits,
            np.array([len(rows)]),
            rows,
        )
        leaves, leaf_rows = self.rows_by_leaf(
            [root_part], ColumnStore(columns.T), np.ones(self.leaf_count, bool)
        )
        leaf_by_row = np.empty(columns.shape[1], np.intp)
        leaf_by_row[leaf_rows.take(np.arange(len(leaves)))] = leaves.repeat(
            leaf_rows.sizes
        )
        return leaf_by_row.take(rows)

    def part_large_nodes(
        self,
        tree: int,
        row_mask: np.ndarray,
        bitmaps: BitmapIndex,
        leaf_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route the rows in ``row_mask`` down one tree as bitmaps, stopping at small nodes and leaves in ``leaf_mask``.

        Return those frontier nodes, their estimated rows per word, and their bitmaps. Non-negative node ids are leaves.
        """
        nodes = self._roots[tree : tree + 1]
        rows = pack_bitmap(row_mask)[None]
        frontier = []
        while len(nodes):
            popcounts = np.bitwise_count(rows[:, :: 1 + bitmaps.words // _PROBED_WORDS])
            node_ids = nodes - self._splits
            density = popcounts.sum(axis=1) / popcounts.shape[1]
            finished = np.flatnonzero(
                np.where(
                    node_ids < 0,
                    density < _ROWS_PER_WORD,
                    leaf_mask.take(node_ids, mode="clip"),
                )
            )
            frontier.append(
                (
                    node_ids.take(finished),
                    density.take(finished),
                    rows.take(finished, axis=0),
                )
            )
            if len(
                dense := np.flatnonzero((node_ids < 0) & (density >= _ROWS_PER_WORD))
            ) < len(nodes):
                nodes = nodes.take(dense)
                rows = rows.take(dense, axis=0)
            child_rows = np.empty((2, *rows.shape), rows.dtype)
            cuts = bitmaps.cuts(self._feature.take(nodes), self._threshold.take(nodes))
            np.bitwise_xor(
                rows,
                np.bitwise_and(rows, bitmaps.above(cuts), out=child_rows[1]),
                out=child_rows[0],
            )
            nodes = self._children.reshape(-1, 2).take(nodes, axis=0).T.ravel()
            rows = child_rows.reshape(-1, bitmaps.words)
        return tuple(map(np.concatenate, zip(*frontier)))

    def rows_by_leaf(
        self, parts: list[tuple], columns: ColumnStore, leaf_mask: np.ndarray
    ) -> tuple[np.ndarray, Segments]:
        """Finish the traversal and return the non-empty leaves in ``leaf_mask`` with their rows, preserving row order.

        Each of ``parts`` is a tuple of frontier node ids, the row count per node, and the concatenated row indices.
        """
        leaf_parts = []
        while parts:
            node_ids, sizes, rows = map(np.concatenate, zip(*parts))
            rows, parts = Segments(rows, sizes), []
            finished = np.flatnonzero(
                (node_ids >= 0) & (sizes > 0) & leaf_mask.take(node_ids, mode="clip")
            )
            leaf_parts.append(
                (node_ids.take(finished), sizes.take(finished), rows.take(finished))
            )
            active = np.flatnonzero((node_ids < 0) & (sizes > 0))
            nodes = node_ids.take(active) + self._splits
            for chunk in columns.read(rows, active, self._feature.take(nodes)):
                splits = nodes.take(chunk.requests)
                left, right = (
                    self._children.reshape(-1, 2).take(splits, axis=0).T - self._splits
                )
                goes_right = chunk.values > self._threshold.take(splits).repeat(
                    chunk.sizes
                )
                right_sizes = count_flags(goes_right, chunk.sizes)
                parts.append(
                    (left, chunk.sizes - right_sizes, chunk.rows.compress(~goes_right))
                )
                parts.append((right, right_sizes, chunk.rows.compress(goes_right)))
        leaves, sizes, rows = map(np.concatenate, zip(*leaf_parts))
        return leaves, Segments(rows, sizes)

    def _descend(
        self, node: np.ndarray, flat_values: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Descend from each ``node`` to a leaf. Each row's features start at its offset in ``flat_values``."""
        while 2 * np.count_nonzero(is_split := node < self._splits) > len(node):
            value_indices = self._feature.take(node, mode="wrap")
            value_indices += row_offsets
            goes_right = flat_values.take(value_indices) > self._threshold.take(
                node, mode="wrap"
            )
            node += node
            node += goes_right
            node = self._children.take(node, mode="wrap")
        leaves = node - self._splits
        if len(pending := np.flatnonzero(is_split)):
            leaves[pending] = self._descend(
                node.take(pending), flat_values, row_offsets.take(pending)
            )
        return leaves


def iter_tiles(
    values: np.ndarray, trees: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, trees) tiles covering each row-tree pair once, finishing all trees before the next slice."""
    rows_per_tile = max(
        _MIN_TILE_ROWS,
        _TILE_BYTES // max(1, values[:1].nbytes),
        _PAIRS_PER_STEP // max(1, len(trees)),
    )
    for row_start in range(0, len(values), rows_per_tile):
        rows = slice(row_start, min(row_start + rows_per_tile, len(values)))
        trees_per_tile = max(1, _PAIRS_PER_STEP // (rows.stop - row_start))
        for tree_start in range(0, len(trees), trees_per_tile):
            yield rows, trees[tree_start : tree_start + trees_per_tile]
