"""Level-wise tree training: row-to-node assignment, class histograms and split selection.

Every random choice is a hash of the seed, the tree, the node path and the row id, and all counts are
integers. Splits are therefore identical whether a node's rows are processed by one task or aggregated
across many, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from cohortwise.learning.bitmaps import listed
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.stretches import ColumnStore, Segments, sizes_to_offsets
from cohortwise.learning.trees import Trees, TreeTraversal

# Sentinel feature indices: no candidate gives a valid split, or every candidate is constant within the node.
NO_SPLIT, ALL_CONSTANT = -1, -2

_ROWS_PER_SAMPLE = 2**18
_ROWS_PER_TRAVERSAL = 2**21
_WORDS_PER_SAMPLE = 2**17
_CELLS_PER_NODE_BATCH = 2**18
_MULTIPLICITY_BITS = 4
_COMMON_MULTIPLICITY = 4
_ROWS_PER_BYTE = 255

# When nodes sample at least this fraction of the features, scanning all features is cheaper than gathering the subset.
_WIDE_DRAW = 0.45

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])

# For each cumulative probability, the largest hash whose top 53 bits, scaled to [0, 1), do not exceed it.
_POISSON_BOUNDS = (_POISSON_CDF * 2**53).astype(np.uint64) << np.uint64(
    11
) | np.uint64(2**11 - 1)


class TrainingBlock(NamedTuple):
    """Training rows held by one task.

    Split counts are computed from ``compared``, which holds either the values or a combined bin and class code.
    If ``distinct`` (the sorted unique values) is set, ``values`` is dictionary-encoded as indices into it.
    """

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    values: np.ndarray
    compared: np.ndarray
    columns: ColumnStore
    distinct: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        values: np.ndarray,
        distinct: np.ndarray | None = None,
    ) -> TrainingBlock:
        """Create a block whose values are compared directly, without binning."""
        _raise_mmap_threshold()
        return cls(
            ids,
            labels.astype(np.intp),
            folds,
            values,
            values,
            ColumnStore(values),
            distinct,
        )

    def decoded(self, values: np.ndarray) -> np.ndarray:
        """Decode dictionary-encoded ``values`` to the original feature values."""
        return values if self.distinct is None else self.distinct.take(values)

    def encoded(self, thresholds: np.ndarray) -> np.ndarray:
        """Convert thresholds to equivalent ones on the encoded ``values``. They must not be below the minimum value."""
        if self.distinct is None:
            return thresholds
        return (self.distinct.searchsorted(thresholds, "right") - 1).astype(
            self.values.dtype
        )


class Sample(NamedTuple):
    """Row-to-node assignments for a block, with each row's multiplicity. Must be sorted by node for batching."""

    node: np.ndarray
    row: np.ndarray
    copies: np.ndarray

    def take(self, indices: np.ndarray) -> Sample:
        """Return the entries at the given indices."""
        return Sample(*(column.take(indices) for column in self))

    def of_nodes(self, kept: np.ndarray) -> Sample:
        """Filter to the nodes in the ``kept`` mask and renumber them consecutively."""
        sample = self.take(np.flatnonzero(kept.take(self.node)))
        return sample._replace(node=(np.cumsum(kept) - 1).take(sample.node))


class Runs(NamedTuple):
    """Run-length encoding of a sorted array of ``keys``."""

    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Runs:
        """Run-length encode the sorted ``keys``."""
        is_first = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
        starts = np.flatnonzero(is_first)
        return cls(keys.take(starts), starts, np.diff(starts, append=len(keys)))


class SortedSample(NamedTuple):
    """A ``Sample`` sorted by node, with run-length encoded node indices."""

    runs: Runs
    row: np.ndarray
    copies: np.ndarray

    @property
    def node(self) -> np.ndarray:
        """The node index of each entry."""
        return self.runs.keys.repeat(self.runs.sizes)


class DenseSample(NamedTuple):
    """Large ``nodes`` with one bitmap of ``rows`` per node. Every row has a multiplicity of one."""

    nodes: np.ndarray
    rows: np.ndarray


class NodeBatch(NamedTuple):
    """A batch of similarly sized nodes. Smaller nodes are padded with rows whose ``copies`` is zero.

    ``labels`` and ``copies`` have shape (row, node), and ``cells`` has shape (row, node, candidate feature).
    """

    places: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    cells: np.ndarray


class SplitCounts(NamedTuple):
    """Class histograms for candidate splits.

    ``rows`` holds row counts with shape (cut, class, node, candidate). ``bins`` holds the bin preceding each
    cut point, with shape (cut, node, candidate).
    """

    rows: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> SplitCounts:
        """Create counts with a cut point after every bin."""
        return cls(
            rows, np.broadcast_to(np.arange(len(rows))[:, None, None], rows[:, 0].shape)
        )


class Splitter:
    """Finds node splits for a forest. Tree ``t`` belongs to the model that holds out fold ``t // trees``."""

    def __init__(
        self,
        settings: ForestSettings,
        width: int,
        classes: int,
        bin_edges: np.ndarray | None,
    ):
        self.settings = settings
        self.width = width
        self.classes = classes
        self.edges = bin_edges
        self.drawn = settings.features_per_node(width)
        self.cuts = (
            1 if bin_edges is None else 1 + int((bin_edges < np.inf).sum(axis=1).max())
        )
        self._feature_mask = np.uint32(2 ** width.bit_length() - 1)
        self.split_layout = np.dtype(
            [("feature", "i4"), ("threshold", "f4"), ("left", "f8", (classes,))]
        )

    def block(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        values: np.ndarray,
        distinct: np.ndarray | None = None,
    ) -> TrainingBlock:
        """Build a training block from a task's rows, binning the values for random forests."""
        block = TrainingBlock.of(ids, labels, folds, values, distinct)
        if not self.settings.bagged:
            return block
        binned = np.empty(values.shape, np.min_scalar_type(self.cuts * self.classes))
        for bin_edges, column, binned_column in zip(self.edges, values.T, binned.T):
            binned_column[:] = (
                bin_edges.searchsorted(block.decoded(column)) * self.classes + labels
            )
        return block._replace(compared=binned)

    def copies(
        self, tree: int | np.ndarray, ids: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        """Return each row's multiplicity in the sample of one tree, or of each tree in a column vector.

        Uses a Poisson bootstrap so that rows can be sampled independently.
        """
        return self._copies(tree, _splitmix64(ids), folds).astype(np.float64)

    def roots(
        self,
        trees: np.ndarray,
        sample_counts: np.ndarray,
        population_counts: np.ndarray,
    ) -> np.ndarray:
        """Create root nodes from each tree's class counts in its sample and in the rows it was sampled from."""
        per_class = ("f8", (self.classes,))
        node_dtype = [
            ("tree", "i4"),
            ("depth", "i4"),
            ("seed", "u8"),
            ("counts", *per_class),
            ("weights", *per_class),
        ]
        nodes = np.zeros(len(trees), node_dtype)
        nodes["tree"], nodes["seed"], nodes["counts"], nodes["weights"] = (
            trees,
            self._tree_seeds(trees),
            sample_counts,
            1,
        )
        if self.settings.class_weight != "none":
            class_counts = (
                population_counts
                if self.settings.class_weight == "balanced"
                else sample_counts
            )
            num_present = np.count_nonzero(class_counts, axis=1, keepdims=True)
            nodes["weights"] = class_counts.sum(axis=1, keepdims=True) / np.maximum(
                num_present * class_counts, 1
            )
        return nodes

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are impure, large enough to split and below the depth limit."""
        settings = self.settings
        below_max_depth = (
            settings.max_depth is None or nodes["depth"] < settings.max_depth
        )
        has_min_rows = nodes["counts"].sum(axis=1) >= max(
            settings.min_split, 2 * settings.min_leaf
        )
        return (
            below_max_depth
            & has_min_rows
            & (np.count_nonzero(nodes["counts"], axis=1) > 1)
        )

    def features(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features by taking a prefix of its random feature permutation."""
        return (
            np.sort(self._feature_keys(nodes), axis=1)[:, : self.drawn]
            & self._feature_mask
        )

    def next_feature(self, nodes: np.ndarray, is_varying: np.ndarray) -> np.ndarray:
        """For nodes with only constant candidates, return the next non-constant feature in their permutation, if any."""
        return np.where(is_varying, self._feature_keys(nodes), np.inf).argmin(axis=1)[
            :, None
        ]

    def all_features(self, nodes: np.ndarray) -> np.ndarray:
        """Return all features as candidates for every node."""
        return np.broadcast_to(np.arange(self.width), (len(nodes), self.width))

    def samples(
        self,
        block: TrainingBlock,
        top: Trees | TreeTraversal,
        first_tree: int,
        nodes: np.ndarray,
        leaves: np.ndarray,
        min_density: float = math.inf,
    ) -> Iterator[SortedSample | DenseSample]:
        """Route a block's rows to the ``nodes`` at the given ``leaves`` and yield them a few trees at a time.

        Block order is preserved within each node. Nodes holding at least about ``min_density`` of every 64 rows
        are yielded as bitmaps.
        """
        traversal = TreeTraversal(top) if isinstance(top, Trees) else top
        leaf_to_node = np.full(traversal.leaf_count, -1, np.int32)
        leaf_to_node[leaves] = np.arange(len(nodes))
        hashes = _splitmix64(block.ids)
        trees = np.unique(nodes["tree"]).tolist()
        is_target = leaf_to_node >= 0
        dense_parts, sparse_parts, copies_by_tree = [], [], {}
        for tree in trees:
            tree_copies = self._copies(tree, hashes, block.folds)
            stop_nodes, density, rows = traversal.part_large_nodes(
                tree - first_tree, tree_copies > 0, block.columns.bitmaps, is_target
            )
            if (is_dense := (stop_nodes >= 0) & (density >= min_density)).any():
                dense_parts.append(
                    (leaf_to_node.take(stop_nodes[is_dense]), rows[is_dense])
                )
                stop_nodes, rows = stop_nodes[~is_dense], rows[~is_dense]
            if len(stop_nodes):
                sparse_parts.append((stop_nodes, *listed(rows)))
                copies_by_tree[tree] = tree_copies
            if dense_parts and (
                tree == trees[-1]
                or sum(rows.size for _, rows in dense_parts) >= _WORDS_PER_SAMPLE
            ):
                yield DenseSample(*map(np.concatenate, zip(*dense_parts)))
                dense_parts = []
            if sparse_parts and (
                tree == trees[-1]
                or len(sparse_parts) * len(tree_copies) >= _ROWS_PER_TRAVERSAL
            ):
                reached_leaves, rows = traversal.rows_by_leaf(
                    sparse_parts, block.columns, is_target
                )
                if len(reached_leaves):
                    yield self._by_node(
                        nodes, leaf_to_node.take(reached_leaves), rows, copies_by_tree
                    )
                sparse_parts, copies_by_tree = [], {}

    def bundles(
        self, block: TrainingBlock, sample: Sample, features: np.ndarray | None = None
    ) -> Iterator[NodeBatch]:
        """Gather the given ``features`` (default: all) of a level's rows into batches that fit the CPU cache."""
        width = self.width if features is None else features.shape[1]
        sizes = np.bincount(sample.node)
        starts = np.cumsum(sizes) - sizes
        size_order = np.argsort(sizes)
        sorted_sizes, end = sizes[size_order], len(sizes)
        while end:
            max_size = int(sorted_sizes[end - 1])
            capacity = max(
                1,
                _CELLS_PER_NODE_BATCH
                // ((max_size + min(max_size, self.cuts) * self.classes) * width),
            )
            start = max(
                end - capacity, int(sorted_sizes.searchsorted(max_size * 3 // 4))
            )
            node_indices, end = size_order[start:end], start
            row_offsets = np.arange(max_size)[:, None]
            entries = starts[node_indices] + np.minimum(
                row_offsets, sizes[node_indices] - 1
            )
            rows = sample.row.take(entries).astype(np.intp, copy=False)
            if features is None:
                cells = block.compared.take(rows, axis=0)
            else:
                index = (rows * self.width).repeat(width).reshape(max_size, -1)
                index += features[node_indices].astype(np.intp).ravel()
                cells = block.compared.ravel().take(index).reshape(*rows.shape, width)
            yield NodeBatch(
                node_indices,
                block.labels.take(rows),
                sample.copies.take(entries) * (row_offsets < sizes[node_indices]),
                cells,
            )

    def ranges(self, batch: NodeBatch) -> np.ndarray:
        """Return the minimum and maximum value (or bin) per node and candidate feature."""
        bounds = np.array([batch.cells.min(axis=0), batch.cells.max(axis=0)])
        return bounds // self.classes if self.settings.bagged else bounds

    def thresholds(
        self, seeds: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Sample one threshold per node and candidate feature, uniformly from ``[low, high)``."""
        fraction = _uniform_from_seeds(
            seeds[:, None] + np.arange(3, 3 + low.shape[1], dtype=np.uint64)
        )
        sampled = (low * (1 - fraction) + high * fraction).astype(np.float32)
        return np.where(sampled < high, sampled, low)

    def count(self, batch: NodeBatch, thresholds: np.ndarray | None) -> SplitCounts:
        """Count rows per bin, or left of each threshold if given. Small nodes list only their non-empty bins."""
        num_rows, num_nodes, num_candidates = batch.cells.shape
        if thresholds is not None:
            return SplitCounts.of(self._count_left(batch, thresholds)[None])
        pairs = np.arange(num_nodes * num_candidates, dtype=np.int32)
        if num_rows >= self.cuts // 2:
            index = batch.cells.reshape(num_rows, -1).astype(np.int32)
            index *= len(pairs)
            index += pairs
            counts = np.bincount(
                index.ravel(),
                np.repeat(batch.copies, num_candidates),
                self.cuts * self.classes * len(pairs),
            )
            return SplitCounts.of(
                counts.astype(np.int32).reshape(
                    self.cuts, self.classes, num_nodes, num_candidates
                )
            )
        packed = (
            np.left_shift(batch.cells, _MULTIPLICITY_BITS, dtype=np.int32)
            | batch.copies.astype(np.int32)[:, :, None]
        )
        packed = np.sort(packed.reshape(num_rows, -1), axis=0)
        cells = packed >> _MULTIPLICITY_BITS
        bins = cells // self.classes
        # Count each row at the last row of its bin so that no cut point falls inside a bin.
        cut = np.full_like(bins, num_rows - 1)
        for row in range(num_rows - 2, -1, -1):
            cut[row] = np.where(bins[row] == bins[row + 1], cut[row + 1], row)
        index = ((cut - bins) * self.classes + cells) * len(pairs) + pairs
        counts = np.bincount(
            index.ravel(),
            (packed & 2**_MULTIPLICITY_BITS - 1).ravel(),
            num_rows * self.classes * len(pairs),
        )
        return SplitCounts(
            counts.astype(np.int32).reshape(
                num_rows, self.classes, num_nodes, num_candidates
            ),
            bins.reshape(num_rows, num_nodes, -1),
        )

    def choose(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        counts: SplitCounts,
        thresholds: np.ndarray | None,
    ) -> np.ndarray:
        """Select each node's best split by weighted Gini impurity. Accumulates ``counts`` in place, as integers."""
        left = counts.rows
        for previous, current in pairwise(left):
            current += previous
        totals, weights = (
            np.repeat(nodes[name].T.astype(dtype), features.shape[1]).reshape(
                left.shape[1:]
            )
            for name, dtype in (("counts", left.dtype), ("weights", np.float32))
        )
        left_sizes = left.sum(axis=1, dtype=left.dtype)
        min_child_sizes = np.minimum(
            left_sizes, totals.sum(axis=0, dtype=left.dtype) - left_sizes
        )
        weighted_counts = left.astype(np.float32)
        weighted_counts *= weights
        scores = _weighted_purity(weighted_counts)
        scores += _weighted_purity(
            np.subtract(
                totals.astype(np.float32) * weights,
                weighted_counts,
                out=weighted_counts,
            )
        )
        scores *= min_child_sizes >= self.settings.min_leaf

        node_indices = np.arange(len(nodes))
        best_candidate = scores.max(axis=0).argmax(axis=1)
        feature = features[node_indices, best_candidate].astype(np.int32)
        scores = scores[:, node_indices, best_candidate]
        left_sizes = left_sizes[:, node_indices, best_candidate]
        best_cut = scores.argmax(axis=0)
        splits = np.zeros(len(nodes), self.split_layout)
        sentinel = np.where(
            min_child_sizes.max(axis=0).any(axis=1), NO_SPLIT, ALL_CONSTANT
        )
        splits["feature"] = np.where(
            scores[best_cut, node_indices] > 0, feature, sentinel
        )
        splits["left"] = left[best_cut, :, node_indices, best_candidate]
        if thresholds is None:
            # Empty bins after the best cut give the same split; use the middle one to maximize the margin.
            next_cut = np.maximum(
                (left_sizes > left_sizes[best_cut, node_indices]).argmax(axis=0),
                best_cut,
            )
            last_left_bin, first_right_bin = (
                counts.bins[cut, node_indices, best_candidate]
                for cut in (best_cut, next_cut)
            )
            splits["threshold"] = self.edges[
                feature, (last_left_bin + first_right_bin - 1) // 2
            ]
        else:
            splits["threshold"] = thresholds[node_indices, best_candidate]
        return splits

    def grow(
        self, block: TrainingBlock, trees: np.ndarray
    ) -> Iterator[tuple[np.ndarray, TreeBuilder]]:
        """Grow complete trees in batches when ``block`` holds all rows. Yield each batch's tree ids and builder."""
        batch_size = max(1, _ROWS_PER_SAMPLE // len(block.ids))
        for tree_ids in np.split(trees, range(batch_size, len(trees), batch_size)):
            copies = self.copies(tree_ids[:, None], block.ids, block.folds)
            train_mask = block.folds != (tree_ids // self.settings.trees)[:, None]
            counts = (
                [
                    np.bincount(block.labels, row_weights, self.classes)
                    for row_weights in weights
                ]
                for weights in (copies, train_mask)
            )
            builder = TreeBuilder(
                self.roots(tree_ids, *map(np.array, counts)), self.width
            )
            node_indices = np.flatnonzero(self.may_split(builder.frontier))
            node, row = np.nonzero(copies[node_indices])
            sample = Sample(node, row, copies[node_indices[node], row])
            while len(node_indices):
                splits = self._split_level(
                    block, builder.frontier.take(node_indices), sample
                )
                builder.split(node_indices, splits)
                is_splittable = self.may_split(builder.frontier)
                node_indices = np.flatnonzero(is_splittable)
                sample = self._descend(block, sample, splits, is_splittable)
            yield tree_ids, builder

    def _by_node(
        self,
        nodes: np.ndarray,
        node_indices: np.ndarray,
        rows: Segments,
        copies_by_tree: dict,
    ) -> SortedSample:
        """Sort the ``rows`` segments by node index and look up each row's multiplicity in its tree."""
        order = np.argsort(node_indices)
        node = node_indices.take(order).astype(np.intp)
        sizes = rows.sizes.take(order)
        row = rows.take(order)
        runs = Runs(node, sizes_to_offsets(sizes)[:-1], sizes)
        if not self.settings.bagged:
            return SortedSample(runs, row, np.broadcast_to(np.uint8(1), len(row)))
        copies_matrix = np.array(list(copies_by_tree.values()))
        index = (
            np.searchsorted(list(copies_by_tree), nodes["tree"][node])
            * copies_matrix.shape[1]
        ).repeat(sizes)
        index += row
        return SortedSample(runs, row, copies_matrix.take(index))

    def _copies(
        self, tree: int | np.ndarray, hashes: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        """Compute row multiplicities as ``uint8`` from hashed row ids."""
        train_mask = (folds != tree // self.settings.trees).view(np.uint8)
        if not self.settings.bagged:
            return train_mask
        return train_mask * _poisson_from_hashes(
            _splitmix64(hashes ^ self._tree_seeds(np.atleast_1d(tree)))
        )

    def _count_left(self, batch: NodeBatch, thresholds: np.ndarray) -> np.ndarray:
        """Count the rows left of each threshold by class, node and candidate feature.

        One-byte counters are packed into 64-bit words, so a single addition updates eight candidates.
        """
        num_rows, num_nodes, num_candidates = batch.cells.shape
        num_words = math.ceil(num_candidates / 8)
        num_chunks = math.ceil(num_rows / _ROWS_PER_BYTE)
        goes_left = np.zeros((num_rows, num_nodes, 8 * num_words), bool)
        np.less_equal(batch.cells, thresholds, out=goes_left[:, :, :num_candidates])
        # Padding rows are counted as an extra class, which is dropped from the result.
        group_index = np.where(batch.copies > 0, batch.labels, self.classes) * (
            num_chunks * num_nodes
        )
        group_index += (np.arange(num_rows) // _ROWS_PER_BYTE * num_nodes)[
            :, None
        ] + np.arange(num_nodes)
        sums = np.zeros((self.classes + 1, num_chunks, num_nodes, num_words), np.uint64)
        word_indices = (
            np.arange(sums.size).reshape(-1, num_words).take(group_index, axis=0)
        )
        np.add.at(sums.ravel(), word_indices.ravel(), goes_left.view(np.uint64).ravel())
        return (
            sums[:-1].view(np.uint8)[..., :num_candidates].sum(axis=1, dtype=np.int32)
        )

    def _descend(
        self,
        block: TrainingBlock,
        sample: Sample,
        splits: np.ndarray,
        is_splittable: np.ndarray,
    ) -> Sample:
        """Route rows to the child nodes that can still be split. Left children come first, so no sort is needed."""
        next_node = np.full((len(splits), 2), -1)
        next_node[splits["feature"] >= 0] = (
            np.where(is_splittable, np.cumsum(is_splittable) - 1, -1).reshape(2, -1).T
        )
        feature_values = block.values.ravel().take(
            sample.row * self.width + splits["feature"].take(sample.node)
        )
        goes_right = feature_values > block.encoded(splits["threshold"]).take(
            sample.node
        )
        node = next_node.ravel().take(2 * sample.node + goes_right)
        order = np.concatenate(
            [np.flatnonzero((node >= 0) & side) for side in (~goes_right, goes_right)]
        )
        return sample._replace(node=node).take(order)

    def _split_level(
        self, block: TrainingBlock, nodes: np.ndarray, sample: Sample
    ) -> np.ndarray:
        splits = self._split_on(block, nodes, sample, self.features(nodes))
        if (needs_retry := splits["feature"] == ALL_CONSTANT).any():
            nodes = nodes[needs_retry]
            sample = sample.of_nodes(needs_retry)
            is_varying = np.zeros((len(nodes), self.width), bool)
            for batch in self.bundles(block, sample):
                is_varying[batch.places] = np.less(*self._ends(block, batch))
            splits[needs_retry] = self._split_on(
                block, nodes, sample, self.next_feature(nodes, is_varying)
            )
        return splits

    def _split_on(
        self,
        block: TrainingBlock,
        nodes: np.ndarray,
        sample: Sample,
        features: np.ndarray,
    ) -> np.ndarray:
        if not self.settings.bagged and features.shape[1] >= _WIDE_DRAW * self.width:
            return self._split_whole_rows(block, nodes, sample, features)
        splits = np.zeros(len(nodes), self.split_layout)
        for batch in self.bundles(block, sample, features):
            batch_nodes = nodes.take(batch.places)
            thresholds = (
                None
                if self.settings.bagged
                else self.thresholds(batch_nodes["seed"], *self._ends(block, batch))
            )
            counts = self.count(
                batch, None if thresholds is None else block.encoded(thresholds)
            )
            splits[batch.places] = self.choose(
                batch_nodes, features[batch.places], counts, thresholds
            )
        return splits

    def _split_whole_rows(
        self,
        block: TrainingBlock,
        nodes: np.ndarray,
        sample: Sample,
        features: np.ndarray,
    ) -> np.ndarray:
        """Find extra trees splits, selecting candidate features from per-node aggregates instead of from each row."""
        splits = np.zeros(len(nodes), self.split_layout)
        for batch in self.bundles(block, sample):
            batch_nodes = nodes.take(batch.places)
            candidates = features[batch.places]
            pairs = candidates + self.width * np.arange(len(batch_nodes))[:, None]
            thresholds = self.thresholds(
                batch_nodes["seed"],
                *(bound.take(pairs) for bound in self._ends(block, batch)),
            )
            encoded_thresholds = np.zeros_like(batch.cells[0])
            encoded_thresholds.put(pairs, block.encoded(thresholds))
            left = (
                self.count(batch, encoded_thresholds)
                .rows.reshape(1, self.classes, -1)
                .take(pairs, axis=2)
            )
            splits[batch.places] = self.choose(
                batch_nodes, candidates, SplitCounts.of(left), thresholds
            )
        return splits

    def _ends(
        self, block: TrainingBlock, batch: NodeBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``ranges`` as bins or decoded values. If any value is NaN, both bounds are NaN."""
        low, high = (
            self.ranges(batch)
            if self.settings.bagged
            else block.decoded(self.ranges(batch))
        )
        return np.minimum(low, high), high

    def _feature_keys(self, nodes: np.ndarray) -> np.ndarray:
        """Generate a random sort key per node and feature, with the feature index in the low bits."""
        node_hashes = _splitmix64(nodes["seed"])[:, None]
        keys = _splitmix64(np.arange(self.width)).astype(
            np.uint32
        ) ^ node_hashes.astype(np.uint32)
        keys *= (node_hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        keys ^= keys >> np.uint32(16)
        keys *= np.uint32(0x9E3779B1)
        return keys & ~self._feature_mask | np.arange(self.width, dtype=np.uint32)

    def _tree_seeds(self, trees: ArrayLike) -> np.ndarray:
        return _splitmix64(
            _splitmix64([self.settings.seed]) + np.asarray(trees, np.uint64)
        )


class TreeBuilder:
    """Builds trees level by level. The ``frontier`` lists all left children, then all right children."""

    def __init__(self, roots: np.ndarray, width: int):
        self.frontier = roots
        self.gains = np.zeros(width)
        self._levels = []

    def split(self, node_indices: np.ndarray, splits: np.ndarray) -> None:
        """Split the frontier nodes at ``node_indices``, which must be ascending. The other nodes become leaves."""
        is_valid = splits["feature"] >= 0
        is_split = np.zeros(len(self.frontier), bool)
        is_split[node_indices[is_valid]] = True
        splits = splits.compress(is_valid)
        parents = self.frontier.compress(is_split)
        child_counts = (splits["left"], parents["counts"] - splits["left"])
        weighted_counts = [
            counts * parents["weights"] for counts in (*child_counts, parents["counts"])
        ]
        left_weight = (
            weighted_counts[0].sum(axis=1) / weighted_counts[2].sum(axis=1)
        ).astype(np.float32)
        leaves = self.frontier.compress(~is_split)
        self._levels.append(
            (is_split, splits["feature"], splits["threshold"], left_weight, leaves)
        )

        left_purity, right_purity, parent_purity = map(
            _weighted_purity, weighted_counts
        )
        self.gains += np.bincount(
            splits["feature"],
            np.maximum(left_purity + right_purity - parent_purity, 0),
            len(self.gains),
        )
        self.frontier = np.concatenate([parents, parents])
        self.frontier["counts"] = np.concatenate(child_counts)
        self.frontier["seed"] = _splitmix64(
            self.frontier["seed"] + np.repeat(np.uint64([1, 2]), len(parents))
        )
        self.frontier["depth"] += 1

    def snapshot(self) -> tuple[Trees, np.ndarray]:
        """Return the trees built so far and the node record for each leaf. Frontier nodes come last."""
        empty = np.zeros(0, np.float32)
        last_level = (
            np.zeros(len(self.frontier), bool),
            np.zeros(0, np.int32),
            empty,
            empty,
            self.frontier,
        )
        masks, *columns = zip(*self._levels, last_level)
        is_split, features, thresholds, left_weights, leaves = map(
            np.concatenate, (masks, *columns)
        )
        pointers = np.where(
            is_split, np.cumsum(is_split) - 1, -np.cumsum(~is_split)
        ).astype(np.int32)
        roots, *levels = np.split(pointers, np.cumsum([len(mask) for mask in masks]))
        children = np.concatenate(
            [np.column_stack(np.split(level, 2)) for level in levels]
        )
        weighted_counts = leaves["counts"] * leaves["weights"]
        probabilities = (
            weighted_counts
            / np.maximum(weighted_counts.sum(axis=1, keepdims=True), 1e-30)
        ).astype(np.float32)
        return (
            Trees(roots, features, thresholds, children, probabilities, left_weights),
            leaves,
        )


def _raise_mmap_threshold() -> None:
    """Allocate and free one large buffer so that glibc reuses smaller ones instead of returning them to the OS.

    Otherwise every batch's arrays trigger new page faults, which costs about a sixth of total training time.
    """
    np.empty(31 * 2**20, np.uint8)


def _weighted_purity(mass: np.ndarray) -> np.ndarray:
    """Compute total weight times (1 - Gini impurity) from weighted class counts along axis 1."""
    return np.einsum("ik...,ik...->i...", mass, mass) / np.maximum(
        mass.sum(axis=1), 1e-30
    )


def _splitmix64(values: ArrayLike) -> np.ndarray:
    """Compute the SplitMix64 hash (Steele et al., 2014)."""
    state = np.asarray(values).astype(np.uint64, copy=False) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state ^= state >> np.uint64(31)
    return state


def _poisson_from_hashes(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to Poisson(1) samples by inverse CDF. Only the rare large values need a binary search."""
    counts = np.zeros(hashes.shape, np.uint8)
    for bound in _POISSON_BOUNDS[:_COMMON_MULTIPLICITY]:
        counts += (hashes > bound).view(np.uint8)
    tail_indices = np.flatnonzero(counts == _COMMON_MULTIPLICITY)
    counts.put(tail_indices, _POISSON_BOUNDS.searchsorted(hashes.take(tail_indices)))
    return counts


def _uniform_from_seeds(seeds: np.ndarray) -> np.ndarray:
    return (_splitmix64(seeds) >> np.uint64(11)).view(np.int64) * 2.0**-53
