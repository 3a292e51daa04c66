"""Level-wise split search over training rows that stay partitioned across the cluster.

Each level takes two passes. For a random forest, the first finds the bands (groups of bins) worth counting; for extra
trees, it finds the ranges to sample thresholds from. The second counts classes per candidate split and picks the best.
A random forest skips the first pass while its nodes are large enough that shuffling full histograms is cheaper.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from cohortwise.learning.bands import ALL_OPEN, BandHistogram, Bands, BinHistogram
from cohortwise.learning.passes import (
    NodeGroup,
    TreeLevel,
    NodeAggregator,
    Samples,
    PartitionedRows,
)
from cohortwise.learning.splitting import (
    ALL_CONSTANT,
    TrainingBlock,
    SplitCounts,
    DenseSample,
    TreeBuilder,
    SortedSample,
    Splitter,
)
from cohortwise.learning.stretches import Segments, sizes_to_offsets, count_flags
from cohortwise.learning.training_set import TrainingSet

_KEYS_PER_DRAW = 2**17


class LevelSplitSearch:
    """Distributed split search for one forest. Rows are encoded once: as bins for a random forest, else as ranks."""

    def __init__(self, training: TrainingSet, splitter: Splitter, cross_fit: bool):
        self._splitter = splitter
        self._bands = Bands(splitter.edges) if splitter.settings.bagged else None
        # Every task shuffles its own partial aggregates, so use no more tasks per core than memory requires. A random
        # forest's histograms cost more than its rows, so cores not needed to hold rows parallelize over nodes instead.
        cores = training.rows.sparkSession.sparkContext.defaultParallelism
        min_tasks = math.ceil(training.counts.sum() / training.task_rows)
        cores_per_group = (
            _cores_per_worker_group(cores, min_tasks) if self._bands else cores
        )
        num_tasks = cores_per_group * math.ceil(min_tasks / cores_per_group)
        num_worker_groups = cores // cores_per_group
        blocks_df = training.blocks(
            num_tasks, self._bands.edges if self._bands else None
        )
        blocks_df = (
            blocks_df
            if cross_fit
            else blocks_df.withColumn("fold", F.array_repeat(F.lit(-1), F.size("fold")))
        )
        self._spread = PartitionedRows(
            blocks_df, num_tasks, training.task_rows, num_worker_groups
        )

    def split(
        self, builder: TreeBuilder, indices: np.ndarray, first_tree: int
    ) -> np.ndarray:
        """Find splits for the frontier nodes at ``indices``, resampling features where all candidates are constant."""
        trees, all_leaves = builder.snapshot()
        order = np.argsort(builder.frontier["tree"][indices], kind="stable")
        nodes = builder.frontier[indices[order]]
        leaves = indices[order] + len(all_leaves) - len(builder.frontier)
        trees = self._bands.on_places(trees) if self._bands else trees
        features = self._candidates(nodes)
        level = TreeLevel(self._spread, trees, first_tree, nodes, leaves, features)
        return (self._searched(level) if self._bands else self._drawn(level))[
            np.argsort(order)
        ]

    def _candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features once, for reuse by all tasks and passes."""
        splitter = self._splitter
        chunk_size = max(1, _KEYS_PER_DRAW // self._splitter.width)
        chunks = np.split(nodes, range(chunk_size, len(nodes), chunk_size))
        return np.concatenate(
            [
                splitter.features(chunk).astype(np.min_scalar_type(splitter.width))
                for chunk in chunks
            ]
        )

    def _drawn(self, level: TreeLevel) -> np.ndarray:
        """Find extra-trees splits. The ranges show which nodes need resampling, so one counting pass is enough."""
        splitter = self._splitter
        features = level.features.copy()
        thresholds = level.run(_ThresholdAggregator(splitter), np.float32)
        if (retry_mask := np.isnan(thresholds).all(axis=1)).any():
            resampled = level.of_nodes(retry_mask).run(
                _NextFeatureAggregator(splitter), _NextFeatureAggregator.layout
            )[:, 0]
            features[retry_mask, 0], thresholds[retry_mask, 0] = (
                resampled["feature"],
                resampled["threshold"],
            )
        return replace(level, features=features).run(
            _LeftCountAggregator(splitter), splitter.split_layout, thresholds
        )[:, 0]

    def _searched(self, level: TreeLevel) -> np.ndarray:
        """Find random forest splits by histogram search."""
        splits = self._best_bins(level, by_bands=not self._has_crowded_nodes(level))
        if (retry_mask := splits["feature"] == ALL_CONSTANT).any():
            level = level.of_nodes(retry_mask)
            features = level.run(
                _NextFeatureAggregator(self._splitter), _NextFeatureAggregator.layout
            )["feature"].copy()
            splits[retry_mask] = self._best_bins(
                replace(level, features=features), by_bands=False
            )
        return splits

    def _best_bins(self, level: TreeLevel, by_bands: bool) -> np.ndarray:
        splitter = self._splitter
        layouts = np.full(level.features.shape, ALL_OPEN, np.uint8)
        if by_bands:
            layouts = level.run(BandHistogram(splitter, self._bands), np.uint8)
        return level.run(
            BinHistogram(splitter, self._bands), splitter.split_layout, layouts
        )[:, 0]

    def _has_crowded_nodes(self, level: TreeLevel) -> bool:
        """Return whether a task has at least as many rows per node as a histogram has cells.

        If so, shuffling full histograms is cheaper than a second pass.
        """
        rows_per_node = (
            level.nodes["counts"].sum() / len(level.nodes) / self._spread.tasks
        )
        return rows_per_node >= self._splitter.cuts * self._splitter.classes


class _RangeAggregator(NodeAggregator):
    """Aggregates each feature's range as ``(-min, max)``, so that both bounds merge with ``np.maximum``.

    If any value is NaN, both bounds are NaN.
    """

    merge = np.maximum
    dense_from = 4

    def blank(self, group: NodeGroup) -> np.ndarray:
        return np.full((*self._features(group).shape, 2), -np.inf, np.float32)

    def add_all(
        self,
        cells: np.ndarray,
        group: NodeGroup,
        block: TrainingBlock,
        samples: Samples,
    ) -> None:
        features = self._features(group)
        for sample in samples:
            if isinstance(sample, DenseSample):
                nodes = sample.nodes
                bounds = block.columns.bitmaps.ranges(
                    sample.rows, features[sample.nodes]
                )
            else:
                nodes = sample.runs.keys
                bounds = _compute_feature_ranges(
                    block, sample, features[sample.runs.keys]
                )
            low, high = block.decoded(bounds).astype(np.float32, copy=False)
            cells[nodes] = np.maximum(
                cells[nodes], np.dstack([-np.minimum(low, high), high])
            )

    def _features(self, group: NodeGroup) -> np.ndarray:
        return group.features

    def _thresholds(self, cells: np.ndarray, group: NodeGroup) -> np.ndarray:
        """Sample a threshold from each range, using NaN for constant features."""
        low, high = -cells[..., 0], cells[..., 1]
        return np.where(
            low < high,
            self.splitter.thresholds(group.nodes["seed"], low, high),
            np.float32("nan"),
        )


class _ThresholdAggregator(_RangeAggregator):
    """Aggregates the candidate features' ranges and samples a threshold from each."""

    def decide(self, cells: np.ndarray, group: NodeGroup) -> np.ndarray:
        return self._thresholds(cells, group)


class _NextFeatureAggregator(_RangeAggregator):
    """Aggregates the ranges of all features to pick each node's next non-constant feature and a threshold for it."""

    layout = np.dtype([("feature", "i4"), ("threshold", "f4")])

    def decide(self, cells: np.ndarray, group: NodeGroup) -> np.ndarray:
        result = np.empty((len(cells), 1), self.layout)
        result["feature"] = self.splitter.next_feature(
            group.nodes, -cells[..., 0] < cells[..., 1]
        )
        result["threshold"] = self._thresholds(
            np.take_along_axis(cells, result["feature"][..., None], axis=1), group
        )
        return result

    def _features(self, group: NodeGroup) -> np.ndarray:
        return self.splitter.all_features(group.nodes)


class _LeftCountAggregator(NodeAggregator):
    """Counts rows left of each non-NaN threshold by node, candidate and class. Blocks must be sorted by label."""

    dense_from = 1

    def blank(self, group: NodeGroup) -> np.ndarray:
        return np.zeros((*group.features.shape, self.splitter.classes), np.int32)

    def add_all(
        self,
        cells: np.ndarray,
        group: NodeGroup,
        block: TrainingBlock,
        samples: Samples,
    ) -> None:
        bitmaps = block.columns.bitmaps
        class_bounds = block.labels.searchsorted(np.arange(self.splitter.classes + 1))
        pair_counts = cells.reshape(-1, self.splitter.classes)
        for sample in samples:
            nodes = (
                sample.nodes if isinstance(sample, DenseSample) else sample.runs.keys
            )
            node_indices, candidates = np.nonzero(
                ~np.isnan(group.known.take(nodes, axis=0))
            )
            pairs = nodes.take(node_indices) * group.features.shape[1] + candidates
            features = group.features.take(pairs)
            thresholds = block.encoded(group.known.take(pairs))
            if isinstance(sample, DenseSample):
                left_counts = bitmaps.count_up_to(
                    sample.rows,
                    node_indices,
                    bitmaps.cuts(features, thresholds),
                    class_bounds,
                )
            else:
                left_counts = _count_left(
                    block, sample, node_indices, features, thresholds, class_bounds
                )
            pair_counts[pairs] = pair_counts.take(pairs, axis=0) + left_counts

    def decide(self, cells: np.ndarray, group: NodeGroup) -> np.ndarray:
        counts = SplitCounts.of(cells.transpose(2, 0, 1)[None].copy())
        return self.splitter.choose(group.nodes, group.features, counts, group.known)


def _cores_per_worker_group(cores: int, min_tasks: int) -> int:
    """Return the smallest divisor of ``cores`` that is at least ``min_tasks``, or ``cores`` if there is none."""
    return next((size for size in range(min_tasks, cores) if cores % size == 0), cores)


def _compute_feature_ranges(
    block: TrainingBlock, sample: SortedSample, features: np.ndarray
) -> np.ndarray:
    """Return the minimum and maximum of each run's ``features``."""
    bounds = np.empty((2, features.size), block.values.dtype)
    run_indices = np.arange(len(features)).repeat(features.shape[1])
    for chunk in block.columns.read(
        Segments(sample.row, sample.runs.sizes), run_indices, features.ravel()
    ):
        starts = sizes_to_offsets(chunk.sizes)[:-1]
        for bound, ufunc in zip(bounds, (np.minimum, np.maximum)):
            bound[chunk.requests] = ufunc.reduceat(chunk.values, starts)
    return bounds.reshape(2, *features.shape)


def _count_left(
    block: TrainingBlock,
    sample: SortedSample,
    run_indices: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    class_bounds: np.ndarray,
) -> np.ndarray:
    """Count the rows per class that go to the left child for each (run, feature, threshold) triple."""
    sizes = sample.runs.sizes
    cumulative_counts = [
        count_flags(sample.row < bound, sizes) for bound in class_bounds[1:-1].tolist()
    ]
    class_sizes = np.diff(np.column_stack([*cumulative_counts, sizes]), prepend=0)
    left_counts = np.empty((features.size, class_sizes.shape[1]), np.int32)
    for chunk in block.columns.read(
        Segments(sample.row, sizes), run_indices, features.ravel()
    ):
        goes_left = chunk.values <= thresholds.take(chunk.requests).repeat(chunk.sizes)
        left_counts[chunk.requests] = count_flags(
            goes_left, class_sizes.take(run_indices.take(chunk.requests), axis=0)
        )
    return left_counts
