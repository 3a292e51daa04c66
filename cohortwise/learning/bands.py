"""Two-pass split threshold search for random forests, based on BOAT (Gehrke et al., 1999).

The first pass counts classes in a few bands of adjacent bins. Cuts between bands give a lower bound on the best score.
A cut inside a band sends between none and all of each class's rows in that band to the left, and the Gini score is
convex in those counts, so it is bounded by the best assignment of whole classes to either side. The second pass counts
individual bins only in bands whose upper bound reaches the lower bound. The result is identical to counting all bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from cohortwise.learning.passes import NodeGroup, NodeAggregator, Samples
from cohortwise.learning.splitting import TrainingBlock, SplitCounts, Runs, SortedSample
from cohortwise.learning.stretches import Segments
from cohortwise.learning.trees import Trees

NUM_BANDS = 8

# A candidate feature's layout is a bitmask with one bit set for each open band, i.e. each band counted bin by bin.
ALL_OPEN = 2**NUM_BANDS - 1
_BY_BAND = 2**NUM_BANDS

# The bound enumerates both sides for this many classes. Any other row in a band adds at most its weight to the score.
_MAX_ENUMERATED_CLASSES = 6
_CASES_PER_CHUNK = 2**10

# Each counted value needs a full-width index, so fewer of them fit in the CPU cache.
_VALUES_PER_CHUNK = 2**16

# Nodes with at least this many rows are cheaper to count individually.
_LARGE_NODE_ROWS = 2**10

# Splits are scored in single precision, so a bound this close to the best score may still tie with it.
_TOLERANCE = 1e-5


class Bands:
    """Each feature's bins, grouped into ``NUM_BANDS`` bands of ``steps`` positions each.

    The lowest bin, which collects missing marks, has its own band. ``edges`` and ``bins`` are indexed by feature and
    position. If a band has fewer bins than positions, the remaining positions are padding that no value maps to.
    """

    def __init__(self, edges: np.ndarray):
        num_upper_bins = (edges < np.inf).sum(axis=1, keepdims=True)
        band_starts = np.pad(
            1 + num_upper_bins * np.arange(NUM_BANDS) // (NUM_BANDS - 1),
            [(0, 0), (1, 0)],
        )
        self.steps = int(np.diff(band_starts).max())
        self.has_inner_cuts = np.diff(band_starts) > 1
        bins = np.minimum(
            band_starts[:, :-1, None] + np.arange(self.steps),
            band_starts[:, 1:, None] - 1,
        )
        self.bins = bins.reshape(len(edges), -1).astype(np.int32)
        self.edges = np.take_along_axis(edges, self.bins, axis=1)

    def on_places(self, trees: Trees) -> Trees:
        """Return the trees with their thresholds converted from feature values to bin positions."""
        # Complex numbers sort by their real part first, so a single search covers all features.
        edges = np.empty(self.edges.shape, complex)
        thresholds = np.empty(len(trees.feature), complex)
        edges.real, edges.imag = np.arange(len(edges))[:, None], self.edges
        thresholds.real, thresholds.imag = trees.feature, trees.threshold
        positions = edges.ravel().searchsorted(thresholds) % edges.shape[1]
        return trees._replace(
            threshold=positions.astype(np.min_scalar_type(edges.shape[1] - 1))
        )

    def slots(self) -> np.ndarray:
        """Return the histogram slot for each layout and position. Adjacent closed bands share one slot."""
        band, offset = np.divmod(np.arange(NUM_BANDS * self.steps), self.steps)
        is_open = (np.arange(2**NUM_BANDS)[:, None] >> band) & 1
        is_slot_start = np.vstack([is_open | np.roll(is_open, 1, axis=1), offset == 0])
        return np.cumsum(is_slot_start, axis=1) - is_slot_start[:, :1]

    def layouts(
        self,
        counts: np.ndarray,
        weights: np.ndarray,
        features: np.ndarray,
        min_leaf: int,
    ) -> np.ndarray:
        """Return bitmasks of the bands that may contain a node's best cut.

        ``counts`` is indexed by node, candidate, band and class. The rows immediately after a best cut are always in
        an open band too, so its threshold can be placed at the midpoint.
        """
        counts = np.ascontiguousarray(counts.transpose(3, 2, 0, 1))
        row_counts = counts.sum(axis=0)
        left_counts = row_counts.cumsum(axis=0)
        in_band = counts * weights.T.repeat(features.shape[1], axis=1).reshape(
            -1, 1, *features.shape
        )
        cumulative = in_band.copy()
        for band in range(1, NUM_BANDS):
            cumulative[:, band] += cumulative[:, band - 1]
        before = cumulative - in_band
        after = cumulative[:, -1:] - cumulative
        scores = _weighted_purity(cumulative) + _weighted_purity(after)
        is_valid = np.minimum(left_counts, left_counts[-1] - left_counts) >= min_leaf
        lower_bound = (scores * is_valid).max(axis=0).max(axis=1, keepdims=True) * (
            1 - _TOLERANCE
        )

        upper_bounds = np.maximum(
            scores, _weighted_purity(before) + _weighted_purity(after + in_band)
        )
        splittable = np.flatnonzero(
            self.has_inner_cuts.T.take(features, axis=1) & (row_counts > 1)
        )
        masses = (
            mass.reshape(len(mass), -1).take(splittable, axis=1).T
            for mass in (before, in_band, after)
        )
        upper_bounds.put(splittable, score_upper_bound(*masses))
        return np.packbits(
            (upper_bounds >= lower_bound) & (row_counts > 0), axis=0, bitorder="little"
        )[0]


def score_upper_bound(
    left: np.ndarray, in_band: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score of any split of the ``in_band`` weights. Inputs are by case and class."""
    class_order = np.argsort(-in_band.sum(axis=0), kind="stable")
    enumerated = class_order[:_MAX_ENUMERATED_CLASSES]
    remaining = class_order[_MAX_ENUMERATED_CLASSES:]
    goes_left = (
        (np.arange(2 ** len(enumerated))[:, None] >> np.arange(len(enumerated))) & 1
    ).astype(float)
    assignments = [
        np.column_stack([mask, np.ones(len(mask))])
        for mask in (goes_left, 1 - goes_left)
    ]
    bounds = in_band.T[remaining].sum(axis=0)
    for start in range(0, len(in_band), _CASES_PER_CHUNK):
        chunk = slice(start, start + _CASES_PER_CHUNK)
        moved, scores = in_band.T[enumerated, chunk], 0.0
        for side, mask in zip((left[chunk].T, right[chunk].T), assignments):
            purity = mask @ np.vstack(
                [moved * (2 * side[enumerated] + moved), np.square(side).sum(axis=0)]
            )
            purity /= mask @ np.vstack([moved, np.maximum(side.sum(axis=0), 1e-30)])
            scores += purity
        bounds[chunk] += scores.max(axis=0)
    return bounds


class _CandidateSlots(NamedTuple):
    """Parallel arrays of each candidate's sample ``run``, ``feature``, ``layout`` and ``start`` slot."""

    run: np.ndarray
    feature: np.ndarray
    layout: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class _SlotHistogram(NodeAggregator):
    """Row counts by node, candidate, slot and class, stored in one flat array.

    Candidates with no open bands take no space. Each first slot is left empty, as it is derived from the node's totals.
    """

    bands: Bands

    def blank(self, group: NodeGroup) -> np.ndarray:
        return np.zeros(self._sizes(group).sum() * self.splitter.classes, np.int32)

    def add_all(
        self,
        histogram: np.ndarray,
        group: NodeGroup,
        block: TrainingBlock,
        samples: Samples,
    ) -> None:
        sizes = self._sizes(group)
        slot_counts = histogram.reshape(-1, self.splitter.classes)
        starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
        for sample in samples:
            run, candidate = np.nonzero(sizes[sample.runs.keys])
            flat_indices = sample.runs.keys.take(run) * sizes.shape[1] + candidate
            candidates = _CandidateSlots(
                run,
                *(
                    array.take(flat_indices)
                    for array in (group.features, self._layouts(group), starts)
                ),
            )
            is_large = sample.runs.sizes.take(run) >= _LARGE_NODE_ROWS
            self._add_large(
                slot_counts,
                block,
                sample,
                _CandidateSlots(*(array[is_large] for array in candidates)),
            )
            self._add_small(
                histogram,
                block,
                sample,
                _CandidateSlots(*(array[~is_large] for array in candidates)),
            )
        slot_counts[starts[sizes > 0]] = 0

    def _add_large(
        self,
        slot_counts: np.ndarray,
        block: TrainingBlock,
        sample: SortedSample,
        candidates: _CandidateSlots,
    ) -> None:
        """Count one node at a time by bin position, then sum the positions that share a slot."""
        num_classes = self.splitter.classes
        num_positions = self._slots.shape[1]
        class_starts = (block.labels * num_positions).astype(
            np.min_scalar_type(num_classes * num_positions)
        )
        for run, first, count in zip(*Runs.of(candidates.run)):
            node_slice = slice(first, first + count)
            start = sample.runs.starts[run]
            entries = slice(start, start + sample.runs.sizes[run])
            rows = sample.row[entries].astype(np.intp)
            copies = sample.copies[entries].astype(float)
            offsets = class_starts.take(rows)
            counts = np.empty((count, num_classes * num_positions), slot_counts.dtype)
            for feature, feature_counts in zip(
                candidates.feature[node_slice].tolist(), counts
            ):
                feature_counts[:] = np.bincount(
                    offsets + block.values[:, feature].take(rows, mode="wrap"),
                    copies,
                    len(feature_counts),
                )
            slots = Runs.of(
                (
                    self._slots[candidates.layout[node_slice]]
                    + candidates.start[node_slice, None]
                ).ravel()
            )
            position_counts = (
                counts.reshape(count, num_classes, num_positions)
                .transpose(0, 2, 1)
                .reshape(-1, num_classes)
            )
            summed = (
                position_counts
                if len(slots.keys) == len(position_counts)
                else np.add.reduceat(position_counts, slots.starts)
            )
            slot_counts[slots.keys[0] : slots.keys[-1] + 1] += summed

    def _add_small(
        self,
        histogram: np.ndarray,
        block: TrainingBlock,
        sample: SortedSample,
        candidates: _CandidateSlots,
    ) -> None:
        """Count many nodes at once, one feature at a time."""
        if not len(candidates.run):
            return
        num_classes = self.splitter.classes
        num_positions = self._slots.shape[1]
        slots = (self._slots * num_classes).astype(np.int32)
        by_band = (candidates.layout == _BY_BAND).all()
        labels = block.labels.astype(np.min_scalar_type(NUM_BANDS * num_classes)).take(
            sample.row
        )
        rows, labels, copies = (
            Segments(array, sample.runs.sizes)
            for array in (sample.row, labels, sample.copies)
        )
        starts = (candidates.start * num_classes).astype(np.int32)
        layouts = candidates.layout.astype(np.int32) * num_positions
        for chunk in block.columns.read(
            rows, candidates.run, candidates.feature, _VALUES_PER_CHUNK
        ):
            runs = candidates.run.take(chunk.requests)
            indices = starts.take(chunk.requests).repeat(chunk.sizes)
            chunk_labels = labels.take(runs)
            if by_band:
                indices += (chunk.values // self.bands.steps).astype(
                    chunk_labels.dtype, copy=False
                ) * num_classes + chunk_labels
            else:
                indices += slots.take(
                    layouts.take(chunk.requests).repeat(chunk.sizes) + chunk.values,
                    mode="wrap",
                )
                indices += chunk_labels
            np.add.at(
                histogram,
                indices.astype(np.intp),
                copies.take(runs).astype(histogram.dtype),
            )

    def _completed(self, histogram: np.ndarray, group: NodeGroup) -> np.ndarray:
        """Fill in each candidate's first slot and return the merged histogram by slot and class."""
        slot_counts = histogram.reshape(-1, self.splitter.classes)
        sizes = self._sizes(group)
        first_slots = (np.cumsum(sizes) - sizes.ravel())[np.flatnonzero(sizes)]
        slot_counts[first_slots] = group.nodes["counts"][
            np.nonzero(sizes)[0]
        ] - np.add.reduceat(slot_counts, first_slots)
        return slot_counts

    @cached_property
    def _slots(self) -> np.ndarray:
        return self.bands.slots()

    def _layouts(self, group: NodeGroup) -> np.ndarray:
        return (
            np.full(group.features.shape, _BY_BAND)
            if group.known is None
            else group.known
        )

    def _sizes(self, group: NodeGroup) -> np.ndarray:
        layouts = self._layouts(group)
        return (self._slots[layouts, -1] + 1) * (layouts > 0)


class BandHistogram(_SlotHistogram):
    """First-pass histogram, which selects each candidate's layout."""

    def decide(self, histogram: np.ndarray, group: NodeGroup) -> np.ndarray:
        counts = self._completed(histogram, group).reshape(
            *group.features.shape, NUM_BANDS, self.splitter.classes
        )
        return self.bands.layouts(
            counts,
            group.nodes["weights"],
            group.features,
            self.splitter.settings.min_leaf,
        )


class BinHistogram(_SlotHistogram):
    """Second-pass histogram, which uses the first pass's layouts to select the splits."""

    def decide(self, histogram: np.ndarray, group: NodeGroup) -> np.ndarray:
        slot_counts = self._completed(histogram, group)
        sizes = self._sizes(group)
        starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
        splits = np.zeros(len(sizes), self.splitter.split_layout)
        sizes = sizes * self._contenders(slot_counts, sizes, group.nodes)
        # Nodes are padded to the largest candidate and slot counts in their batch, so batch them by similar shape.
        _, shapes = np.frexp(
            np.column_stack(
                [np.count_nonzero(sizes, axis=1), sizes.max(axis=1) // NUM_BANDS]
            )
        )
        for shape in np.unique(shapes, axis=0):
            batch = np.flatnonzero((shapes == shape).all(axis=1))
            splits[batch] = self._choose(
                slot_counts,
                sizes[batch],
                starts[batch],
                NodeGroup(*(array[batch] for array in group)),
            )
        return splits

    @cached_property
    def _first_places(self) -> np.ndarray:
        """The first bin position of each slot, by layout."""
        return (
            self._slots[:, None, :] >= np.arange(self._slots.shape[1])[:, None]
        ).argmax(axis=2)

    def _contenders(
        self, slot_counts: np.ndarray, sizes: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates within tolerance of their node's best score. Only non-empty slots are scored."""
        nonempty = np.flatnonzero(sum(slot_counts.T) > 0)
        runs = Runs.of(np.arange(sizes.size).repeat(sizes.ravel()).take(nonempty))
        totals, weights = (
            nodes[name].T.take(runs.keys // sizes.shape[1], axis=1)
            for name in ("counts", "weights")
        )
        left = np.ascontiguousarray(slot_counts.take(nonempty, axis=0).T)
        left[:, runs.starts[1:]] -= totals[:, :-1].astype(left.dtype)
        left = left.cumsum(axis=1).astype(float)
        weights = weights.repeat(runs.sizes, axis=1)
        right = totals.repeat(runs.sizes, axis=1) - left
        is_valid = (
            np.minimum(left.sum(axis=0), right.sum(axis=0))
            >= self.splitter.settings.min_leaf
        )
        scores = (
            _weighted_purity(left * weights) + _weighted_purity(right * weights)
        ) * is_valid
        best_scores = np.zeros(sizes.shape)
        best_scores.put(runs.keys, np.maximum.reduceat(scores, runs.starts))
        return best_scores >= best_scores.max(axis=1, keepdims=True) * (1 - _TOLERANCE)

    def _choose(
        self,
        slot_counts: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        group: NodeGroup,
    ) -> np.ndarray:
        # Move non-empty candidates to the front. The sort must be stable because candidate order breaks ties.
        selected = np.argsort(sizes == 0, axis=1, kind="stable")[
            :, : np.count_nonzero(sizes, axis=1).max(initial=1)
        ]
        sizes, starts, features, layouts = (
            np.take_along_axis(by_candidate, selected, axis=1)
            for by_candidate in (sizes, starts, *group[1:])
        )
        slot = np.arange(sizes.max())[:, None, None]
        row_counts = slot_counts.take(starts + slot, axis=0, mode="clip")
        row_counts *= (slot < sizes)[..., None]
        bins = self.bands.bins[features, self._first_places[layouts, slot]]
        counts = SplitCounts(row_counts.transpose(0, 3, 1, 2).copy(), bins)
        return self.splitter.choose(group.nodes, features, counts, None)


def _weighted_purity(mass: np.ndarray) -> np.ndarray:
    return np.einsum("k...,k...->...", mass, mass) / np.maximum(mass.sum(axis=0), 1e-30)
