"""Bitmap representation of the rows in large tree nodes, so that one operation tests or counts 64 rows.

The bitmap of rows above a value is shared by all nodes, in all trees, that split on that feature and value. Together
these bitmaps form a range-encoded bitmap index (Chan and Ioannidis, 1998), which is populated lazily.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Caps the index at 1.5 times the size of the single-precision features. Low-cardinality features are indexed first.
_BITMAPS_PER_FEATURE = 48
_WORDS_PER_CHUNK = 2**16


class BitmapIndex:
    """Bitmap index over unsigned integer ``columns``. A cut is the integer ID of a (feature, value) pair."""

    def __init__(self, columns: np.ndarray):
        self._columns = columns
        self.words = columns.shape[1] // 64 + 1
        distinct_values = [
            np.union1d(np.flatnonzero(np.bincount(column)), [0]) for column in columns
        ]
        cardinalities = np.array([len(values) for values in distinct_values])
        self._feature = np.arange(len(columns)).repeat(cardinalities)
        self._value = np.concatenate(distinct_values)
        self._keys = self._feature << 32 | self._value
        self._firsts = np.append(0, np.cumsum(cardinalities))
        order = np.argsort(cardinalities)
        self.indexed = np.empty(len(columns), bool)
        self.indexed[order] = np.cumsum(
            cardinalities[order]
        ) <= _BITMAPS_PER_FEATURE * len(columns)
        self._stored = np.empty(
            (1 + cardinalities[self.indexed].sum(), self.words), "<u8"
        )
        self._slot = np.zeros(len(self._value), np.intp)
        self._filled = 0

    def cuts(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the cuts that split the rows in the same way as the given thresholds."""
        return (
            self._keys.searchsorted(
                features.astype(np.int64) << 32 | thresholds, "right"
            )
            - 1
        )

    def above(self, cuts: np.ndarray) -> np.ndarray:
        """Return, for each cut, a new bitmap of the rows with greater values."""
        slots = self._slot.take(cuts)
        bitmaps = self._stored.take(slots, axis=0)
        for i in np.flatnonzero(slots == 0).tolist():
            bitmaps[i] = self._compute(cuts.item(i))
        return bitmaps

    def count_up_to(
        self,
        nodes: np.ndarray,
        node_indices: np.ndarray,
        cuts: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Count the rows of each cut's node that are at or below the cut, per range between adjacent ``bounds``."""
        word_indices = bounds >> 6
        low_bit_masks = (np.uint64(1) << (bounds & 63).astype(np.uint64)) - np.uint64(1)
        starts, inverse = np.unique(word_indices, return_inverse=True)
        sums = np.empty((cuts.size, len(starts)), np.int32)
        boundary_words = np.empty((cuts.size, len(bounds)), np.uint64)
        for chunk, bitmaps in self._within(nodes, node_indices, cuts, above=False):
            sums[chunk] = np.add.reduceat(
                np.bitwise_count(bitmaps), starts, axis=1, dtype=np.int32
            )
            boundary_words[chunk] = bitmaps.take(word_indices, axis=1)
        prefix_counts = (sums.cumsum(axis=1) - sums).take(
            inverse, axis=1
        ) + np.bitwise_count(boundary_words & low_bit_masks)
        return np.diff(prefix_counts)

    def ranges(self, nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of each node's ``features``. All ``nodes`` must be non-empty."""
        extreme_cuts = [
            self._end(nodes, features, find_max) for find_max in (False, True)
        ]
        return self._value.take(extreme_cuts).reshape(2, *features.shape)

    def _end(
        self, nodes: np.ndarray, features: np.ndarray, find_max: bool
    ) -> np.ndarray:
        """Binary search for the min or max cut. Most large nodes reach the column's extreme, so it is probed first."""
        low = self._firsts[:-1].take(features.ravel())
        high = self._firsts[1:].take(features.ravel()) - 1
        probes = high - 1 if find_max else low.copy()
        while len(pending := np.flatnonzero(low < high)):
            cuts = probes.take(pending)
            max_words = np.empty(len(pending), np.uint64)
            for chunk, bitmaps in self._within(
                nodes, pending // features.shape[1], cuts, above=find_max
            ):
                max_words[chunk] = bitmaps.max(axis=1)
            is_higher = (max_words > 0) == find_max
            low[pending[is_higher]], high[pending[~is_higher]] = (
                cuts[is_higher] + 1,
                cuts[~is_higher],
            )
            probes = (low + high) >> 1
        return low

    def _within(
        self, nodes: np.ndarray, node_indices: np.ndarray, cuts: np.ndarray, above: bool
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bitmaps of the rows of each cut's node on one side of the cut, in chunks that fit the CPU cache."""
        chunk_size = max(1, _WORDS_PER_CHUNK // self.words)
        for start in range(0, len(cuts), chunk_size):
            chunk = slice(start, start + chunk_size)
            bitmaps = self.above(cuts[chunk])
            if not above:
                np.invert(bitmaps, out=bitmaps)
            bitmaps &= nodes.take(node_indices[chunk], axis=0)
            yield chunk, bitmaps

    def _compute(self, cut: int) -> np.ndarray:
        if slot := self._slot.item(cut):
            return self._stored[slot]
        feature = self._feature.item(cut)
        bitmap = pack_bitmap(self._columns[feature] > self._value.item(cut))
        if self.indexed[feature]:
            self._filled += 1
            self._slot[cut], self._stored[self._filled] = self._filled, bitmap
        return bitmap


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags into 64-bit words, padded with at least one zero bit."""
    words = np.zeros(len(flags) // 64 + 1, "<u8")
    packed = np.packbits(flags, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


def listed(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count of each disjoint bitmap and their sorted row indices, concatenated. Overwrites ``nodes``."""
    num_nodes = len(nodes)
    node_indices = np.zeros(nodes.shape[1] * 64, np.min_scalar_type(len(nodes) - 1))
    # Each iteration reads one bit of every row's node index from the upper half, then ORs that half into the lower one.
    for bit in reversed(range((num_nodes - 1).bit_length())):
        nodes, upper = nodes[: 2**bit], nodes[2**bit :]
        node_indices += node_indices
        node_indices += np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8), bitorder="little"
        )
        nodes[: len(upper)] |= upper
    rows = np.flatnonzero(
        np.unpackbits(nodes[0].view(np.uint8), bitorder="little").view(bool)
    )
    row_dtype = np.min_scalar_type(len(node_indices) - 1)
    node_indices = node_indices.take(rows)
    order = np.argsort(node_indices, kind="stable")
    ends = node_indices.searchsorted(
        np.arange(num_nodes, dtype=node_indices.dtype), "right", sorter=order
    )
    return np.diff(ends, prepend=0), rows.astype(row_dtype).take(order)
