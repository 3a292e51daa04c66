"""Column-wise gathering of feature values for many tree nodes at once.

The rows of a deep node are scattered in memory, so reading node by node causes a CPU cache miss on nearly every value.
Instead, each node's row indices form one segment of an array, and all segments that need the same column are read together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.learning.bitmaps import BitmapIndex, pack_bitmap

_VALUES_PER_GATHER = 2**18


class Segments:
    """An array split into consecutive segments of the given ``sizes``."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes, self._kind = sizes, values.dtype
        buffers = sizes_to_offsets(sizes) * values.itemsize, np.ascontiguousarray(
            values
        )
        self._stretches = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )

    def take(self, segment_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the given segments."""
        selected = _take(self._stretches, pa.array(segment_ids))
        return np.frombuffer(
            selected.buffers()[2], self._kind, self.sizes.take(segment_ids).sum()
        )


class GatherResult(NamedTuple):
    """Concatenated ``rows`` and ``values`` for a batch of ``requests``. ``sizes`` holds the row count per request."""

    requests: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    values: np.ndarray


class ColumnStore:
    """Columnar access to a matrix. The matrix should be column-major; otherwise it is copied on first read."""

    def __init__(self, values: np.ndarray):
        self._values = values

    @cached_property
    def bitmaps(self) -> BitmapIndex:
        """Bitmap index over the columns, which must hold ranks or bins."""
        return BitmapIndex(np.ascontiguousarray(self._values.T))

    @cached_property
    def _columns(self) -> list[pa.Array]:
        return [pa.array(column) for column in self._values.T]

    def read(
        self,
        rows: Segments,
        segment_ids: np.ndarray,
        features: np.ndarray,
        batch_size: int = _VALUES_PER_GATHER,
    ) -> Iterator[GatherResult]:
        """Gather each request once, in batches. Request ``i`` reads column ``features[i]`` at the rows of ``segment_ids[i]``."""
        order = np.argsort(
            features.astype(np.min_scalar_type(len(self._columns))), kind="stable"
        )
        segment_ids, features = segment_ids.take(order), features.take(order)
        sizes = rows.sizes.take(segment_ids)
        offsets = sizes_to_offsets(sizes)
        for batch_start, batch_end in pairwise(
            _run_boundaries(offsets[:-1] // batch_size)
        ):
            batch_rows = rows.take(segment_ids[batch_start:batch_end])
            feature_bounds, indices = batch_start + _run_boundaries(
                features[batch_start:batch_end]
            ), pa.array(batch_rows)
            spans = pairwise((offsets[feature_bounds] - offsets[batch_start]).tolist())
            values = [
                _take(self._columns[feature], indices.slice(start, stop - start))
                for feature, (start, stop) in zip(
                    features[feature_bounds[:-1]].tolist(), spans
                )
            ]
            yield GatherResult(
                order[batch_start:batch_end],
                sizes[batch_start:batch_end],
                batch_rows,
                pa.concat_arrays(values).to_numpy(),
            )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(sizes.size + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def count_flags(flags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the set ``flags`` per segment using 64-bit popcounts. The result has the same shape as ``sizes``."""
    words = pack_bitmap(flags)
    offsets = sizes_to_offsets(sizes)
    word_index = offsets >> 6
    bit_index = (offsets & 63).view(np.uint64)
    prefix_counts = np.bitwise_count(words).cumsum(dtype=np.int32).take(
        word_index
    ) - np.bitwise_count(words.take(word_index) >> bit_index)
    return (prefix_counts[1:] - prefix_counts[:-1]).reshape(sizes.shape)


def _run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last one."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def _take(values: pa.Array, indices: pa.Array) -> pa.Array:
    """Gather values with Arrow, which unlike NumPy does not upcast narrow integer indices.

    Bounds checking is disabled because all indices are in range by construction.
    """
    return pc.call_function(
        "array_take", [values, indices], pc.TakeOptions(boundscheck=False)
    )
