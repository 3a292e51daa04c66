"""A distributed aggregation pass over the training rows for one level of tree nodes.

Map tasks aggregate their partition and shuffle the non-empty cells of each node group, downcast and compressed.
Reduce tasks merge a group's partial aggregates as they stream in. Only the per-node results are collected.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortwise.learning.splitting import (
    TrainingBlock,
    DenseSample,
    Runs,
    Sample,
    SortedSample,
    Splitter,
)
from cohortwise.learning.training_set import unpack_blocks, group_batches
from cohortwise.learning.trees import Trees, TreeTraversal

_CELLS_PER_GROUP = 2**22
_NODES_PER_GROUP = 2**12
_CELLS_PER_SPAN = 2**22
_NODES_PER_SPAN = 2**14
_CODEC = "zstd"
_PARTIAL_AGGREGATE_SCHEMA = "group int, type string, cells binary, values binary"

Samples = Iterable[SortedSample | DenseSample]


class NodeGroup(NamedTuple):
    """A group of ``nodes`` and their candidate ``features``. ``known`` holds any results from an earlier pass."""

    nodes: np.ndarray
    features: np.ndarray
    known: np.ndarray | None


@dataclass(frozen=True)
class NodeAggregator(ABC):
    """Defines how a pass aggregates rows for a node group and computes results from the merged buffer (``cells``)."""

    splitter: Splitter

    merge = np.add

    # Minimum density, in rows per 64, at which a node is cheaper to aggregate as a bitmap.
    dense_from = math.inf

    @abstractmethod
    def blank(self, group: NodeGroup) -> np.ndarray:
        """Return the initial aggregation buffer, in node order."""

    @abstractmethod
    def add_all(
        self,
        cells: np.ndarray,
        group: NodeGroup,
        block: TrainingBlock,
        samples: Samples,
    ) -> None:
        """Accumulate the sampled rows of the group's nodes into ``cells`` in place."""

    def add(
        self, cells: np.ndarray, group: NodeGroup, block: TrainingBlock, sample: Sample
    ) -> None:
        """Accumulate a single sample, which must be sorted by node, into ``cells``."""
        self.add_all(
            cells,
            group,
            block,
            [SortedSample(Runs.of(sample.node), sample.row, sample.copies)],
        )

    @abstractmethod
    def decide(self, cells: np.ndarray, group: NodeGroup) -> np.ndarray:
        """Compute one result per node from the merged buffer."""


@dataclass(frozen=True)
class PartitionedRows:
    """Training row blocks split into ``tasks`` partitions. Each task may hold ``task_rows`` rows in memory at once.

    ``teams`` is the number of worker groups that run these tasks in parallel, each for its own subset of the nodes.
    """

    rows: DataFrame
    tasks: int
    task_rows: int
    teams: int = 1


@dataclass(frozen=True)
class TreeLevel:
    """Frontier ``nodes``, sorted by tree, at the ``leaves`` of the partial trees, with their candidate ``features``."""

    spread: PartitionedRows
    top: Trees
    first_tree: int
    nodes: np.ndarray
    leaves: np.ndarray
    features: np.ndarray

    def of_nodes(self, kept: np.ndarray) -> TreeLevel:
        """Filter the level to the nodes selected by the boolean mask ``kept``."""
        return replace(
            self,
            nodes=self.nodes[kept],
            leaves=self.leaves[kept],
            features=self.features[kept],
        )

    def run(
        self,
        aggregator: NodeAggregator,
        dtype: np.dtype,
        known: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run one aggregation pass and return the results in node order."""
        splitter = aggregator.splitter
        blocks_df = self.spread.rows
        spark = self.spread.rows.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        num_tasks = self.spread.tasks
        num_worker_groups = min(self.spread.teams, len(self.nodes))
        num_reducers = min(
            num_partitions, num_tasks * num_worker_groups, len(self.nodes)
        )
        max_node_cells = max(
            splitter.cuts * splitter.classes * splitter.drawn, 2 * splitter.width
        )
        group_size = min(
            math.ceil(len(self.nodes) / num_reducers),
            max(1, _CELLS_PER_GROUP // max_node_cells),
            _NODES_PER_GROUP,
        )
        # Broadcast plain tuples and arrays so that tasks can deserialize them without this package.
        broadcast = spark.sparkContext.broadcast(
            (tuple(self.top.towards(self.leaves)), self.nodes, self.features, known)
        )
        task = _AggregationTask(
            aggregator, broadcast, self.first_tree, self.spread.task_rows, group_size
        )

        def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield task.receive(batches)

        try:
            # Coalesce to hide the input partitioning; otherwise the union would merge the worker groups' tasks.
            mappers = (
                partial(task.send, team=index, teams=num_worker_groups)
                for index in range(num_worker_groups)
            )
            partials_df = reduce(
                DataFrame.union,
                (
                    blocks_df.coalesce(num_tasks).mapInArrow(
                        mapper, _PARTIAL_AGGREGATE_SCHEMA
                    )
                    for mapper in mappers
                ),
            )
            grouped = partials_df.repartitionById(num_reducers, "group").groupBy(
                "group"
            )
            results = grouped.applyInArrow(
                reduce_group, "group int, decided binary"
            ).collect()
        finally:
            broadcast.destroy()
        buffer = bytearray().join(payload for _, payload in sorted(results))
        return np.frombuffer(buffer, dtype).reshape(len(self.nodes), -1)


@dataclass(frozen=True)
class _AggregationTask:
    """The map side (``send``) and reduce side (``receive``) of one aggregation pass."""

    measurement: NodeAggregator
    shared: Broadcast
    first_tree: int
    task_rows: int
    group_size: int

    def send(
        self, batches: Iterator[pa.RecordBatch], team: int = 0, teams: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition for one worker group's nodes. Buffering more rows at once reduces the shuffle size."""
        aggregator = self.measurement
        splitter = self.measurement.splitter
        traversal = TreeTraversal(Trees(*self.shared.value[0]))
        blocks = starmap(TrainingBlock.of, unpack_blocks(batches, splitter.width))
        for buffered_blocks in group_batches(
            blocks, self.task_rows, lambda block: len(block.ids)
        ):
            block_traversals = [
                traversal.encoded(block.encoded) for block in buffered_blocks
            ]
            for span, empty_buffers in self._spans(team, teams):
                cells = np.concatenate(list(empty_buffers.values()))
                leaves = min(empty_buffers) * self.group_size + np.arange(
                    len(span.nodes)
                )
                for block, block_traversal in zip(buffered_blocks, block_traversals):
                    samples = splitter.samples(
                        block,
                        block_traversal,
                        self.first_tree,
                        span.nodes,
                        leaves,
                        aggregator.dense_from,
                    )
                    aggregator.add_all(cells, span, block, samples)
                for group_id, empty_buffer in empty_buffers.items():
                    group_cells, cells = np.split(cells, [len(empty_buffer)])
                    yield pa.record_batch(
                        {
                            "group": np.int32([group_id]),
                            **_encode_sparse(group_cells, empty_buffer),
                        }
                    )
            buffered_blocks.clear()

    def receive(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge all partial aggregates for one node group and compute its per-node results."""
        first_batch = next(batches)
        group = self._group(first_batch["group"][0].as_py())
        cells = self.measurement.blank(group)
        # Per-task counts are 32-bit, but their sum across tasks may overflow.
        cells = cells.astype(np.int64) if cells.dtype.kind == "i" else cells
        for batch in chain([first_batch], batches):
            for indices, values in (
                _decode_sparse(record, cells.size) for record in batch.to_pylist()
            ):
                cells.put(indices, self.measurement.merge(cells.take(indices), values))
        results = self.measurement.decide(cells, group)
        return pa.record_batch(
            {"group": first_batch["group"][:1], "decided": [results.tobytes()]}
        )

    def _group(self, number: int) -> NodeGroup:
        node_slice = slice(number * self.group_size, (number + 1) * self.group_size)
        return NodeGroup(
            *(
                None if array is None else array[node_slice]
                for array in self.shared.value[1:]
            )
        )

    def _spans(
        self, team: int, teams: int
    ) -> Iterator[tuple[NodeGroup, dict[int, np.ndarray]]]:
        """Yield spans of consecutive node groups with their empty buffers, keyed by group ID.

        Each span is aggregated as a single group so that few trees are traversed twice.
        """
        num_groups, groups, empty_buffers = (
            math.ceil(len(self.shared.value[1]) / self.group_size),
            [],
            {},
        )
        start = num_groups * team // teams
        end = num_groups * (team + 1) // teams
        for group_id in range(start, end):
            groups.append(self._group(group_id))
            empty_buffers[group_id] = self.measurement.blank(groups[-1])
            num_cells = sum(buffer.size for buffer in empty_buffers.values())
            if (
                num_cells >= _CELLS_PER_SPAN
                or len(empty_buffers) * self.group_size >= _NODES_PER_SPAN
                or group_id == end - 1
            ):
                yield NodeGroup(
                    *(
                        None if arrays[0] is None else np.concatenate(arrays)
                        for arrays in zip(*groups)
                    )
                ), empty_buffers
                groups, empty_buffers = [], {}


def _encode_sparse(cells: np.ndarray, empty_buffer: np.ndarray) -> dict[str, list]:
    """Encode the non-empty cells as a bitmap and their values, which are byte-shuffled for better compression."""
    mask = cells != empty_buffer
    values = cells.compress(mask.ravel())
    downcast = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        if values.dtype.kind == "i"
        else values
    )
    arrays = {"cells": np.packbits(mask), "values": downcast[:, None].view(np.uint8).T}
    compressed = {
        name: [pa.compress(array.tobytes(), _CODEC, asbytes=True)]
        for name, array in arrays.items()
    }
    return {"type": [downcast.dtype.str], **compressed}


def _decode_sparse(record: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the indices and values of the non-empty cells in a buffer of ``size`` cells."""
    bitmap = np.frombuffer(
        pa.decompress(record["cells"], math.ceil(size / 8), _CODEC), np.uint8
    )
    indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    dtype = np.dtype(record["type"])
    byte_planes = np.frombuffer(
        pa.decompress(record["values"], len(indices) * dtype.itemsize, _CODEC), np.uint8
    )
    return (
        indices,
        byte_planes.reshape(dtype.itemsize, len(indices)).T.copy().view(dtype).ravel(),
    )
