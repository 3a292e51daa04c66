"""Assign node IDs in a distributed trie without materializing it on a single machine.

In sorted order, the common prefix of a key and its predecessor covers exactly the nodes that already exist; the
remaining nodes are new. Each range partition assigns IDs independently and needs only one path from earlier
partitions: the nodes its first key shares with the preceding key. Runtime is linear in the total key length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpoint_and_release

ROOT_NODE = 0

# Low bits of a node ID, used for the per-partition counter. The high bits hold the partition ID.
_NODE_BITS = 40


def build_trie_paths(keys_df: DataFrame) -> DataFrame:
    """Return the ``path`` of node IDs from the root to each key, given ``id`` (long) and a non-null ``key``.

    Two keys have the same ``path[d]`` if and only if their first ``d`` code points match. No hashing is used.
    Only the first and last key of each partition are collected to the driver.
    """
    sorted_df = (
        keys_df.select("id", "key")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    # Range bounds are sampled, so checkpoint to give both passes and any retries the same partitioning.
    partitioned_df = checkpoint_and_release(
        sorted_df.withColumn("range", F.spark_partition_id())
    )
    inherited = {}
    prev_key = ""
    prev_path = [ROOT_NODE]
    for bounds in sorted(
        partitioned_df.mapInArrow(
            _ends, "range long, first string, last string, path array<long>"
        ).collect()
    ):
        inherited[bounds["range"]] = prev_path[
            : _count_shared_nodes(prev_key, bounds["first"])
        ]
        shared_prefix = inherited[bounds["range"]][
            : _count_shared_nodes(bounds["first"], bounds["last"])
        ]
        prev_key = bounds["last"]
        prev_path = shared_prefix + bounds["path"][len(shared_prefix) :]
    return partitioned_df.mapInArrow(
        partial(_compute_partition_paths, inherited=inherited),
        "id long, path array<long>",
    )


class _TrieCursor:
    """Cursor over sorted keys that tracks the most recent ``key`` and its ``path``."""

    def __init__(self, inherited: Mapping[int, list[int]]) -> None:
        self._inherited = inherited
        self._range = None
        self._free = 0
        self.key, self.path = "", [ROOT_NODE]

    def to(self, partition_id: int, key: str) -> list[int]:
        if partition_id == self._range:
            shared_prefix = self.path[: _count_shared_nodes(self.key, key)]
        else:
            shared_prefix = self._inherited.get(partition_id, [ROOT_NODE])
            self._range, self._free = partition_id, partition_id << _NODE_BITS
        # Reserve an ID for every depth so that new node IDs don't depend on how many nodes were inherited.
        new_ids = range(self._free + len(shared_prefix), self._free + len(key) + 1)
        self.key, self.path, self._free = key, [*shared_prefix, *new_ids], new_ids.stop
        return self.path


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each partition's first and last key, and the last key's path ignoring earlier partitions."""
    cursor = _TrieCursor({})
    first_keys = {}
    last_entries = {}
    for batch in batches:
        for partition_id, key in zip(
            batch["range"].to_pylist(), batch["key"].to_pylist()
        ):
            first_keys.setdefault(partition_id, key)
            last_entries[partition_id] = key, cursor.to(partition_id, key)
    for partition_id, (key, path) in last_entries.items():
        yield pa.record_batch(
            {
                "range": [partition_id],
                "first": [first_keys[partition_id]],
                "last": [key],
                "path": [path],
            }
        )


def _compute_partition_paths(
    batches: Iterator[pa.RecordBatch], inherited: Mapping[int, list[int]]
) -> Iterator[pa.RecordBatch]:
    cursor = _TrieCursor(inherited)
    for batch in batches:
        paths = list(
            map(cursor.to, batch["range"].to_pylist(), batch["key"].to_pylist())
        )
        yield pa.record_batch(
            {"id": batch["id"], "path": pa.array(paths, pa.list_(pa.int64()))}
        )


def _count_shared_nodes(left_key: str, right_key: str) -> int:
    return 1 + len(commonprefix([left_key, right_key]))
