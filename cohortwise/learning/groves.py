"""Task-side access to a forest's tree shards, either from a broadcast variable or streamed from Parquet files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast

from cohortwise.learning.trees import Trees

_READ_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class BroadcastTreeShards:
    """Broadcast shards in ``Trees.with_members`` format. They are in memory, so input batches need no buffering."""

    shared: Broadcast
    rows_at_once = 1

    def __iter__(self) -> Iterator[tuple[Trees, np.ndarray]]:
        return ((Trees(*trees), members) for trees, members in self.shared.value)


@dataclass(frozen=True)
class ParquetTreeShards:
    """Shards in Parquet files. A task loads one at a time and rescans them all for every ``rows_at_once`` rows."""

    uris: tuple[str, ...]
    rows_at_once: int

    def __iter__(self) -> Iterator[tuple[Trees, np.ndarray]]:
        for fs, path in map(_resolve_filesystem, self.uris):
            with pq.ParquetFile(
                path, filesystem=fs, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
            ) as reader:
                for shard in reader.iter_batches(
                    1, columns=["trees", "members"], use_threads=False
                ):
                    yield Trees.from_bytes(shard["trees"][0].as_py()), shard["members"][
                        0
                    ].values.to_numpy()

    def reachable(self) -> bool:
        """Return whether Arrow can access the files. It supports mounted folders, HDFS, S3, GCS and Azure."""
        try:
            fs, path = _resolve_filesystem(self.uris[0])
            return fs.get_file_info(path).type == FileType.File
        except (pa.ArrowException, OSError):
            return False


TreeShards = BroadcastTreeShards | ParquetTreeShards


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
