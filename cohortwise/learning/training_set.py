"""Training data for random forests."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.functions.columns import constant
from cohortwise.operators.sampling import plan_folds, stratified_sample
from cohortwise.session import materialize

# Maximum feature data per task, in megabytes. The Python worker needs about eight times as much memory.
TASK_SIZE_SETTING = "spark.cohortwise.forest.taskMegabytes"
DEFAULT_TASK_SIZE = "128"

# Up to this limit, a task's row counts (including bootstrap duplicates) are exact in float32.
_MAX_TASK_ROWS = 2**23

# Each block adds overhead per tree node, so blocks are as large as possible while one column still fits in CPU cache.
_BLOCK_ROWS = 2**18
_TRANSPOSE_CHUNK_ROWS = 2**9
_BLOCK_SCHEMA = """
    id array<bigint>, label array<int>, fold array<int>, columns binary, type string, distinct array<float>"""
_CODEC = "zstd"
_KEY_COLUMNS = ("id", "label", "fold")

# Relative and absolute skew tolerance: how far a core may exceed the mean row count before repartitioning pays off.
_SPARE_SHARE, _SPARE_ROWS = 0.15, 1000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` of ``id``, ``label``, ``fold`` and ``features``, with ``counts`` by fold and class.

    ``task_rows`` is the maximum number of rows that a task holds in memory at once.
    """

    rows: DataFrame
    classes: Sequence[str]
    width: int
    counts: np.ndarray
    task_rows: int
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        classes: Sequence[str],
        num_features: int,
        seed: int = SEED,
    ) -> TrainingSet:
        """Encode the labels of a feature matrix and assign its rows to stratified folds."""
        fold, fold_sizes = plan_folds(features_df, seed)
        if not fold_sizes:
            raise ValueError("There are no labelled rows to train on.")
        features = F.col("features").cast("array<float>")
        df = materialize(
            features_df.select(
                "id", label_index(classes).alias("label"), fold.alias("fold"), features
            )
        )
        counts = _count_by_fold_and_class(
            df, (max(map(len, fold_sizes.values())), len(classes))
        )
        return cls(
            df,
            classes,
            num_features,
            counts,
            max_rows_per_task(features_df.sparkSession, num_features),
        )

    @property
    def fits_a_task(self) -> bool:
        """Whether all rows fit in a single task."""
        return self.counts.sum() <= self.task_rows

    def sample(self, size: int, seed: int) -> TrainingSet:
        """Return a class-stratified sample of ``size`` rows with their folds, or this set if it is no larger."""
        if self.counts.sum() <= size:
            return self
        if (size, seed) not in self._derived:
            sample_df = materialize(
                stratified_sample(self.rows, F.col("label"), size, seed).repartition(
                    "id"
                )
            )
            counts = _count_by_fold_and_class(sample_df, self.counts.shape)
            self._derived[size, seed] = TrainingSet(
                sample_df, self.classes, self.width, counts, self.task_rows
            )
        return self._derived[size, seed]

    def edges(self, num_bins: int) -> np.ndarray:
        """Return each feature's upper bin edges: quantiles of its distinct values, padded with infinity."""
        if num_bins not in self._derived:
            values_df = self._distinct_values()
            quantiles = F.percentile_approx(
                "value",
                constant([i / num_bins for i in range(1, num_bins)], "array<double>"),
            )
            edges = np.full((self.width, num_bins), np.inf, np.float32)
            for feature, feature_edges in (
                values_df.groupBy("feature").agg(F.array_distinct(quantiles)).collect()
            ):
                edges[feature, : len(feature_edges)] = feature_edges
            self._derived[num_bins] = edges
        return self._derived[num_bins]

    def blocks(self, max_partitions: int, edges: np.ndarray | None = None) -> DataFrame:
        """Pack the rows into blocks that are cheap to rescan, in at most ``max_partitions``. See ``unpack_blocks``.

        With ``edges``, a value is stored as its bin index (the number of edges below it), and otherwise as its rank.
        """
        num_features = self.width
        block_size = min(_BLOCK_ROWS, self.task_rows)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = iter(batches)
            return (
                _pack_block(
                    _take_batches(block_size, chain([first], batches)),
                    num_features,
                    edges,
                )
                for first in batches
            )

        if (
            cache_key := (
                "blocks",
                max_partitions,
                None if edges is None else edges.tobytes(),
            )
        ) not in self._derived:
            self._derived[cache_key] = materialize(
                self._evenly(max_partitions).mapInArrow(pack_partition, _BLOCK_SCHEMA)
            )
        return self._derived[cache_key]

    def _distinct_values(self) -> DataFrame:
        """Return distinct (``feature``, ``value``) pairs. Wide tables are sparse, so zeros are inferred from counts."""
        exploded_df = self.rows.select(
            F.posexplode("features").alias("feature", "value")
        )
        nonzero_df = materialize(
            exploded_df.filter(~F.col("value").eqNullSafe(0))
            .groupBy("feature", "value")
            .count()
        )
        all_features_df = self.rows.sparkSession.range(
            self.width, numPartitions=1
        ).selectExpr("int(id)", "0")
        counts_df = (
            nonzero_df.drop("value")
            .union(all_features_df)
            .groupBy("feature")
            .agg(F.sum("count").alias("rows"))
        )
        zeros_df = counts_df.filter(F.col("rows") < int(self.counts.sum())).selectExpr(
            "feature", "float(0)"
        )
        return nonzero_df.drop("count").union(zeros_df)

    def _evenly(self, max_partitions: int) -> DataFrame:
        """Coalesce to at most ``max_partitions``, shuffling only if skew would leave cores idle in every pass."""
        df = self.rows.coalesce(max_partitions)
        cores = min(
            max_partitions, self.rows.sparkSession.sparkContext.defaultParallelism
        )
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_load = max(sizes) * math.ceil(len(sizes) / cores)
        mean_load = sum(sizes) / cores
        return (
            df
            if max_load <= mean_load * (1 + _SPARE_SHARE) + _SPARE_ROWS
            else self.rows.repartition(max_partitions, "id")
        )


def max_rows_per_task(spark: SparkSession, num_features: int) -> int:
    """Return how many rows with ``num_features`` features fit in a task's memory budget."""
    task_bytes = float(spark.conf.get(TASK_SIZE_SETTING, DEFAULT_TASK_SIZE)) * 2**20
    return min(max(1, int(task_bytes / (4 * num_features))), _MAX_TASK_ROWS)


def group_batches(
    batches: Iterable, min_rows: int, size: Callable = len
) -> Iterator[list]:
    """Buffer consecutive batches and yield them once they reach ``min_rows`` rows. The last group may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(size, buffer)) >= min_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def label_index(classes: Sequence[str]) -> Column:
    """Return the 0-based index of a row's ``program`` in ``classes``."""
    return (
        F.array_position(constant(list(classes), "array<string>"), F.col("program")) - 1
    ).cast("int")


def feature_array(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``features`` column of an Arrow batch as a NumPy matrix."""
    return pc.list_flatten(batch["features"]).to_numpy().reshape(len(batch), -1)


def batch_to_arrays(
    batch: pa.RecordBatch | pa.Table, num_features: int
) -> tuple[np.ndarray, ...]:
    """Convert a batch of training rows to NumPy arrays: ids, labels, folds and the feature matrix."""
    return *(batch[name].to_numpy() for name in _KEY_COLUMNS), feature_array(
        batch
    ).reshape(len(batch), num_features)


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> Iterator[tuple]:
    """Yield each block's arrays as in ``batch_to_arrays``, plus the sorted values its ranks index (None if binned).

    A block's rows are sorted by label, and its feature matrix is column-major.
    """
    for batch in batches:
        for block in batch.to_struct_array():
            keys = [block[name].values.to_numpy() for name in _KEY_COLUMNS]
            dtype = np.dtype(block["type"].as_py())
            buffer = pa.decompress(
                block["columns"].as_buffer(),
                num_features * len(keys[0]) * dtype.itemsize,
                _CODEC,
            )
            columns = np.frombuffer(buffer, dtype)
            distinct = (
                block["distinct"].values.to_numpy()
                if block["distinct"].is_valid
                else None
            )
            yield *keys, columns.reshape(num_features, -1).T, distinct


def ranked(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> tuple[pa.Table, np.ndarray]:
    """Replace each feature value with its dense rank, and return the table and the sorted distinct values.

    Marks have low cardinality, so ranks fit a narrower dtype. Only one batch of raw values is in memory at a time.
    """
    key_batches, chunks = [], []
    for batch in batches:
        encoded = pc.list_flatten(batch["features"]).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        chunks.append((encoded.dictionary.to_numpy(), indices))
        # take() copies the key columns, which would otherwise keep the whole batch in memory.
        key_batches.append(batch.drop_columns("features").take(np.arange(len(batch))))
    distinct = np.unique(np.concatenate([dictionary for dictionary, _ in chunks]))
    ranks = np.empty(
        end := sum(map(len, key_batches)) * num_features,
        np.min_scalar_type(len(distinct)),
    )
    while chunks:
        dictionary, indices = chunks.pop()
        ranks[end - len(indices) : end] = distinct.searchsorted(dictionary).astype(
            ranks.dtype
        )[indices]
        end -= len(indices)
    features = pa.FixedSizeListArray.from_arrays(ranks, num_features)
    return (
        pa.Table.from_batches(key_batches)
        .combine_chunks()
        .append_column("features", features),
        distinct,
    )


def _take_batches(
    num_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches lazily until at least ``num_rows`` rows have been consumed or the input ends."""
    for batch in batches:
        yield batch
        if (num_rows := num_rows - len(batch)) <= 0:
            return


def _pack_block(
    batches: Iterable[pa.RecordBatch], num_features: int, edges: np.ndarray | None
) -> pa.RecordBatch:
    """Pack batches of training rows into a single ``_BLOCK_SCHEMA`` row."""
    table, distinct = ranked(iter(batches), num_features)
    *keys, ranks = batch_to_arrays(table, num_features)
    label_order = np.argsort(keys[1], kind="stable")
    columns = np.empty(ranks.shape[::-1], ranks.dtype)
    for start in range(0, len(ranks), _TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + _TRANSPOSE_CHUNK_ROWS)
        columns[:, chunk] = ranks.take(label_order[chunk], axis=0).T
    if edges is None:
        # Reserve rank 0 for thresholds below every value in this block.
        columns += 1
        distinct = np.insert(distinct, 0, -np.inf)
    else:
        columns, distinct = (
            np.array(
                [
                    _ranks_to_bins(col_edges, distinct, col)
                    for col_edges, col in zip(edges, columns)
                ]
            ),
            None,
        )
    key_arrays = {
        name: pa.ListArray.from_arrays([0, len(key)], key[label_order])
        for name, key in zip(_KEY_COLUMNS, keys)
    }
    distinct_array = pa.array([distinct], pa.list_(pa.float32()))
    compressed = pa.compress(pa.py_buffer(columns), _CODEC, asbytes=True)
    return pa.record_batch(
        {
            **key_arrays,
            "columns": [compressed],
            "type": [columns.dtype.str],
            "distinct": distinct_array,
        }
    )


def _ranks_to_bins(
    edges: np.ndarray, distinct: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Map one feature's ``ranks`` to bin indices, searching per distinct value or per row, whichever is fewer."""
    dtype = np.min_scalar_type(len(edges) - 1)
    if len(distinct) < len(ranks):
        return edges.searchsorted(distinct).astype(dtype).take(ranks)
    return edges.searchsorted(distinct.take(ranks)).astype(dtype)


def _count_by_fold_and_class(df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Count rows by fold and class. Duplicate ids share a fold, so planned sizes are exact only for unique ids."""
    counts = np.zeros(shape)
    for fold, label, count in df.groupBy("fold", "label").count().collect():
        counts[fold, label] = count
    return counts
