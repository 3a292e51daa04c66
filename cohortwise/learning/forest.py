"""A fitted forest, stored in a folder as a table of trees so that it can exceed a single machine's memory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.learning.groves import (
    TreeShards,
    BroadcastTreeShards,
    ParquetTreeShards,
)
from cohortwise.learning.growing import (
    GROVE_SCHEMA,
    fitted_rows,
    groves,
    vote_where_grown,
)
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.training_set import TrainingSet, max_rows_per_task
from cohortwise.learning.trees import Trees
from cohortwise.learning.voting import VoteLayout
from cohortwise.session import materialize, new_work_dir
from cohortwise.sources import files

# Enough for four fold forests of 400 full trees of depth 12, regardless of the training set size.
MAX_BROADCAST_BYTES = 2**28

# Rows of serialized trees are large, so the Parquet writer must check its page size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class UnreadableForestError(ValueError):
    """Raised when a forest is too large to broadcast and is stored on a filesystem that only Spark can read."""


@dataclass(frozen=True)
class ForestMetadata:
    """Metadata saved with a forest. ``groves`` lists each tree shard's first tree index and size in bytes."""

    settings: dict
    classes: list[str]
    members: int
    fitted_rows: int
    groves: list[list[int]]


class Forest:
    """A single forest, or an ensemble with one member forest per cross-validation fold."""

    FILE = "forest.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._spark = spark
        self._folder = folder
        self._max_broadcast_bytes = max_broadcast_bytes
        self._shared: Broadcast | None = None
        self.summary = ForestMetadata(**files.read_json(spark, f"{folder}/{self.FILE}"))

    @classmethod
    def grow(
        cls,
        training: TrainingSet,
        settings: ForestSettings,
        folder: str,
        cross_fit: bool = False,
    ) -> Forest:
        """Fit a forest and write it to a new folder."""
        spark = training.rows.sparkSession
        for shards_df in groves(training, settings, cross_fit):
            shards_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
                f"{folder}/trees", mode="append"
            )
        metadata = ForestMetadata(
            asdict(settings),
            list(training.classes),
            members=len(training.counts) if cross_fit else 1,
            fitted_rows=int(fitted_rows(training, settings).counts.sum()),
            groves=sorted(
                map(
                    list,
                    _read_tree_shards(spark, folder).select("first", "size").collect(),
                )
            ),
        )
        files.write_json(spark, f"{folder}/{cls.FILE}", asdict(metadata))
        return cls(spark, folder)

    @classmethod
    def cross_validate(
        cls, training: TrainingSet, settings: ForestSettings
    ) -> DataFrame:
        """Return each row's ``id``, ``label`` and ``fold`` with its out-of-fold ``votes``."""
        if training.fits_a_task and fitted_rows(training, settings) is training:
            return vote_where_grown(training, settings)
        forest = cls.grow(
            training,
            settings,
            new_work_dir(training.rows.sparkSession, "fold-forests"),
            cross_fit=True,
        )
        try:
            return materialize(forest.vote(training.rows, held_out=True))
        finally:
            forest.release()

    def importances(self) -> list[float]:
        """Return normalized Gini feature importances, or uniform values if the total impurity decrease is zero."""
        totals = (
            _read_tree_shards(self._spark, self._folder)
            .select(F.posexplode("gains"))
            .groupBy("pos")
            .sum("col")
        )
        gains = np.array([gain for _, gain in sorted(totals.collect())])
        return (
            gains / gains.sum() if gains.any() else np.full(len(gains), 1 / len(gains))
        ).tolist()

    def vote(self, df: DataFrame, held_out: bool = False) -> DataFrame:
        """Replace ``features`` with ``votes`` (see ``VoteLayout``) in a single pass with no shuffle.

        On ``UnreadableForestError``, fall back to one pass per broadcast batch, checkpointing the votes in between.
        """
        layout = VoteLayout(self.summary.members, len(self.summary.classes), held_out)
        df = df.drop("votes").withColumn(
            "features", F.col("features").cast("array<float>")
        )
        try:
            return layout.cast(df, self.groves())
        except UnreadableForestError:
            return self._vote_in_turns(layout, df)

    def groves(self) -> TreeShards:
        """Return the tree shards for use in tasks.

        A small forest stays broadcast until ``release``. Tasks read a large one directly from Parquet.
        """
        first_tree_ids, sizes = zip(*self.summary.groves)
        if sum(sizes) <= self._max_broadcast_bytes:
            self._shared = self._shared or self._spark.sparkContext.broadcast(
                self.load(first_tree_ids)
            )
            return BroadcastTreeShards(self._shared)
        files_df = _read_tree_shards(self._spark, self._folder).selectExpr(
            "first", "_metadata.file_path", "size(gains)"
        )
        _, uris, feature_counts = zip(*sorted(files_df.collect()))
        shards = ParquetTreeShards(
            tuple(dict.fromkeys(uris)),
            max_rows_per_task(self._spark, feature_counts[0]),
        )
        if not shards.reachable():
            raise UnreadableForestError(
                f"Arrow can't open the forest at {self._folder}. Copy it to a store that it can."
            )
        return shards

    def release(self) -> None:
        """Unpersist the broadcast trees from the executors. Spark re-sends them if they are used again."""
        if self._shared:
            self._shared.unpersist()

    def load(self, first_tree_ids: Sequence[int]) -> list[tuple[tuple, np.ndarray]]:
        """Collect consecutive shards in ``Trees.with_members`` format. Check their size in ``summary`` first."""
        shards_df = _read_tree_shards(self._spark, self._folder).filter(
            F.col("first").between(first_tree_ids[0], first_tree_ids[-1])
        )
        table = shards_df.select("first", "trees", "members").toArrow().sort_by("first")
        return [
            Trees.from_bytes(row["trees"]).with_members(row["members"])
            for row in table.to_pylist()
        ]

    def _vote_in_turns(self, layout: VoteLayout, df: DataFrame) -> DataFrame:
        for batch in (batches := self._batches()):
            broadcast = self._spark.sparkContext.broadcast(self.load(batch))
            try:
                df = materialize(
                    layout.cast(
                        df,
                        BroadcastTreeShards(broadcast),
                        keep_features=batch is not batches[-1],
                    )
                )
            finally:
                broadcast.destroy()
        return df

    def _batches(self) -> list[list[int]]:
        batches, remaining_bytes = [], 0
        for first_tree_id, size in self.summary.groves:
            if size > remaining_bytes:
                batches.append([])
                remaining_bytes = self._max_broadcast_bytes
            batches[-1].append(first_tree_id)
            remaining_bytes -= size
        return batches


def _read_tree_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(GROVE_SCHEMA).parquet(f"{folder}/trees")
