"""Compute tree votes and aggregate partial votes across tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cohortwise.learning.groves import TreeShards
from cohortwise.learning.training_set import feature_array, group_batches
from cohortwise.learning.trees import TreeTraversal


@dataclass(frozen=True)
class VoteLayout:
    """The layout of a ``votes`` array: class probabilities summed over trees, concatenated by member forest.

    With ``held_out``, the array holds only the out-of-fold votes, from the member that held out the row's ``fold``.
    """

    members: int
    classes: int
    held_out: bool = False

    @property
    def length(self) -> int:
        """The length of the ``votes`` array."""
        return self.classes * (1 if self.held_out else self.members)

    def count(
        self,
        traversal: TreeTraversal,
        members: np.ndarray,
        batch: pa.RecordBatch | pa.Table,
    ) -> np.ndarray:
        """Compute the votes for a batch of rows. ``members`` gives the member forest of each tree."""
        features = feature_array(batch)
        votes = np.zeros((len(batch), self.length))
        for member in np.unique(members):
            member_trees = np.flatnonzero(members == member)
            if self.held_out:
                fold_mask = batch["fold"].to_numpy() == member
                votes[fold_mask] = traversal.votes(member_trees, features[fold_mask])
            else:
                votes[:, member * self.classes : (member + 1) * self.classes] = (
                    traversal.votes(member_trees, features)
                )
        return votes

    def attach(
        self, batch: pa.RecordBatch | pa.Table, votes: np.ndarray
    ) -> pa.RecordBatch | pa.Table:
        """Append a ``votes`` column to the batch, summing it with any existing votes."""
        if "votes" in batch.column_names:
            votes = votes + pc.list_flatten(batch["votes"]).to_numpy().reshape(
                votes.shape
            )
            batch = batch.drop_columns("votes")
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * self.length
        return batch.append_column(
            "votes", pa.ListArray.from_arrays(offsets, votes.ravel())
        )

    def cast(
        self, df: DataFrame, shards: TreeShards, keep_features: bool = False
    ) -> DataFrame:
        """Add the trees' votes to each row, partition by partition, without a shuffle."""
        columns_to_drop = [] if keep_features else ["features"]

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in group_batches(batches, shards.rows_at_once):
                votes = [np.zeros((len(batch), self.length)) for batch in batch_group]
                for trees, members in shards:
                    traversal = TreeTraversal(trees)
                    for batch, batch_votes in zip(batch_group, votes):
                        batch_votes += self.count(traversal, members, batch)
                for batch, batch_votes in zip(batch_group, votes):
                    yield self.attach(batch.drop_columns(columns_to_drop), batch_votes)

        return df.mapInArrow(score_partition, votes_schema(df.drop(*columns_to_drop)))

    def total(self, partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum partial votes element-wise, grouped by ``keys``."""
        sum_exprs = ", ".join(f"sum(votes[{i}])" for i in range(self.length))
        return partial_df.groupBy(*keys).agg(
            F.expr(f"array({sum_exprs})").alias("votes")
        )


def votes_schema(df: DataFrame) -> StructType:
    """Return the schema of ``df`` after ``VoteLayout.attach``."""
    other_fields = [field for field in df.schema if field.name != "votes"]
    return StructType([*other_fields, StructField("votes", ArrayType(DoubleType()))])
