"""Explain forest predictions by attributing probability changes along each decision path to the split features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import COURSE_FEATURES
from cohortwise.functions.columns import constant
from cohortwise.functions.statistics import COMPARISON_DECIMALS
from cohortwise.learning.forest import Forest
from cohortwise.learning.groves import TreeShards
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.training_set import feature_array, group_batches

_CONTRIBUTIONS_SCHEMA = "student_id bigint, label int, probability double, baseline double, credits array<double>"


def factor_of(feature: str) -> str:
    """Return the upper-cased course code for a course feature, or the feature name otherwise."""
    course_code, _, suffix = feature.rpartition("_")
    return course_code.upper() if course_code and suffix in COURSE_FEATURES else feature


def explain_students(features_df: DataFrame, model: ProgramModel) -> DataFrame:
    """Return a forest's feature contributions, one row per ``student_id`` and ``factor``. Requires no shuffle.

    ``program`` is the student's most probable class, with ties going to the first. ``probability`` is uncalibrated and
    equals ``baseline``, the program's mean probability at the root nodes, plus the ``contribution`` of every factor.
    ``rank`` orders the factors by descending contribution.
    """
    if not isinstance(model.learner, Forest):
        raise ValueError("Only a forest's recommendations can be explained.")
    shards = model.learner.groves()
    num_classes = len(model.classes)
    factors, factor_index = np.unique(
        list(map(factor_of, model.features)), return_inverse=True
    )

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in group_batches(batches, shards.rows_at_once):
            yield from _compute_contributions(
                batch_group, shards, num_classes, factor_index
            )

    def to_sortable_struct(contribution: Column, factor: Column) -> Column:
        return F.struct(
            -F.round(contribution, COMPARISON_DECIMALS),
            factor.alias("factor"),
            contribution.alias("contribution"),
        )

    contributions_df = features_df.select(
        "student_id", F.col("features").cast("array<float>")
    ).mapInArrow(explain_partition, _CONTRIBUTIONS_SCHEMA)
    ranked = F.sort_array(
        F.zip_with(
            "credits", constant(factors.tolist(), "array<string>"), to_sortable_struct
        )
    )
    return contributions_df.select(
        "*", F.posexplode(ranked).alias("place", "entry")
    ).select(
        "student_id",
        "entry.factor",
        constant(model.classes, "array<string>")[F.col("label")].alias("program"),
        "probability",
        "baseline",
        "entry.contribution",
        (F.col("place") + 1).alias("rank"),
    )


def _compute_contributions(
    batches: list[pa.RecordBatch],
    shards: TreeShards,
    num_classes: int,
    factor_index: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Predict each row's class, then traverse the trees again to compute contributions for that class only."""
    feature_arrays = list(map(feature_array, batches))
    votes = [np.zeros((len(batch), num_classes)) for batch in batches]
    for trees, _ in shards:
        for features, batch_votes in zip(feature_arrays, votes):
            batch_votes += trees.votes(np.arange(len(trees.roots)), features)
    # A tree with an empty bootstrap sample does not vote.
    num_voting_trees = max(1, round(votes[0][0].sum()))
    labels = [
        (batch_votes / num_voting_trees).round(COMPARISON_DECIMALS).argmax(axis=1)
        for batch_votes in votes
    ]

    root_totals = np.zeros(num_classes)
    contributions = [
        np.zeros((len(batch), factor_index.max() + 1)) for batch in batches
    ]
    for trees, _ in shards:
        node_probs = trees.node_shares()
        split_factors = factor_index.take(trees.feature)
        root_totals += node_probs[trees.roots].sum(axis=0)
        for features, batch_labels, totals in zip(
            feature_arrays, labels, contributions
        ):
            for rows, parents, children in trees.steps(features):
                predicted = batch_labels.take(rows)
                delta = node_probs.take(
                    children * num_classes + predicted
                ) - node_probs.take(parents * num_classes + predicted)
                np.add.at(
                    totals.ravel(),
                    rows * totals.shape[1] + split_factors.take(parents),
                    delta,
                )

    for batch, batch_labels, batch_votes, totals in zip(
        batches, labels, votes, contributions
    ):
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * totals.shape[1]
        yield pa.record_batch(
            {
                "student_id": batch["student_id"],
                "label": batch_labels.astype(np.int32),
                "probability": batch_votes[np.arange(len(batch)), batch_labels]
                / num_voting_trees,
                "baseline": root_totals[batch_labels] / num_voting_trees,
                "credits": pa.ListArray.from_arrays(
                    offsets, totals.ravel() / num_voting_trees
                ),
            }
        )
