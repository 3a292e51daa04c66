"""Test block packing and traversal.

Training data too large for a single task is packed once into blocks, which all cores then scan column by column.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.learning.settings import EXTRA_TREES, ForestSettings
from cohortwise.learning.splitting import Splitter
from cohortwise.learning.training_set import unpack_blocks
from cohortwise.learning.trees import TreeTraversal
from tests.support import executed_plans, get_shuffled_columns
from tests.test_bands import marks
from tests.test_forest import training_set


@pytest.fixture(scope="module")
def training(spark):
    return training_set(spark, *marks(4000, 7, 3))


def test_blocks_preserve_all_rows_with_at_most_two_bytes_per_rank(training):
    values, labels = marks(4000, 7, 3)
    seen_rows = []
    for ids, block_labels, _, ranks, distinct_values in unpack_blocks(
        training.blocks(4).toArrow().to_batches(), 7
    ):
        assert (
            np.array_equal(distinct_values[ranks], values[ids + 7])
            and ranks.itemsize <= 2
        )
        assert (
            np.array_equal(block_labels, labels[ids + 7])
            and (np.diff(block_labels) >= 0).all()
        )
        seen_rows.extend(ids + 7)
    assert sorted(seen_rows) == list(range(4000))


def test_single_partition_is_repartitioned_across_all_cores(training):
    blocks_df = replace(training, rows=training.rows.coalesce(1)).blocks(4)
    sizes = [
        size
        for _, size in blocks_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("id")))
        .collect()
    ]
    assert sum(sizes) == 4000 and sizes == pytest.approx([1000] * 4, rel=0.15)


def test_evenly_partitioned_rows_are_not_shuffled(spark, training):
    evenly_partitioned = replace(
        training, rows=training.rows.repartition(4).checkpoint()
    )
    with executed_plans(spark) as plans:
        evenly_partitioned.blocks(4)
    assert plans and "features" not in get_shuffled_columns(plans)


@pytest.mark.parametrize("every", [1, 50])
def test_pruned_columnar_traversal_matches_full_traversal_for_target_leaves(every):
    values, labels = marks(40_000, 14, 3)
    rows = np.arange(40_000)
    splitter = Splitter(ForestSettings(EXTRA_TREES, 2, max_depth=9), 14, 3, None)
    [(_, builder)] = splitter.grow(
        splitter.block(rows, labels, np.full(40_000, -1), values), np.arange(2)
    )
    trees = builder.snapshot()[0]
    target_leaves = np.arange(0, len(trees.shares), every)
    pruned = trees.towards(target_leaves)
    assert len(pruned.feature) <= 9 * len(target_leaves)
    for tree in range(2):
        leaves = TreeTraversal(trees).leaves(np.full(40_000, tree), rows, values)
        expected = np.where(leaves % every == 0, leaves // every, len(target_leaves))
        assert np.array_equal(
            TreeTraversal(pruned).leaves_by_column(tree, rows, values.T.copy()),
            expected,
        )
