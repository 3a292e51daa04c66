"""Tests that (row, tree) pairs are processed in small tiles and that tile size does not affect results."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from cohortwise.learning import passes, trees
from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import ForestSettings
from tests.test_bands import assert_same_trees, marks
from tests.test_forest import FAMILIES, load_trees, training_set


def test_tiles_are_bounded_and_cover_each_row_tree_pair_once():
    visit_counts = np.zeros((5000, 150), int)
    for row_slice, tree_indices in trees.iter_tiles(
        np.zeros((5000, 100), np.float32), np.arange(150)
    ):
        visit_counts[row_slice, tree_indices] += 1
        assert row_slice.stop - row_slice.start < 1000
    assert (visit_counts == 1).all()


@pytest.mark.parametrize("family", FAMILIES)
def test_training_with_small_tiles_and_spans_matches_single_task(
    spark, tmp_path, monkeypatch, family
):
    train_set = training_set(spark, *marks(600, 14, 3))
    settings = ForestSettings(family, 5, 3, max_features="0.5")
    [expected] = load_trees(Forest.grow(train_set, settings, str(tmp_path / "whole")))
    for name, size in {
        "_TILE_BYTES": 1,
        "_MIN_TILE_ROWS": 16,
        "_PAIRS_PER_STEP": 32,
    }.items():
        monkeypatch.setattr(trees, name, size)
    monkeypatch.setattr(passes, "_NODES_PER_SPAN", 6)
    distributed_forest = Forest.grow(
        replace(train_set, task_rows=200), settings, str(tmp_path / "spread")
    )
    assert_same_trees(*load_trees(distributed_forest), expected)
