"""Tests that full-row reads, used when extra trees sample most features, give the same splits as per-feature reads."""

from __future__ import annotations

import numpy as np

from cohortwise.learning import splitting
from cohortwise.learning.settings import EXTRA_TREES, ForestSettings
from cohortwise.learning.splitting import Splitter
from tests.test_bands import assert_same_trees, marks


def test_full_row_and_candidate_feature_reads_produce_same_trees(monkeypatch):
    features, labels = marks(2000, 21, 4)
    splitter = Splitter(ForestSettings(EXTRA_TREES, 3, max_features="0.7"), 21, 4, None)
    block = splitter.block(np.arange(2000), labels, np.full(2000, -1), features)
    [(_, full_row_builder)] = splitter.grow(block, np.arange(3))
    monkeypatch.setattr(splitting, "_WIDE_DRAW", 2)
    [(_, per_feature_builder)] = splitter.grow(block, np.arange(3))
    assert_same_trees(full_row_builder.snapshot()[0], per_feature_builder.snapshot()[0])


def test_class_counts_above_255_do_not_overflow():
    features, labels = marks(5000, 21, 2)
    splitter = Splitter(
        ForestSettings(EXTRA_TREES, 1, max_depth=1, max_features="0.7"), 21, 2, None
    )
    [(_, builder)] = splitter.grow(
        splitter.block(np.arange(5000), labels, np.full(5000, -1), features),
        np.arange(1),
    )
    stump, leaves = builder.snapshot()
    assert np.array_equal(
        leaves["counts"][0],
        np.bincount(labels, features[:, stump.feature[0]] <= stump.threshold[0]),
    )
