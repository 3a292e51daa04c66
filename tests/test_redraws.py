"""Tests that extra trees resample without a second counting pass when all candidate features are constant."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import EXTRA_TREES, ForestSettings
from tests.support import executed_plans, get_shuffled_columns
from tests.test_bands import assert_same_trees
from tests.test_forest import load_trees, training_set


def test_feature_resampling_takes_one_extra_pass(spark, tmp_path):
    labels = np.arange(60) % 2
    training = training_set(spark, np.outer(labels, np.arange(100) == 37), labels)
    settings = ForestSettings(EXTRA_TREES, 8, max_depth=1)
    [expected] = load_trees(Forest.grow(training, settings, str(tmp_path / "whole")))
    with executed_plans(spark) as plans:
        distributed_forest = Forest.grow(
            replace(training, task_rows=30), settings, str(tmp_path / "spread")
        )
    assert sum("cells" in get_shuffled_columns([plan]) for plan in plans) == 3
    assert_same_trees(*load_trees(distributed_forest), expected)
