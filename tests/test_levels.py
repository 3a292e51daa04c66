"""Tests for the number of data passes per tree level in distributed training."""

from __future__ import annotations

from dataclasses import replace

from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import ForestSettings
from tests.support import executed_plans, get_shuffled_columns
from tests.test_bands import assert_same_trees, marks
from tests.test_forest import load_trees, training_set


def test_large_nodes_are_split_in_one_pass_per_level(spark, tmp_path):
    training = training_set(spark, *marks(2000, 6, 3))
    settings = ForestSettings(trees=3, max_depth=2, max_features="1.0", bins=32)
    [expected] = load_trees(Forest.grow(training, settings, str(tmp_path / "whole")))
    with executed_plans(spark) as plans:
        distributed_forest = Forest.grow(
            replace(training, task_rows=1000), settings, str(tmp_path / "spread")
        )
    assert sum("cells" in get_shuffled_columns([plan]) for plan in plans) == 2
    assert_same_trees(*load_trees(distributed_forest), expected)
