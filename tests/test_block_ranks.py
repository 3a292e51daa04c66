"""Test that per-block rank encoding does not affect the trained trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import EXTRA_TREES, ForestSettings
from cohortwise.session import session_settings
from tests.test_bands import assert_same_trees, marks
from tests.test_forest import load_trees, training_set


@pytest.mark.parametrize("cross_fit", [False, True])
def test_extra_trees_match_single_task_when_block_value_ranges_differ(
    spark, tmp_path, cross_fit
):
    values, labels = marks(600, 7, 3)
    values[:, 0], values[5, 1], values[400, 2] = np.arange(600) - 300, np.nan, -np.inf
    labels[:150] = 2
    training = training_set(spark, values, labels)
    settings = ForestSettings(EXTRA_TREES, 2, 3, max_features="0.8")
    [expected] = load_trees(
        Forest.grow(training, settings, str(tmp_path / "whole"), cross_fit)
    )
    distributed_training = replace(training, task_rows=40)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        forest = Forest.grow(
            distributed_training, settings, str(tmp_path / "spread"), cross_fit
        )
        assert distributed_training.blocks(16).count() > 12
    assert_same_trees(*load_trees(forest), expected)
