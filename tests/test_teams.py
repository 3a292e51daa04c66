"""Tests that random forest nodes are distributed across worker groups when the rows fit on a subset of the cores."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cohortwise.learning.forest import Forest
from cohortwise.learning.levels import _cores_per_worker_group
from cohortwise.learning.settings import ForestSettings
from tests.test_bands import assert_same_trees, marks
from tests.test_forest import load_trees, training_set


def test_worker_groups_hold_all_rows_and_use_all_cores():
    assert [
        _cores_per_worker_group(12, required_cores)
        for required_cores in (2, 3, 4, 5, 7, 12, 30)
    ] == [2, 3, 4, 6, 12, 12, 12]


@pytest.mark.parametrize("partitions", [1, 4])
def test_node_histograms_use_minimum_number_of_tasks(
    spark, tmp_path, monkeypatch, partitions
):
    train_set = training_set(spark, *marks(4000, 6, 3))
    settings = ForestSettings(trees=4, max_depth=2, max_features="1.0", bins=32)
    [expected] = load_trees(Forest.grow(train_set, settings, str(tmp_path / "whole")))
    dataframe_cls = type(train_set.rows)
    shuffle_stats = []
    original_repartition = dataframe_cls.repartitionById

    def repartition_spy(df, *args):
        tasks_per_group = {count for _, count in df.groupBy("group").count().collect()}
        shuffle_stats.append((df.rdd.getNumPartitions(), tasks_per_group))
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", repartition_spy)
    partitioned_set = replace(
        train_set,
        rows=train_set.rows.repartition(partitions).checkpoint(),
        task_rows=3000,
    )
    assert_same_trees(
        *load_trees(Forest.grow(partitioned_set, settings, str(tmp_path / "spread"))),
        expected,
    )
    assert shuffle_stats == [(4, {2})] * 2
