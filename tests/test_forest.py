"""Tests that forests match a brute-force reference and do not depend on how the work is partitioned."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark import Broadcast, TaskContext
from pyspark.sql import functions as F
from cohortwise.learning.forest import Forest
from cohortwise.learning.groves import ParquetTreeShards
from cohortwise.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSettings
from cohortwise.learning.splitting import Splitter
from cohortwise.learning.training_set import TASK_SIZE_SETTING, TrainingSet
from cohortwise.learning.trees import Trees
from cohortwise.session import session_settings
from tests.support import executed_plans, get_shuffled_columns, table

CLASSES = ["a", "b", "c"]
FAMILIES = [RANDOM_FOREST, EXTRA_TREES]


def training_set(spark, values, labels, classes=CLASSES):
    rows = [
        {"id": i - 7, "program": classes[label], "features": list(map(float, features))}
        for i, (features, label) in enumerate(zip(values, labels))
    ]
    matrix_df = table(spark, "id bigint, program string, features array<double>", *rows)
    return TrainingSet.of(matrix_df, classes, len(values[0]))


def load_trees(forest):
    return [
        Trees(*trees)
        for trees, _ in forest.load(
            [first_tree for first_tree, _ in forest.summary.groves]
        )
    ]


def votes(df):
    return np.array([row["votes"] for row in df.orderBy("id").collect()])


@pytest.fixture(scope="module")
def noisy():
    """Return two informative features, three noise features and a constant. A third of the rows share one vector."""
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 600, p=[0.6, 0.3, 0.1])
    values = rng.integers(0, 8, (600, 6)) + np.outer(labels, [5, -3, 0, 0, 0, 0])
    values[:, 5] = 1
    values[:200] = values[0]
    return values.astype(np.float32), labels


@pytest.fixture(scope="module")
def training(spark, noisy):
    return training_set(spark, *noisy)


def weighted_gini_purity(labels, weights):
    weighted_counts = np.bincount(labels, weights, 3)
    return (weighted_counts**2).sum() / weighted_counts.sum()


@pytest.mark.parametrize("class_weight", ["none", "balanced", "balanced_subsample"])
def test_bagged_tree_splits_match_brute_force_optimum(
    noisy, training, tmp_path, class_weight
):
    values, labels = noisy
    settings = ForestSettings(
        RANDOM_FOREST,
        1,
        6,
        min_split=10,
        min_leaf=4,
        max_features="1.0",
        class_weight=class_weight,
    )
    forest = Forest.grow(training, settings, str(tmp_path))
    [tree] = load_trees(forest)
    sample_counts = Splitter(settings, 6, 3, None).copies(
        0, np.arange(600) - 7, np.full(600, -1)
    )
    divisors = {
        "none": np.ones(3),
        "balanced": np.bincount(labels),
        "balanced_subsample": np.bincount(labels, sample_counts),
    }
    weights = sample_counts / divisors[class_weight][labels]
    gains = np.zeros(6)

    def check_node(node, mask, depth):
        def score_split(left):
            return weighted_gini_purity(
                labels[mask & left], weights[mask & left]
            ) + weighted_gini_purity(labels[mask & ~left], weights[mask & ~left])

        splits = [
            values[:, feature] <= value
            for feature in range(6)
            for value in np.unique(values[mask, feature])
        ]
        valid_splits = [
            left
            for left in splits
            if min(sample_counts[mask & left].sum(), sample_counts[mask & ~left].sum())
            >= 4
        ]
        if (
            depth == 6
            or sample_counts[mask].sum() < 10
            or len(set(labels[mask])) == 1
            or not valid_splits
        ):
            assert node < 0
            weighted_counts = np.bincount(labels[mask], weights[mask], 3)
            assert tree.shares[~node] == pytest.approx(
                weighted_counts / weighted_counts.sum(), abs=1e-6
            )
            return
        assert node >= 0
        left = values[:, tree.feature[node]] <= tree.threshold[node]
        assert score_split(left) == pytest.approx(
            max(map(score_split, valid_splits)), rel=1e-5
        )
        gains[tree.feature[node]] += score_split(left) - weighted_gini_purity(
            labels[mask], weights[mask]
        )
        for child, side in zip(tree.children[node], (left, ~left)):
            check_node(child, mask & side, depth + 1)

    check_node(tree.roots[0], sample_counts > 0, 0)
    assert forest.importances() == pytest.approx(gains / gains.sum())


def test_extra_trees_thresholds_are_uniform_and_not_optimised(spark, tmp_path):
    training = training_set(spark, [[10], [11], [12], [20]], [0, 0, 1, 1])
    forest = Forest.grow(
        training, ForestSettings(EXTRA_TREES, 2000, max_depth=1), str(tmp_path)
    )
    thresholds = np.concatenate([stumps.threshold for stumps in load_trees(forest)])
    assert thresholds.min() >= 10 and thresholds.max() < 20
    assert np.histogram(thresholds, 5, (10, 20))[0] == pytest.approx([400] * 5, abs=80)


def test_learns_exact_pass_mark_threshold(spark, tmp_path):
    marks = np.arange(101).repeat(25)
    training = training_set(spark, marks[:, None], (marks >= 50).astype(int))
    forest = Forest.grow(
        training, ForestSettings(RANDOM_FOREST, 10, max_depth=None), str(tmp_path)
    )
    assert np.array_equal(votes(forest.vote(training.rows))[:, 1], 10 * (marks >= 50))


@pytest.mark.parametrize("task_rows", [1000, 30])
@pytest.mark.parametrize("family", FAMILIES)
def test_always_finds_single_informative_feature_among_constants(
    spark, tmp_path, family, task_rows
):
    labels = np.arange(60) % 2
    training = replace(
        training_set(spark, np.outer(labels, np.arange(100) == 37), labels),
        task_rows=task_rows,
    )
    forest = Forest.grow(training, ForestSettings(family, 50), str(tmp_path))
    assert np.array_equal(votes(forest.vote(training.rows))[:, 1], 50 * labels)


def test_unpruned_extra_trees_use_every_row(noisy, training, tmp_path):
    values, labels = noisy
    forest = Forest.grow(
        training,
        ForestSettings(EXTRA_TREES, 3, None, max_features="1.0"),
        str(tmp_path),
    )
    _, first_indices, counts = np.unique(
        values, axis=0, return_index=True, return_counts=True
    )
    unique_indices = first_indices[counts == 1]
    assert np.array_equal(
        votes(forest.vote(training.rows))[unique_indices],
        3 * np.eye(3)[labels[unique_indices]],
    )


def test_candidate_features_are_sampled_uniformly_without_replacement():
    splitter = Splitter(ForestSettings(), 30, 3, None)
    features = splitter.features(
        splitter.roots(np.arange(6000), np.ones((6000, 3)), np.ones((6000, 3)))
    )
    assert {len(set(subset)) for subset in features} == {5}
    assert np.bincount(features.ravel()) == pytest.approx([1000] * 30, abs=130)
    # Of 6,000 uniform samples from the 142,506 possible subsets, about 5,875 should be distinct.
    assert len({frozenset(subset) for subset in features}) > 5800


def test_bootstrap_samples_are_poisson_and_differ_between_trees():
    splitter = Splitter(ForestSettings(), 4, 3, None)
    ids = np.arange(50_000)
    first, second = (
        splitter.copies(tree, ids, np.full(len(ids), -1)) for tree in (0, 1)
    )
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.03
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03


@pytest.mark.parametrize("family", FAMILIES)
def test_distributed_training_matches_single_task_training(
    spark, training, tmp_path, family
):
    settings = ForestSettings(
        family, 6, max_depth=7, max_features="0.5", class_weight="balanced_subsample"
    )
    reference_forest = Forest.grow(training, settings, str(tmp_path / "whole"))
    distributed_training = replace(
        training, rows=training.rows.repartition(3), task_rows=100
    )
    forest = Forest.grow(distributed_training, settings, str(tmp_path / "spread"))
    assert training.fits_a_task and not distributed_training.fits_a_task
    assert forest.importances() == pytest.approx(reference_forest.importances())

    expected = votes(reference_forest.vote(training.rows))
    assert np.array_equal(votes(forest.vote(training.rows)), expected)


@pytest.mark.parametrize("family", FAMILIES)
def test_distributed_shallow_trees_do_not_shuffle_features(
    spark, training, tmp_path, family
):
    with executed_plans(spark) as plans:
        Forest.grow(
            replace(training, task_rows=100),
            ForestSettings(family, 40, max_depth=2),
            str(tmp_path),
        )
    assert "cells" in get_shuffled_columns(
        plans
    ) and "features" not in get_shuffled_columns(plans)


def test_deep_trees_shuffle_one_sample_per_core_regardless_of_tree_count(
    spark, training, tmp_path
):
    for num_trees in (40, 400):
        settings = ForestSettings(EXTRA_TREES, num_trees, max_depth=None, deep_rows=100)
        with executed_plans(spark) as plans:
            forest = Forest.grow(
                replace(training, task_rows=100), settings, f"{tmp_path}/{num_trees}"
            )
        assert forest.summary.fitted_rows == 100
        partition_counts = re.findall(
            r"shufflepartitionidpassthrough\(.*, (\d+)\)", "\n".join(plans)
        )
        assert partition_counts == [str(spark.sparkContext.defaultParallelism)]
    assert Forest.cross_validate(training, replace(settings, trees=5)).count() == 600


def test_forest_over_broadcast_limit_returns_same_votes_in_one_pass(
    spark, training, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "a folder with 100% odd name")
    expected = votes(
        Forest.grow(training, ForestSettings(trees=32), model_dir).vote(training.rows)
    )
    monkeypatch.delattr(Forest, "load")
    small_batch_conf = {
        TASK_SIZE_SETTING: "0.001",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, small_batch_conf):
        with executed_plans(spark) as setup_plans:
            votes_df = Forest(spark, model_dir, max_broadcast_bytes=0).vote(
                training.rows
            )
        with executed_plans(spark) as scoring_plans:
            actual = [row["votes"] for row in sorted(votes_df.collect())]
    assert not re.search(r"\b(features|trees)#", "".join(setup_plans))
    assert len(scoring_plans) == 1 and not get_shuffled_columns(scoring_plans)
    assert np.array_equal(actual, expected)


def test_large_forest_on_spark_only_filesystem_is_broadcast_in_batches(
    spark, training, tmp_path, monkeypatch
):
    expected = votes(
        Forest.grow(training, ForestSettings(trees=32), str(tmp_path)).vote(
            training.rows
        )
    )
    assert not ParquetTreeShards(("unknown://store/trees.parquet",), 1).reachable()
    monkeypatch.setattr(ParquetTreeShards, "reachable", lambda _: False)
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    with executed_plans(spark) as plans:
        votes_df = Forest(spark, str(tmp_path), max_broadcast_bytes=0).vote(
            training.rows
        )
        votes_df.collect()
    assert len(destroy_calls) == 4 and not get_shuffled_columns(plans)
    assert np.array_equal(votes(votes_df), expected)


def test_cross_validation_excludes_held_out_fold_from_training(training):
    settings = ForestSettings(RANDOM_FOREST, 5, class_weight="none")
    corrupted_label = F.when(F.col("fold") == 0, (F.col("label") + 1) % 3).otherwise(
        F.col("label")
    )
    corrupted_training = replace(
        training, rows=training.rows.withColumn("label", corrupted_label)
    )
    before_df, after_df = (
        Forest.cross_validate(dataset, settings)
        for dataset in (training, corrupted_training)
    )
    assert np.array_equal(
        votes(before_df.filter("fold = 0")), votes(after_df.filter("fold = 0"))
    )
    assert not np.array_equal(
        votes(before_df.filter("fold = 1")), votes(after_df.filter("fold = 1"))
    )


def test_task_retries_do_not_change_results(training, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("This failure is made up for the test.")

    settings = ForestSettings(trees=4, max_depth=3)
    flaky = replace(
        training,
        rows=training.rows.mapInArrow(fail_first_attempt, training.rows.schema),
        task_rows=400,
    )
    reference_forest, retried_forest = (
        Forest.grow(dataset, settings, str(tmp_path / name))
        for name, dataset in (("a", training), ("b", flaky))
    )
    assert np.array_equal(
        votes(reference_forest.vote(training.rows)),
        votes(retried_forest.vote(training.rows)),
    )


def test_informative_features_have_highest_importance(training, tmp_path):
    importances = Forest.grow(
        training, ForestSettings(EXTRA_TREES, 50, None), str(tmp_path)
    ).importances()
    assert sum(importances) == pytest.approx(1)
    assert min(importances[:2]) > 1.5 * max(importances[2:]) and importances[5] == 0


def test_single_class_data_produces_single_leaf_trees(spark, tmp_path):
    training = training_set(spark, [[1, 2], [3, 4], [5, 6]], [1, 1, 1])
    forest = Forest.grow(training, ForestSettings(EXTRA_TREES, 4), str(tmp_path))
    assert votes(forest.vote(training.rows)).tolist() == [[0, 4, 0]] * 3
    assert forest.importances() == [0.5, 0.5]


@pytest.mark.parametrize(
    "wrong",
    [
        {"family": "Boosting"},
        {"trees": 0},
        {"max_features": "2"},
        {"class_weight": "auto"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
