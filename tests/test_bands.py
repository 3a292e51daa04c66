"""Test that the two-pass threshold search finds the same splits as the full search while shuffling far less data."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.learning.bands import (
    BandHistogram,
    Bands,
    BinHistogram,
    score_upper_bound,
)
from cohortwise.learning.forest import Forest
from cohortwise.learning.passes import NodeGroup
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.splitting import TrainingBlock, TreeBuilder, Splitter
from cohortwise.learning.training_set import TrainingSet
from tests.support import task_metrics
from tests.test_forest import load_trees


def marks(num_rows, num_features, num_classes, seed=0):
    """Generate synthetic mark sheet features and imbalanced class labels.

    The features have 1 to about 400 distinct values each and are weakly predictive of the label.
    """
    rng = np.random.default_rng(seed)
    labels = (rng.random(num_rows) ** 1.5 * num_classes).astype(int)
    ability = (
        rng.normal(size=(num_rows, num_features))
        + rng.normal(0, 0.4, (num_classes, num_features))[labels]
    )
    max_marks = np.resize([12, 40, 60, 100, 1, 400, 0], num_features)
    return (np.clip(0.6 + ability / 5, 0, 1) * max_marks).round().astype(
        np.float32
    ), labels


def compute_bin_edges(values, num_bins):
    edges = np.full((values.shape[1], num_bins), np.inf, np.float32)
    for feature_edges, column in zip(edges, values.T):
        quantiles = np.unique(
            np.quantile(
                np.unique(column),
                np.arange(1, num_bins) / num_bins,
                method="inverted_cdf",
            )
        )
        feature_edges[: len(quantiles)] = quantiles
    return edges


def decision(histogram, group, block, sample):
    cells = histogram.blank(group)
    histogram.add(cells, group, block, sample)
    return histogram.decide(cells, group)


def assert_same_trees(actual, expected):
    assert all(np.array_equal(*arrays) for arrays in zip(actual, expected, strict=True))


@pytest.mark.parametrize("classes", [2, 5, 8])
def test_split_scores_within_band_do_not_exceed_upper_bound(classes):
    rng = np.random.default_rng(classes)
    left, in_band, right = (
        rng.integers(0, 30, (3, 60, classes)) * (rng.random((3, 60, 1)) < 0.8) / 7
    )
    moved_left = np.array(list(product([0, 0.3, 1], repeat=classes)))[:, None] * in_band
    sides = left + moved_left, right + in_band - moved_left
    best_scores = sum(
        (side**2).sum(axis=2) / np.maximum(side.sum(axis=2), 1e-9) for side in sides
    ).max(axis=0)
    upper_bound = score_upper_bound(left, in_band, right)
    assert (upper_bound >= best_scores - 1e-9).all()
    assert classes > 6 or upper_bound == pytest.approx(best_scores)


@pytest.mark.parametrize(
    ("classes", "settings"),
    [
        (5, ForestSettings()),
        (2, ForestSettings(max_depth=None, max_features="1.0", class_weight="none")),
        (
            9,
            ForestSettings(
                min_leaf=25, max_features="0.5", class_weight="balanced_subsample"
            ),
        ),
        (3, ForestSettings(bins=5, min_leaf=2)),
        (3, ForestSettings(bins=300, max_features="0.1")),
    ],
)
def test_two_pass_splits_match_single_pass_at_every_node(classes, settings):
    values, labels = marks(3000, 14, classes)
    keys = (np.arange(3000), labels, np.full(3000, -1))
    edges = compute_bin_edges(values, settings.bins)
    splitter = Splitter(settings, 14, classes, edges)
    bands = Bands(edges)
    reference_block = splitter.block(*keys, values)
    block = TrainingBlock.of(
        *keys,
        np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bands.edges, values.T)]
        ),
    )
    sampled_counts = np.array(
        [
            np.bincount(labels, splitter.copies(tree, keys[0], keys[2]))
            for tree in range(4)
        ]
    )
    builder = TreeBuilder(
        splitter.roots(np.arange(4), sampled_counts, np.bincount(labels)[None]), 14
    )
    open_band_ratios = []
    while len(node_indices := np.flatnonzero(splitter.may_split(builder.frontier))):
        (partial_trees, leaves), nodes = (
            builder.snapshot(),
            builder.frontier[node_indices],
        )
        [sample] = splitter.samples(
            block,
            bands.on_places(partial_trees),
            0,
            nodes,
            node_indices + len(leaves) - len(builder.frontier),
        )
        group = NodeGroup(nodes, splitter.features(nodes), None)
        group = group._replace(
            known=decision(BandHistogram(splitter, bands), group, block, sample)
        )
        actual = decision(BinHistogram(splitter, bands), group, block, sample)
        expected = splitter._split_on(reference_block, nodes, sample, group.features)
        assert np.array_equal(actual["feature"], expected["feature"])
        assert np.array_equal(
            actual[actual["feature"] >= 0], expected[actual["feature"] >= 0]
        )
        open_band_ratios.append(np.unpackbits(group.known).mean())
        builder.split(node_indices, actual)
    assert len(open_band_ratios) > 5 and np.mean(open_band_ratios) < 0.7


def test_distributed_forest_matches_single_task_and_shuffles_under_quarter_of_histograms(
    spark, tmp_path
):
    values, labels = marks(60_000, 42, 5)
    features = pa.FixedSizeListArray.from_arrays(values.ravel(), 42).cast(
        pa.list_(pa.float32())
    )
    df = spark.createDataFrame(
        pa.table(
            {"id": range(60_000), "program": labels.astype(str), "features": features}
        )
    )
    training = TrainingSet.of(df.repartition(4), "01234", 42)
    settings = ForestSettings(trees=2, max_depth=10)
    [expected] = load_trees(Forest.grow(training, settings, str(tmp_path / "whole")))
    distributed_training = replace(training, task_rows=20_000)
    edges = distributed_training.edges(settings.bins)
    with task_metrics(spark, tmp_path / "events") as tasks:
        forest = Forest.grow(distributed_training, settings, str(tmp_path / "spread"))
    assert_same_trees(*load_trees(forest), expected)

    # A single pass would shuffle each task's non-empty (split, candidate, bin, class) cells along with their counts.
    splitter = Splitter(settings, 42, 5, edges)
    nonempty_cells = 0
    bins = (
        np.column_stack([np.searchsorted(*pair) for pair in zip(edges, values.T)]) * 5
        + labels[:, None]
    )
    for tree, root in enumerate(expected.roots):
        sampled_rows = np.flatnonzero(
            splitter.copies(tree, np.arange(60_000), np.full(60_000, -1))
        )
        for rows, splits, _ in expected._replace(roots=root[None]).steps(
            values[sampled_rows]
        ):
            cells = (
                (splits * 4 + rows % 4)[:, None] * 42 + np.arange(42)
            ) * 1024 + bins[sampled_rows[rows]]
            nonempty_cells += len(np.unique(cells)) * splitter.drawn / 42
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    # One cell and its count take 6.2 bytes after compression, as measured on this dataset.
    assert 0 < shuffle_bytes < nonempty_cells * 6.2 / 4
