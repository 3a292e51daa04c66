"""Test class weights for Spark ML classifiers."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.learning.classifiers import ClassifierEnsemble, build_settings
from cohortwise.learning.search import run_random_search
from cohortwise.plans.weighting import compare_weightings
from cohortwise.queries.models import compare_class_weights
from tests.test_forest import training_set, votes


@pytest.fixture(scope="module")
def skewed(spark):
    """Build an imbalanced training set.

    Minority class b occurs only at feature value 1 and is the minority even there. Class c has no rows.
    """
    rows = [(0, 0)] * 300 + [(1, 0)] * 60 + [(1, 1)] * 40
    return training_set(
        spark, [[value] for value, _ in rows], [label for _, label in rows]
    )


@pytest.mark.parametrize("classifier", ["LogisticRegression", "DecisionTreeClassifier"])
def test_search_scores_balanced_weights_higher_on_imbalanced_data(skewed, classifier):
    search = run_random_search(
        skewed, classifier, {"class_weight": ["none", "balanced"]}
    )
    scores = {
        settings.class_weight: score
        for settings, score in zip(search.candidates, search.scores)
    }
    assert scores["none"] < 0.5 and scores["balanced"] > 0.7
    assert build_settings(classifier, search.best.parameters()) == search.best


def test_class_weights_are_computed_per_fold_from_training_rows(skewed):
    # With folds this uneven, a single-leaf tree predicts 50/50 only if its weights come from exactly its training rows.
    fold = (
        F.when(F.col("label") == 1, F.col("id") % 4 == 0)
        .otherwise(F.col("id") % 4 != 0)
        .cast("int")
    )
    training = replace(
        skewed,
        rows=skewed.rows.withColumn("fold", fold),
        counts=np.array([[90, 30, 0], [270, 10, 0]]),
    )
    settings = build_settings(
        "DecisionTreeClassifier", {"maxDepth": 0, "class_weight": "balanced"}
    )
    assert votes(
        ClassifierEnsemble.cross_validate(training, settings)
    ) == pytest.approx(np.tile([0.5, 0.5, 0], (400, 1)))


def test_rejects_unsupported_class_weights_before_reading_input(spark, tmp_path):
    with pytest.raises(
        ValueError, match="MultilayerPerceptronClassifier can't take class weights"
    ):
        compare_weightings(
            spark,
            "no splits",
            str(tmp_path),
            {"net": {"classifier": "MultilayerPerceptronClassifier"}},
        )
    with pytest.raises(ValueError, match="one of none, balanced"):
        build_settings("LogisticRegression", {"class_weight": "balanced_subsample"})


def test_comparison_weights_probabilities_and_recall_are_consistent(spark, data_dir):
    models = (
        compare_class_weights(spark, data_dir)
        .toPandas()
        .groupby(["candidate", "weighting"])
    )
    assert list(models.groups) == [
        (name, scheme)
        for name in ("logistic", "tree")
        for scheme in ("balanced", "none")
    ]
    for (name, weighting), model_df in models:
        scores = model_df.pivot(index="id", columns="class_name", values="probability")
        students = model_df.groupby("id").first()
        train = students[students["split"] == "train"]
        holdout = students[students["split"] != "train"]
        class_sizes = train["program"].map(train["program"].value_counts())
        assert np.allclose(
            train["weight"],
            1 if weighting == "none" else len(train) / (scores.shape[1] * class_sizes),
        )
        assert holdout["weight"].isna().all() and np.allclose(scores.sum(axis=1), 1)
        mean_scores = np.average(
            scores.loc[train.index], axis=0, weights=train["weight"]
        )
        assert np.allclose(
            mean_scores,
            train.groupby("program")["weight"].sum() / train["weight"].sum(),
            atol=0.01,
        )
        is_correct = scores.loc[holdout.index].idxmax(axis=1) == holdout["program"]
        assert np.allclose(
            is_correct.groupby(holdout["program"]).mean(),
            model_df.groupby("class_name")["recall"].mean(),
        )
        assert is_correct.mean() > {"logistic": 0.5, "tree": 0.35}[name]
