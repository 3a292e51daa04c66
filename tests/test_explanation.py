"""Tests for prediction explanations against decision-path contributions recomputed from the training data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.learning.classifiers import ClassifierSettings
from cohortwise.learning.explanation import explain_students
from cohortwise.learning.forest import Forest
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.splitting import Splitter
from cohortwise.operators.scoring_features import build_student_vectors
from cohortwise.plans.recommendation import explain_model
from cohortwise.queries.advice import explain_recommendations
from cohortwise.sources import versions
from cohortwise.sources.records import read_parquet, read_table
from tests.support import (
    assert_same_rows,
    executed_plans,
    get_shuffled_columns,
    table,
    collect_tuples,
)
from tests.test_forest import CLASSES, FAMILIES, load_trees, training_set

FEATURES = ["cs_1_grade", "cs_1_termWork", "MA1_result", "HU1_registered", "gpa"]
FACTORS = ["CS_1", "CS_1", "MA1", "HU1", "gpa"]


@pytest.fixture(scope="module")
def marks():
    rng = np.random.default_rng(3)
    labels = rng.choice(3, 200, p=[0.6, 0.3, 0.1])
    return (
        rng.integers(0, 6, (200, 5)) * [1, 1, 1, 0, 1]
        + np.outer(labels, [2, 1, -2, 0, 0]),
        labels,
    )


def make_features_df(spark, values):
    rows = (
        {"student_id": student_id, "features": vector}
        for student_id, vector in enumerate(values.tolist())
    )
    return table(spark, "student_id bigint, features array<double>", *rows)


@pytest.mark.parametrize("family", FAMILIES)
def test_contributions_match_weighted_probability_changes_along_decision_paths(
    spark, marks, tmp_path, family
):
    (values, labels), settings = marks, ForestSettings(family, trees=5, max_depth=5)
    model = ProgramModel.train(
        training_set(spark, values, labels), FEATURES, settings, str(tmp_path)
    )
    [trees], splitter = load_trees(model.learner), Splitter(settings, 5, 3, None)
    students = np.vstack([values[:12], values[:1], values[:3] + 1])
    expected = []
    for student_id, vector in enumerate(students):
        baseline, contributions = np.zeros(3), {
            factor: np.zeros(3) for factor in FACTORS
        }
        for tree, node in enumerate(trees.roots):
            weights = (
                splitter.copies(tree, np.arange(200) - 7, np.full(200, -1))
                / np.bincount(labels)[labels]
            )
            probs = np.bincount(labels, weights) / weights.sum()
            baseline += probs / 5
            while node >= 0:
                feature = trees.feature[node]
                threshold = trees.threshold[node]
                weights = weights * (
                    (values[:, feature] > threshold) == (vector[feature] > threshold)
                )
                parent_probs = probs
                probs = np.bincount(labels, weights) / weights.sum()
                contributions[FACTORS[feature]] += (probs - parent_probs) / 5
                node = trees.children[node, int(vector[feature] > threshold)]
        scores = baseline + sum(contributions.values())
        best = scores.argmax()
        expected += [
            (
                student_id,
                key,
                CLASSES[best],
                scores[best],
                baseline[best],
                contributions[key][best],
            )
            for key in contributions
        ]

    with executed_plans(spark) as plans:
        explanations = collect_tuples(
            explain_students(make_features_df(spark, students), model)
        )
    assert not get_shuffled_columns(plans)
    for actual_row, expected_row in zip(explanations, sorted(expected), strict=True):
        assert actual_row[:-1] == pytest.approx(expected_row, abs=1e-6)
    assert {row[5] for row in explanations if row[1] == "HU1"} == {0.0}
    by_rank = sorted(explanations, key=lambda row: (row[0], -round(row[5], 9), row[1]))
    assert [row[-1] for row in by_rank] == [1, 2, 3, 4] * len(students)

    streamed_model = ProgramModel(
        Forest(spark, versions.resolve(spark, str(tmp_path)), 0), FEATURES, None
    )
    assert (
        collect_tuples(
            explain_students(make_features_df(spark, students), streamed_model)
        )
        == explanations
    )
    assert explain_students(make_features_df(spark, students[:0]), model).isEmpty()


def test_rejects_non_forest_model(spark, marks, tmp_path):
    settings = ClassifierSettings("DecisionTreeClassifier", {"maxDepth": 1})
    model = ProgramModel.train(
        training_set(spark, *marks), FEATURES, settings, str(tmp_path)
    )
    with pytest.raises(ValueError, match="Only a forest"):
        explain_students(make_features_df(spark, marks[0]), model)


def test_saved_calibrated_model_is_explained_using_raw_scores(
    spark, saved_model, odd_dir, tmp_path
):
    report = explain_model(
        spark, saved_model, f"{odd_dir}/registrations.parquet", str(tmp_path)
    )
    model = ProgramModel.load(spark, saved_model)
    explanations_df = read_parquet(spark, str(tmp_path))
    scored_df = model.predict(
        build_student_vectors(
            read_table(spark, odd_dir, "registrations"), model.features
        )
    )
    top_scores = collect_tuples(
        scored_df.select(
            "student_id", F.round(F.array_max(F.map_values("raw_scores")), 5)
        )
    )
    assert_same_rows(
        collect_tuples(
            explanations_df.filter("rank = 1").select(
                "student_id", F.round("probability", 5)
            )
        ),
        top_scores,
    )
    assert report["students"] == len(top_scores)
    program, means = next(iter(report["mean_absolute_contribution"].items()))
    gpa_df = explanations_df.filter(
        (F.col("program") == program) & (F.col("factor") == "gpa")
    )
    assert means["gpa"] == pytest.approx(
        np.abs(collect_tuples(gpa_df, "contribution")).mean()
    )


def test_query_contributions_are_additive_and_most_predictions_are_correct(
    spark, data_dir
):
    explanations_df = explain_recommendations(spark, data_dir)
    residual = F.abs(
        F.sum("contribution") + F.first("baseline") - F.first("probability")
    )
    students = collect_tuples(
        explanations_df.groupBy("student_id", "program").agg(
            F.count_distinct("factor"), residual < 1e-6
        )
    )
    registrations_df = read_table(spark, data_dir, "registrations")
    actual_programs = dict(
        collect_tuples(
            registrations_df.groupBy("student_id").agg(
                F.min_by("student.program.name", "registration_id")
            )
        )
    )
    assert [(key, *rest) for key, _, *rest in students] == [
        (key, 27, True) for key in actual_programs
    ]
    predicted_programs = {program for _, program, *_ in students}
    match_counts = Counter(
        program == actual_programs[key]
        for key, program, *_ in students
        if actual_programs[key] in predicted_programs
    )
    assert match_counts[True] > match_counts[False]
