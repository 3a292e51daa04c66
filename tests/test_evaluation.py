"""Tests for classification metrics against hand-computed values."""

from __future__ import annotations

import pytest

from cohortwise.operators import evaluation
from tests.support import assert_same_rows, table, collect_tuples


def cases(spark, *rows):
    scored_rows = [
        {"model_name": "m", "actual": actual, "scores": dict(zip("abc", scores))}
        for actual, scores in rows
    ]
    return evaluation.evaluate_predictions(
        table(
            spark,
            "model_name string, actual string, scores map<string, double>",
            *scored_rows,
        )
    )


def test_metrics_and_report(spark):
    evaluated_df = cases(
        spark,
        ("a", (0.7, 0.2, 0.1)),
        ("a", (0.3, 0.6, 0.1)),
        ("b", (0.1, 0.8, 0.1)),
        ("c", (0.5, 0.4, 0.1)),
    )
    assert evaluation.compute_model_metrics(evaluated_df).first()[1:] == pytest.approx(
        (4, 0.5, 0.388889, 1.021594, 0.75, 1), abs=1e-6
    )
    assert_same_rows(
        collect_tuples(
            evaluation.build_classification_report(evaluated_df).drop("model_name")
        ),
        [
            ("a", 0.5, 0.5, 0.5, 2),
            ("b", 0.5, 1, 2 / 3, 1),
            ("c", 0, 0, 0, 1),
            ("macro avg", 1 / 3, 0.5, 7 / 18, 4),
            ("weighted avg", 0.375, 0.5, 5 / 12, 4),
        ],
    )


def test_ties_and_unscored_classes(spark):
    evaluated_df = cases(spark, ("a", (0.5, 0.5, 0.0)), ("z", (1.0, 0.0, 0.0)))
    assert collect_tuples(
        evaluated_df, "actual", "predicted", "actual_probability", "actual_rank"
    ) == [
        ("a", "a", 0.5, 2),
        ("z", "a", 0.0, None),
    ]
    assert evaluation.compute_model_metrics(evaluated_df).first()[
        "log_loss"
    ] == pytest.approx(53 * 0.693147 / 2)
