"""Test sigmoid calibration (Platt scaling) against an in-memory reference solver."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortwise.learning import calibration
from cohortwise.learning.calibration import fit_sigmoids
from cohortwise.queries.definitions import build_sql
from cohortwise.queries.evaluation import (
    apply_sigmoid_calibration,
    fit_sigmoid_calibration,
)
from tests.support import assert_same_rows, connect_duckdb, table, collect_tuples


def fit_reference_sigmoid(scores, is_positive):
    """Fit a sigmoid by nested bisection on the two partial derivatives of the loss.

    Return the positive count, negative count, slope ``a``, intercept ``b`` and loss.
    """
    scores, is_positive = np.array(scores), np.array(is_positive)
    num_positives = int(is_positive.sum())
    num_negatives = int((~is_positive).sum())
    target = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )

    def compute_residuals(a, b):
        return target - np.exp(-np.logaddexp(0, a * scores + b))

    def find_root(increasing_fn, limit):
        low, high = -limit, limit
        for _ in range(64):
            middle = (low + high) / 2
            low, high = (low, middle) if increasing_fn(middle) > 0 else (middle, high)
        return low

    def fit_intercept(a):
        return find_root(lambda b: compute_residuals(a, b).sum(), 1e8)

    is_degenerate = (
        not num_positives or not num_negatives or len(set(scores.round(9))) == 1
    )
    a = (
        0.0
        if is_degenerate
        else find_root(
            lambda a: compute_residuals(a, fit_intercept(a)) @ (scores - scores.mean()),
            1e6,
        )
    )
    z = a * scores + fit_intercept(a)
    return (
        num_positives,
        num_negatives,
        a,
        fit_intercept(a),
        float(np.mean(np.logaddexp(0, z) - (1 - target) * z)),
    )


def cases(spark, groups):
    rows = [
        {"name": name, "score": float(score), "positive": bool(is_positive)}
        for name, columns in groups.items()
        for score, is_positive in zip(*columns)
    ]
    return table(spark, "name string, score double, positive boolean", *rows)


def test_edge_case_groups_fitted_together_match_reference(spark):
    rng = np.random.default_rng(3)
    scores = rng.random(400)
    groups = {
        "noisy": (scores, rng.random(400) < scores**2),
        "separable": (scores, scores > 0.7),
        "reversed": (scores, scores < 0.02),
        "narrow": (0.4 + scores / 1e4, rng.random(400) < scores),
        "constant": ([0.3, 0.1 + 0.2, 0.3], [True, False, False]),
        "no positives": ([0.1, 0.9], [False, False]),
        "one case": ([0.5], [True]),
    }
    for name, *fit, converged in fit_sigmoids(cases(spark, groups), ["name"]).collect():
        assert converged
        assert fit == pytest.approx(
            fit_reference_sigmoid(*groups.pop(name)), rel=1e-6, abs=1e-8
        ), name
    assert not groups


def test_reports_non_convergence_at_max_steps(spark, caplog):
    scores = 0.4 + np.linspace(0, 1e-4, 50)
    [fit] = fit_sigmoids(
        cases(spark, {"narrow": (scores, scores > scores[30])}), ["name"], max_steps=1
    ).collect()
    assert not fit["converged"]
    assert "narrow did not converge" in caplog.text


@pytest.mark.parametrize("warehouse", ["data_dir", "odd_dir"])
def test_logged_scores_are_fitted_and_recalibrated(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    logged_scores = (
        connect_duckdb(warehouse_dir).sql(build_sql("standardize_labels")).fetchall()
    )
    true_labels = {
        row[:2]: row[2]
        for row in connect_duckdb(warehouse_dir)
        .sql(build_sql("match_predictions"))
        .fetchall()
    }
    groups = defaultdict(list)
    for student, model, department, score, _ in logged_scores:
        if (student, model) in true_labels:
            groups[model, department].append(
                (score, true_labels[student, model] == department)
            )
    expected = {
        group: fit_reference_sigmoid(*zip(*rows)) for group, rows in groups.items()
    }
    fits = {
        row[:2]: row[2:]
        for row in fit_sigmoid_calibration(spark, warehouse_dir).collect()
    }
    assert fits == {
        group: pytest.approx(fit, rel=1e-7, abs=1e-8) for group, fit in expected.items()
    }

    calibrated, totals = {}, defaultdict(float)
    for student, model, department, score, _ in logged_scores:
        fit = expected.get((model, department))
        calibrated[student, model, department] = (
            1 / (1 + np.exp(fit[2] * score + fit[3])) if fit else score
        )
        totals[student, model] += calibrated[student, model, department]
    actual = {
        row[:3]: row["probability"]
        for row in apply_sigmoid_calibration(spark, warehouse_dir).collect()
    }
    assert actual == pytest.approx(
        {key: score / totals[key[:2]] for key, score in calibrated.items()}, rel=1e-6
    )


def test_batched_fitting_matches_single_batch(spark, monkeypatch):
    rng = np.random.default_rng(1)
    df = cases(
        spark, {f"g{i}": (rng.random(30), rng.random(30) < 0.4) for i in range(9)}
    )
    single_batch_fits = collect_tuples(fit_sigmoids(df, ["name"]))
    monkeypatch.setattr(calibration, "SIGMOIDS_AT_ONCE", 6)
    assert_same_rows(collect_tuples(fit_sigmoids(df, ["name"])), single_batch_fits)
