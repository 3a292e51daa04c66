"""Tests for wide, sparse tables of numeric marks."""

from __future__ import annotations

import math

import numpy as np

from tests.support import executed_plans
from tests.test_course_vectors import (
    assert_vectors_match_per_course_features,
    make_mark_sheet,
)
from tests.test_forest import training_set


def test_double_columns_match_string_features_without_casting_to_string(spark):
    values = [
        None,
        None,
        math.nan,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.1 + 0.2,
        1e22,
        5e-324,
        61.5,
    ]
    sheet = make_mark_sheet(spark, values, "double")
    assert "result:double" in dict(sheet.rows.dtypes)["cells"]
    assert_vectors_match_per_course_features(sheet)


def test_zeros_skip_aggregation_but_get_bin_edge_when_present(spark):
    train_set = training_set(
        spark, [[0, 1, -1, -0.0], [0, 2, 0, 5], [0, 2, 3, 5]], [0, 1, 1]
    )
    with executed_plans(spark) as plans:
        bin_edges = train_set.edges(16)
    assert [edges[np.isfinite(edges)].tolist() for edges in bin_edges] == [
        [0],
        [1, 2],
        [-1, 0, 3],
        [0, 5],
    ]
    [explode_plan] = [plan for plan in plans if "posexplode" in plan]
    assert "<=> 0.0" in explode_plan
