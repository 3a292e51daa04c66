"""Test that feature vectors built in batches match the features computed per course."""

from __future__ import annotations

import random

import pyarrow as pa

from cohortwise.domain import GRADE_SCALE, NULL_MARKERS
from cohortwise.functions import mark_arrays
from cohortwise.functions.marks import MARK_COLUMNS
from cohortwise.operators.features import MarkSheet, engineer, build_feature_vectors
from cohortwise.session import session_settings
from tests.support import executed_plans, table, collect_tuples

# Synthetic edge-case and malformed cell values.
NUMERIC_CELLS = [
    "7",
    "0.1",
    "5.",
    ".5",
    "+3",
    "-0",
    "1E2",
    "1e-400",
    "1e308",
    "1e999",
    "9" * 400,
    " 4\t",
    "2\n",
]
NON_NUMERIC_CELLS = [
    None,
    " ",
    " NA",
    ".",
    "e",
    "1e",
    "--1",
    "1.2.3",
    "1_0",
    "1 0",
    "1d",
    "0x1",
    "inf",
    "٣",
    "\x1c1",
]
CELLS = [*NUMERIC_CELLS, *NON_NUMERIC_CELLS, *NULL_MARKERS, *GRADE_SCALE, " B+ ", "b"]


def make_mark_sheet(spark, cells, data_type="string"):
    random_choice = random.Random(0).choice
    column_types = {
        f"{code}_{mark}": "string" if mark == "grade" else data_type
        for code in "ab"
        for mark in MARK_COLUMNS
    }
    rows = [
        {
            name: random_choice(CELLS if "grade" in name else cells)
            for name in column_types
        }
        | {"id": i}
        for i in range(500)
    ]
    return MarkSheet.of(
        table(
            spark, "id bigint, " + ", ".join(map(" ".join, column_types.items())), *rows
        )
    )


def assert_vectors_match_per_course_features(sheet):
    expected = {}
    for student_id, _, *features in collect_tuples(engineer(sheet)):
        expected.setdefault(student_id, []).extend(features)
    assert {
        row["id"]: row["features"][:-1]
        for row in build_feature_vectors(sheet, 0.0).collect()
    } == expected


def test_vectors_match_per_course_features_for_edge_case_cells(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for cells in (CELLS, [None, *NULL_MARKERS], [None]):
            assert_vectors_match_per_course_features(make_mark_sheet(spark, cells))


def test_duplicate_cell_values_are_parsed_once(monkeypatch):
    parsed = []
    monkeypatch.setattr(mark_arrays, "_number", lambda text: parsed.append(text) or 1.0)
    mark_arrays._features(pa.array([dict.fromkeys(MARK_COLUMNS, "1")] * 1000))
    assert parsed == ["1", ""] * 4


def test_vector_contains_only_gpa_when_sheet_has_no_courses(spark):
    sheet = MarkSheet.of(table(spark, "id bigint, gpa string", {"id": 1, "gpa": "3"}))
    assert collect_tuples(build_feature_vectors(sheet)) == [(1, None, [3.0])]


def test_selecting_only_labels_prunes_vector_udf(spark):
    with executed_plans(spark) as plans:
        build_feature_vectors(make_mark_sheet(spark, CELLS), 0.0).select(
            "id", "program"
        ).collect()
    assert plans and "Python" not in "".join(plans)
