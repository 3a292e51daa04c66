"""Tests for shared and differing feature engineering rules in training and scoring."""

from __future__ import annotations

from cohortwise.operators.features import Feature, MarkSheet, build_feature_matrix
from cohortwise.operators.scoring_features import build_student_vectors
from cohortwise.sources import schemas
from tests.support import table, collect_tuples


def test_course_code_case_is_restored_only_for_lowercase_headers(spark):
    def get_third_feature(*header):
        return MarkSheet.of(
            spark.createDataFrame([(1, "", "")]).toDF("id", *header)
        ).features[2]

    assert get_third_feature("cs1_grade", "cs1_termwork") == Feature(
        "cs1_termwork", "CS1_termWork"
    )
    assert get_third_feature("cs1_grade", "cs1_termWork") == Feature(
        "cs1_termWork", "cs1_termWork"
    )


def test_feature_matrix_excludes_leakage_columns_and_imputes_median_from_all_rows(
    spark,
):
    sheet_df = table(
        spark,
        "id bigint, cs1_termwork string, cs1_result string, gpa string, min_gpa string, program string",
        {
            "id": 1,
            "cs1_termwork": "30",
            "cs1_result": "x",
            "min_gpa": "9",
            "program": " AI",
        },
        *({"id": 1 + gpa, "gpa": str(gpa), "program": "nan"} for gpa in (1, 2, 3, 4)),
    )
    assert collect_tuples(build_feature_matrix(MarkSheet.of(sheet_df))) == [
        (1, "AI", [0, 0, 30, 0, 30, 1, 2.5])
    ]


def test_ungraded_retake_overwrites_marks_and_counts_as_registered_only_in_scoring(
    spark,
):
    registrations_df = table(
        spark,
        schemas.REGISTRATION,
        {
            "registration_id": 1,
            "student_id": 7,
            "course": {"code": "CS1"},
            "grade": "B",
            "student": {"total": 90.0},
        },
        {
            "registration_id": 2,
            "student_id": 7,
            "course": {"code": " CS1"},
            "student": {"gpa": 3.9},
        },
    )
    features = ["CS1_grade", "CS1_registered", "gpa", " Total", "CS2_registered", None]
    assert collect_tuples(build_student_vectors(registrations_df, features)) == [
        (7, None, [0, 1, 0, 90, 0, 0])
    ]
    assert collect_tuples(
        build_student_vectors(registrations_df, features, training_gpa=2.5)
    ) == [(7, None, [0, 0, 2.5, 90, 0, 0])]
