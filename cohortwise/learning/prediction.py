"""Batch scoring of a cohort's raw registrations with a saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.arrays import array_sum
from cohortwise.functions.columns import constant
from cohortwise.learning.model import ProgramModel
from cohortwise.operators.departments import DepartmentCodes
from cohortwise.operators.scoring_features import build_student_vectors


def score_students(
    registrations_df: DataFrame, model: ProgramModel, codes: DepartmentCodes
) -> DataFrame:
    """Return one row per student with their ``gpa`` and the model's ``scores`` keyed by department code."""
    labels_by_department: dict[str, list[str]] = {}
    for label in model.classes:
        labels_by_department.setdefault(codes.code_of_class(label), []).append(label)

    def sum_scores(_: Column, labels: Column) -> Column:
        return F.least(
            F.lit(1.0),
            array_sum(F.transform(labels, lambda label: F.col("scores")[label])),
        )

    department_scores = F.transform_values(
        constant(labels_by_department, "map<string, array<string>>"), sum_scores
    )
    predictions_df = model.predict(
        build_student_vectors(registrations_df, model.features)
    )
    return predictions_df.select("student_id", "gpa", department_scores.alias("scores"))
