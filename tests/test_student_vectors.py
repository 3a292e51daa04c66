"""Tests for shuffle behavior when building feature vectors from registrations."""

from __future__ import annotations

from cohortwise.operators.scoring_features import build_student_vectors
from cohortwise.sources import schemas
from tests.support import executed_plans, get_shuffled_columns, table, collect_tuples


def test_course_lists_are_built_only_after_final_shuffle(spark):
    rows = [
        {
            "registration_id": n,
            "student_id": n % 2,
            "course": {"code": f"CS{n % 3}"},
            "result": float(n),
        }
        for n in range(60)
    ]
    with executed_plans(spark) as plans:
        vectors = collect_tuples(
            build_student_vectors(
                table(spark, schemas.REGISTRATION, *rows), ["CS0_result", "CS1_result"]
            )
        )
    assert vectors == [(0, None, [54, 58]), (1, None, [57, 55])]
    assert "partial_max_by" in "".join(plans)
    assert "marks" in get_shuffled_columns(plans) and "buf" not in get_shuffled_columns(
        plans
    )
