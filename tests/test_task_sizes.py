"""Tests that the task count scales with the number of registrations, keeping task size bounded."""

from __future__ import annotations

import pytest

from cohortwise.operators import registrations, transcripts
from cohortwise.operators.keyed import TASK_ROWS_SETTING
from cohortwise.session import session_settings
from cohortwise.sources import schemas
from tests.support import table, task_metrics

OPERATORS = [
    (registrations.flatten, 3000),
    (transcripts.nest, 1000),
    (registrations.audit_retakes, 3),
]


@pytest.mark.parametrize(("operator", "results"), OPERATORS)
def test_shuffle_records_per_task_stay_near_configured_target(
    spark, tmp_path, operator, results
):
    rows = [
        {"registration_id": n, "student_id": n // 3, "course": {"code": f"CS{n % 3}"}}
        for n in range(3000)
    ]
    duplicated_df = table(spark, schemas.REGISTRATION, *rows, *rows)
    with session_settings(spark, {TASK_ROWS_SETTING: "300"}), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        assert len(operator(duplicated_df).collect()) == results
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 500
    )
