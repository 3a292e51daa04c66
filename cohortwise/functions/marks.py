"""Conversion of an attempt's raw marks to numeric features. Training and scoring share these rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.domain import GRADE_SCALE, MARKS
from cohortwise.functions.columns import constant, null_to_zero
from cohortwise.functions.text import strip_field

MARK_COLUMNS = tuple(mark.lower() for mark in MARKS)
NUMERIC_MARKS = MARK_COLUMNS[1:]


def impute_marks(
    grade: Column, points: Column, termwork: Column, examwork: Column, result: Column
) -> dict[str, Column]:
    """Return the five marks as non-null numeric columns.

    The grade is ordinal-encoded, missing points are imputed from the grade, a missing result is term work
    plus exam work, and any remaining nulls become zero.
    """
    scale = {
        name: {"ordinal": ordinal, "points": value}
        for name, (ordinal, value) in GRADE_SCALE.items()
    }
    grade_entry = F.try_element_at(
        constant(scale, "map<string, struct<ordinal: int, points: double>>"),
        strip_field(grade),
    )
    termwork = null_to_zero(termwork)
    examwork = null_to_zero(examwork)
    return {
        "grade": null_to_zero(grade_entry["ordinal"]),
        "points": F.coalesce(points, grade_entry["points"], F.lit(0.0)),
        "termwork": termwork,
        "examwork": examwork,
        "result": F.coalesce(result, termwork + examwork),
    }


def is_marked(attempt: Column) -> Column:
    """Check whether an attempt struct has a non-empty grade or any numeric mark. Never returns null."""
    has_numeric_mark = F.coalesce(
        *(attempt[mark] for mark in NUMERIC_MARKS)
    ).isNotNull()
    return has_numeric_mark | (F.coalesce(attempt["grade"], F.lit("")) != "")
