"""Refitting of the questionnaire's scoring key from the outcomes of the students who answered it."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.domain import MAX_ANSWER_POINTS
from cohortwise.functions.columns import clamp, constant, null_to_zero
from cohortwise.functions.statistics import COMPARISON_DECIMALS
from cohortwise.operators.rubric import ScoringKey, deduplicate_by_field
from cohortwise.session import collect_bounded, create_small_df

PRIOR_STUDENTS = 25.0
POINT_STEP = 0.5

_POINT_KEY_COLUMNS = ["question_id", "answer_id", "department"]
_NEUTRAL_SATISFACTION = 3
_REGRET_WEIGHT = 0.25


def next_version(version: str) -> str:
    """Increment a version, e.g. ``v3`` to ``v4``. The result always sorts later, as the latest version must."""
    incremented = re.sub(
        r"\d+$", lambda match: f"{int(match[0]) + 1:0{len(match[0])}d}", version
    )
    return incremented if incremented > version else f"{version}.1"


def refit_points(
    submissions_df: DataFrame,
    declarations_df: DataFrame,
    key: ScoringKey,
    prior_students: float = PRIOR_STUDENTS,
) -> DataFrame:
    """Compute revised ``points`` for every answer and department of the latest rubric version.

    ``submissions_df`` holds each student's final answers; question and answer IDs are stable across versions.
    An answer's ``evidence`` for a department is the log-likelihood ratio of that department's satisfied students
    giving it, relative to the department least likely to. Like points, evidence is additive over questions.
    It is scaled so that an average answer gives its top department full points. ``old_points`` acts as a prior
    with the weight of ``prior_students`` students, so rarely given answers hardly change.
    """
    if not key.versions:
        raise ValueError("There is no rubric to revise.")
    latest_version = key.versions[-1]
    counts_df = _count_answers(
        submissions_df,
        declarations_df.filter(F.col("declared").isin(key.departments[latest_version])),
        key,
    )
    entries_df = (
        _get_current_points(submissions_df.sparkSession, key, latest_version)
        .join(counts_df, _POINT_KEY_COLUMNS, "left")
        .fillna(0)
    )

    # The unpartitioned window is safe: there is one row per scoring key entry, and the key's size has been checked.
    question_department_window = Window.partitionBy("question_id", "department")
    answer_window = Window.partitionBy("question_id", "answer_id")
    global_window = Window.partitionBy()
    weight = F.col("weight")
    log_likelihood = F.col("likelihood")
    evidence_df = (
        entries_df.withColumn(
            "likelihood",
            F.log((weight + 1) / F.sum(weight + 1).over(question_department_window)),
        )
        .withColumn(
            "evidence", log_likelihood - F.min(log_likelihood).over(answer_window)
        )
        .withColumns(
            {
                "best_evidence": F.max("evidence").over(answer_window),
                "support": F.sum(weight).over(answer_window),
            }
        )
    )
    mean_best_evidence = F.try_divide(
        F.sum(F.col("best_evidence") * weight).over(global_window),
        F.sum(weight).over(global_window),
    )
    fitted_points = MAX_ANSWER_POINTS * clamp(
        null_to_zero(F.try_divide("evidence", mean_best_evidence)), 0, 1
    )
    data_weight = null_to_zero(
        F.try_divide("support", F.col("support") + prior_students)
    )
    blended_points = clamp(
        data_weight * fitted_points + (1 - data_weight) * F.col("old_points"),
        0,
        MAX_ANSWER_POINTS,
    )
    return evidence_df.select(
        F.lit(next_version(latest_version)).alias("rubric_version"),
        *_POINT_KEY_COLUMNS,
        "students",
        F.round("evidence", COMPARISON_DECIMALS).alias("evidence"),
        "old_points",
        (F.round(blended_points / POINT_STEP) * POINT_STEP).alias("points"),
    )


def build_revised_rubric(
    points_df: DataFrame, rubrics_df: DataFrame, base_version: str
) -> DataFrame:
    """Build the next version's rubric row from the text of ``base_version`` and the output of ``refit_points``."""
    scores: dict[str, dict[str, list]] = {}
    entries = collect_bounded(
        points_df.filter(F.col("points") != 0).select(*_POINT_KEY_COLUMNS, "points"),
        "keyEntries",
    )
    for question_id, answer_id, department, points in sorted(entries):
        scores.setdefault(question_id, {}).setdefault(answer_id, []).append(
            {"department": department, "points": points}
        )
    lookup = constant(
        scores,
        "map<string, map<string, array<struct<department: string, points: double>>>>",
    )

    def update_scores(question: Column) -> Column:
        answers = deduplicate_by_field(question["answers"], "id")
        answer_scores = lookup[question["id"]]
        return question.withField(
            "answers",
            F.transform(
                answers,
                lambda answer: answer.withField("scores", answer_scores[answer["id"]]),
            ),
        )

    return rubrics_df.filter(F.col("rubric_version") == base_version).withColumns(
        {
            "rubric_version": F.lit(next_version(base_version)),
            "questions": F.transform(
                deduplicate_by_field(F.col("questions"), "id"), update_scores
            ),
        }
    )


def _get_current_points(
    spark: SparkSession, key: ScoringKey, version: str
) -> DataFrame:
    entries = (
        {
            "question_id": question_id,
            "answer_id": answer_id,
            "department": department,
            "old_points": old_points,
        }
        for question_id, answers in key.points[version].items()
        for answer_id, points in answers.items()
        for department, old_points in zip(key.departments[version], points)
    )
    return create_small_df(
        spark,
        entries,
        "question_id string, answer_id string, department string, old_points double",
    )


def _count_answers(
    submissions_df: DataFrame, declarations_df: DataFrame, key: ScoringKey
) -> DataFrame:
    """Count students and sum their ``weight`` per answer and declared department.

    A student's weight ranges from 0 (dissatisfied) to 1 (satisfied) and is reduced if they regret their choice.
    """
    satisfaction = clamp(F.coalesce("satisfaction", F.lit(_NEUTRAL_SATISFACTION)), 1, 5)
    weight = (
        (satisfaction - 1) / 4 * F.when(F.col("regret"), _REGRET_WEIGHT).otherwise(1)
    )
    outcomes_df = declarations_df.select(
        "student_id", F.col("declared").alias("department"), weight.alias("weight")
    )
    answers = F.map_from_arrays(constant(key.question_ids, "array<string>"), "answers")
    return (
        submissions_df.join(outcomes_df, "student_id")
        .select(
            "department", "weight", F.explode(answers).alias("question_id", "answer_id")
        )
        .groupBy(*_POINT_KEY_COLUMNS)
        .agg(F.count("*").alias("students"), F.sum("weight").alias("weight"))
    )
