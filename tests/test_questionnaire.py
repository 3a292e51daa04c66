"""Hand-computed test cases for scoring and reliability, and tests for rubric revision."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortwise.learning.rubric_refit import next_version, refit_points
from cohortwise.operators import fit, questionnaire, validity
from cohortwise.operators.departments import DepartmentCodes, encode_declarations
from cohortwise.operators.rubric import ScoringKey, build_points_table
from cohortwise.plans.questionnaire import import_rubric, revise_rubric
from cohortwise.queries.questionnaire import refit_rubric_points
from cohortwise.sources import schemas
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    read_table,
    table_path,
)
from tests.support import save, table, collect_tuples

ANSWER_POINTS = {str(points): [float(points)] for points in (1, 2, 3)}
SINGLE_DEPARTMENT_KEY = ScoringKey(
    {"v1": ["AI"]},
    {"v1": {"Q1": ANSWER_POINTS, "Q2": ANSWER_POINTS, "Q3": ANSWER_POINTS}},
)


def events(spark, *sittings):
    """Build answer events from (student_id, wave, answers) tuples, where the n-th character answers question n."""
    rows = [
        (student, wave, f"Q{n}", answer)
        for student, wave, text in sittings
        for n, answer in enumerate(text, 1)
    ]
    defaults = {"rubric_version": "v1", "answered_at": datetime(2026, 1, 1)}
    columns = ("student_id", "wave", "question_id", "answer_id")
    return table(
        spark,
        schemas.ANSWER,
        *(
            {"event_id": n, **defaults, **dict(zip(columns, row))}
            for n, row in enumerate(rows)
        ),
    )


def test_ties_share_rank_and_zero_points_give_equal_shares(spark):
    key = ScoringKey(
        {"v1": list("ABCDE")}, {"v1": {"Q1": {"a": [45.0, 45.0, 44.0, 30.0, 29.0]}}}
    )
    scored_df = questionnaire.score_events(
        events(spark, (1, 1, "a"), (2, 1, "a"), (2, 1, "?")), key
    )
    assert collect_tuples(
        fit.assign_tiers(scored_df).where("student_id = 1"),
        "rank",
        "tier",
        "percentile",
    ) == [
        (1, "strong", 1),
        (1, "strong", 1),
        (3, "moderate", 1),
        (4, "moderate", 1),
        (5, "lower", 1),
    ]
    assert (
        collect_tuples(
            questionnaire.explode_department_scores(scored_df.where("student_id = 2")),
            "total",
            "share",
        )
        == [(0, 0.2)] * 5
    )


def test_rubric_document_is_imported_and_validated(spark, tmp_path):
    answers = [
        {"id": "a", "scores": {"AI": 3, "MI": 1}},
        {"id": "a", "scores": {"AI": 9}},
        {"id": "b"},
    ]
    document = {
        "metadata": {"departments": ["AI"]},
        "department_codes": {"AI": "Artificial Intelligence"},
        "questions": [{"id": 1, "answers": answers}],
    }
    (tmp_path / "key.json").write_text(json.dumps(document, indent=2))
    reports = [
        import_rubric(spark, f"{tmp_path}/key.json", version, f"{tmp_path}/keys")
        for version in ("v1", "v1", "v2")
    ]
    assert [report["versions"] for report in reports] == [1, 1, 2]
    assert {
        (problem["problem"], problem["department"])
        for problem in reports[0]["problems"]
    } == {
        ("undeclared-department", "MI"),
        ("repeated-answer", None),
    }
    assert collect_tuples(
        build_points_table(read_records(spark, f"{tmp_path}/keys", schemas.RUBRIC))
    )[:2] == [
        ("v1", "1", "a", "AI", 3.0, True, "Artificial Intelligence"),
        ("v1", "1", "a", "MI", 1.0, False, None),
    ]


@pytest.mark.parametrize(
    ("version", "following"),
    [("v3", "v4"), ("v09", "v10"), ("v9", "v9.1"), ("draft", "draft.1")],
)
def test_next_version_sorts_after_current_version(version, following):
    assert next_version(version) == following > version


def test_refit_shifts_points_to_departments_chosen_without_regret(spark):
    key = ScoringKey(
        {"v1": ["AI", "CS"]},
        {"v1": {"Q1": {"a": [0.0, 3.0], "b": [3.0, 0.0], "c": [1.0, 2.0]}}},
    )
    answers = events(
        spark, *((student_id, 1, "ab"[student_id % 2]) for student_id in range(2000))
    )
    outcomes = [
        {
            "student_id": student_id,
            "declared": ("AI", "CS")[student_id // 2 % 2],
            "regret": student_id % 4 in (1, 2),
        }
        for student_id in range(2000)
    ]
    outcomes = table(
        spark,
        "student_id bigint, declared string, satisfaction int, regret boolean",
        *outcomes,
    )
    points = refit_points(questionnaire.get_final_answers(answers, key), outcomes, key)
    assert [
        row[-1] for row in collect_tuples(points, "answer_id", "department", "points")
    ] == [3, 0, 0, 3, 1, 2]


def test_revised_rubric_loads_and_predicts_held_out_declarations(
    spark, data_dir, tmp_path
):
    declarations = read_table(spark, data_dir, "declarations")
    is_train = F.pmod(F.hash("student_id"), F.lit(3)) > 0
    inputs = [
        table_path(data_dir, name) for name in ("questionnaire_answers", "rubrics")
    ]
    report = revise_rubric(
        spark,
        *inputs,
        save(declarations.where(is_train), tmp_path / "seen.parquet"),
        str(tmp_path),
    )
    original_df = read_table(spark, data_dir, "rubrics")
    revised_df = read_records(spark, f"{tmp_path}/rubric", schemas.RUBRIC)
    columns = ("rubric_version", "question_id", "answer_id", "department", "points")
    assert report["points_changed"] > 0
    assert collect_tuples(build_points_table(revised_df), *columns) == collect_tuples(
        read_parquet(spark, f"{tmp_path}/points").where("points > 0"), *columns
    )

    key = ScoringKey.of(original_df.unionByName(revised_df))
    answers = read_table(spark, data_dir, "questionnaire_answers")
    sittings = questionnaire.keep_latest(
        questionnaire.get_final_answers(answers, key), key
    )
    rescored_df = questionnaire.score_sittings(
        sittings.withColumn("rubric_version", F.explode(F.lit(["v3", "v4"]))), key
    )
    rates = validity.compute_agreement_rates(
        rescored_df,
        encode_declarations(
            declarations.where(~is_train), DepartmentCodes.of(original_df)
        ),
    )
    rates = dict(
        collect_tuples(rates.where("outcome = 'declared'"), "rubric_version", "rate")
    )
    assert rates["v4"] >= 0.6 and rates["v4"] >= rates["v3"] - 0.03


def test_refit_handles_edge_case_rubrics(spark, odd_dir):
    points = refit_rubric_points(spark, odd_dir).toPandas()
    assert not points.duplicated(["question_id", "answer_id", "department"]).any()
    assert points["points"].between(0, 3).all()
