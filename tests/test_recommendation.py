"""Tests for recommendations from saved models and for blending them with questionnaire scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.domain import PROGRAMS
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.prediction import score_students
from cohortwise.operators import blending
from cohortwise.operators.departments import DepartmentCodes
from cohortwise.plans import recommendation
from cohortwise.queries import advice
from cohortwise.queries.definitions import build_sql
from cohortwise.sources.records import read_parquet, read_table, table_path
from tests.support import assert_same_rows, connect_duckdb, table, collect_tuples


def hit_rate(data_dir, predictions):
    """Return prediction accuracy for students enrolled in one of the five programs."""
    enrolled = (
        connect_duckdb(data_dir)
        .sql(build_sql("first_registrations"))
        .select("student_id, lower(student.program.name)")
    )
    assert set(predictions) == {student_id for student_id, _ in enrolled.fetchall()}
    return np.mean(
        [
            predictions[student_id] == PROGRAMS[name]
            for student_id, name in enrolled.fetchall()
            if name in PROGRAMS
        ]
    )


def test_blend_includes_departments_from_both_inputs(spark):
    scores = [
        {"student_id": student_id, "scores": {"CS": 0.6, "AI": 0.4}}
        for student_id in (1, 2)
    ]
    sittings = [
        {"student_id": student_id, "shares": {"CS": 0.25, "IS": 0.75}}
        for student_id in (1, 3)
    ]
    scores = table(spark, "student_id bigint, scores map<string, double>", *scores)
    sittings = table(spark, "student_id bigint, shares map<string, double>", *sittings)
    ranked_df = blending.rank_departments(
        blending.blend(scores, sittings), ["student_id"]
    )
    assert_same_rows(
        collect_tuples(ranked_df, "student_id", "rank", "department", "combined"),
        [
            (1, 1, "CS", 0.425),
            (1, 2, "IS", 0.375),
            (1, 3, "AI", 0.2),
            (2, 1, "CS", 0.6),
            (2, 2, "AI", 0.4),
        ],
    )
    top_departments = blending.get_top_departments(
        blending.blend(scores, sittings, 0.2, 0.8), ["student_id"]
    )
    assert collect_tuples(
        top_departments, "mode", "model_top", "questionnaire_top", "recommended"
    ) == [
        ("combined", "CS", "IS", "IS"),
        ("model_only", "CS", None, "CS"),
    ]


def test_model_predicts_programs_and_answers_only_affect_blended_score(spark, data_dir):
    model_only = (
        advice.recommend_by_model(spark, data_dir)
        .toPandas()
        .sort_values(["student_id", "rank"])
    )
    assert np.allclose(model_only.groupby("student_id")["probability"].sum(), 1)
    assert (model_only.groupby("student_id")["probability"].diff().dropna() <= 0).all()
    assert (
        hit_rate(
            data_dir,
            model_only[model_only["rank"] == 1]
            .set_index("student_id")["department"]
            .to_dict(),
        )
        >= 0.5
    )

    latest_shares = (
        connect_duckdb(data_dir)
        .sql(build_sql("score_questionnaire"))
        .filter("is_latest")
        .select("student_id, department, share")
    )
    expected = model_only.merge(latest_shares.df(), how="left")
    blended = (
        advice.recommend_combined(spark, data_dir)
        .toPandas()
        .merge(expected, on=["student_id", "department"])
    )
    assert len(blended) == len(model_only) and set(blended["mode"]) == {
        "combined",
        "model_only",
    }
    assert (blended["model_probability"] == blended["probability"]).all()
    assert ((blended["mode"] == "model_only") == blended["share"].isna()).all()
    assert np.allclose(
        blended["combined"],
        (blended["probability"] + blended["share"].fillna(blended["probability"])) / 2,
    )


def test_student_scores_depend_only_on_own_grades(spark, small_dir, saved_model):
    model = ProgramModel.load(spark, saved_model)
    codes = DepartmentCodes.of(read_table(spark, small_dir, "rubrics"))
    cohort_df = read_table(spark, small_dir, "registrations")
    expected = score_students(cohort_df, model, codes).orderBy("student_id").first()
    student_df = cohort_df.where(F.col("student_id") == expected["student_id"])
    relabelled_df = student_df.union(student_df).withColumn(
        "student", F.col("student").withField("program.name", F.lit("General"))
    )
    assert score_students(relabelled_df, model, codes).collect() == [expected]


def test_scoring_requires_model_but_not_metadata(spark, odd_dir, saved_model, tmp_path):
    inputs = table_path(odd_dir, "registrations"), table_path(odd_dir, "rubrics")
    with pytest.raises(FileNotFoundError, match="no-model"):
        recommendation.recommend_by_model(
            spark, f"{tmp_path}/no-model", *inputs, f"{tmp_path}/out"
        )
    with pytest.raises(FileNotFoundError, match="forest.json"):
        recommendation.recommend_by_model(
            spark, str(tmp_path), *inputs, f"{tmp_path}/out"
        )
    report = recommendation.recommend_by_model(
        spark, saved_model, *inputs, f"{tmp_path}/out", f"{tmp_path}/none"
    )
    assert (
        report["students"]
        == read_table(spark, odd_dir, "registrations")
        .select("student_id")
        .distinct()
        .count()
    )


def test_end_to_end_pipeline_produces_valid_recommendations(spark, data_dir):
    rows = advice.transcripts_to_recommendations(spark, data_dir).collect()
    assert (
        hit_rate(data_dir, {row["student_id"]: row["model_top"] for row in rows})
        >= 0.45
    )
    for row in rows:
        assert 0 < row["score"] <= 1
        assert (row["mode"] == "model_only") == (row["questionnaire_top"] is None)
        assert row["recommended"] == row["model_top"] or row[
            "questionnaire_top"
        ] not in (None, row["model_top"])


def test_resumed_pipeline_matches_uninterrupted_run(
    spark, small_dir, tmp_path, monkeypatch
):
    table_names = (
        "transcripts",
        "course_catalog",
        "registrations",
        "questionnaire_answers",
        "rubrics",
    )
    inputs = [table_path(small_dir, name) for name in table_names]
    grids = {"RandomForest": {"trees": [10]}}

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("cohortwise.learning.model.fit_sigmoids", raise_interrupted)
        recommendation.train_and_recommend(spark, *inputs, f"{tmp_path}/stopped", grids)
    stages = recommendation.train_and_recommend(
        spark, *inputs, f"{tmp_path}/stopped", grids
    )
    assert [stage["reused"] for stage in stages.values()] == [True, True, False, False]

    recommendation.train_and_recommend(spark, *inputs, f"{tmp_path}/unbroken", grids)
    resumed_df, uninterrupted_df = (
        read_parquet(spark, f"{tmp_path}/{run}/advice/recommendations")
        for run in ("stopped", "unbroken")
    )
    assert collect_tuples(resumed_df) == collect_tuples(uninterrupted_df)
