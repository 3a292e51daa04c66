"""Tests for feature selection, classifier selection and the yearly retraining backtest."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.learning.classifiers import build_settings
from cohortwise.learning.dataset import Dataset
from cohortwise.learning.model import ProgramModel
from cohortwise.plans import recommendation, training
from cohortwise.plans.backtest import backtest_retraining
from cohortwise.queries import models
from cohortwise.queries.features import select_model_columns
from cohortwise.sources.records import read_parquet, read_table, table_path, table_paths
from cohortwise.sources.sheets import read_sheet
from tests.support import assert_same_rows, save, collect_tuples

BACKTEST_TABLES = ("registrations", "declarations", "course_catalog", "rubrics")


def test_column_roles_are_inferred_from_values(spark, tmp_path, caplog):
    (tmp_path / "table.csv").write_text(
        "id,A_termWork,gpa,min_gpa,max_total,notes,level,blank,program\n"
        "1,30,2,9, 1e2,7,3,,AI\n"
        "2,,,9,NA,0,Third,null,CS\n"
        "3,15,3,9,50,2,4,,\n"
    )
    report = training.select_columns(
        spark, [f"{tmp_path}/table.csv"], f"{tmp_path}/out"
    )
    assert report == {"labelled_rows": 2, "features": 10, "dropped_columns": ["level"]}
    assert "not features: level" in caplog.text
    features = {
        "A_termWork": (15.0, 2),
        "A_result": (15.0, 2),
        "A_registered": (2 / 3, 2),
        "gpa": (2.5, 3),
    }
    features |= {"max_total": (50.0, 2), "notes": (3.0, 2)}
    features |= dict.fromkeys(("A_grade", "A_points", "A_examWork", "blank"), (0.0, 0))
    non_features = {
        "id": "excluded",
        "min_gpa": "excluded",
        "level": "dropped",
        "program": "label",
    }
    expected = [(name, "feature", *stats) for name, stats in features.items()]
    expected += [(name, role, None, None) for name, role in non_features.items()]
    assert_same_rows(
        collect_tuples(read_parquet(spark, f"{tmp_path}/out/columns")), expected
    )
    matrix = collect_tuples(
        read_sheet(spark, f"{tmp_path}/out/matrix"), "id", "label", "gpa", "max_total"
    )
    assert matrix == [(1, "AI", "2.0", "100.0"), (2, "CS", "2.5", "0.0")]

    training.split_table(spark, [f"{tmp_path}/table.csv"], f"{tmp_path}/splits")
    assert Dataset.load(spark, f"{tmp_path}/splits").sources[6:] == [
        "gpa",
        "grade4TotalCourses",
        "blank",
    ]


def test_column_selection_keeps_totals_and_drops_level_unless_input_is_empty(
    spark, small_dir, empty_dir
):
    roles = dict(
        collect_tuples(select_model_columns(spark, small_dir), "column_name", "role")
    )
    assert {name for name, role in roles.items() if role != "feature"} == {
        "id",
        "min_gpa",
        "program",
        "register_level",
    }
    assert {
        "total",
        "max_total",
        "percentage",
        "CS1104_termWork",
        "CS1104_registered",
    } < set(roles)
    assert ("register_level", "feature", None, 0) in collect_tuples(
        select_model_columns(spark, empty_dir)
    )


def test_classifier_families_are_tuned_and_ranked_by_validation_score(spark, data_dir):
    scores = models.compare_classifier_families(spark, data_dir).toPandas()
    assert len(scores) == 3 * 990 * 5 and np.allclose(
        scores.groupby(["candidate", "id"])["probability"].sum(), 1
    )
    predictions = scores.loc[
        scores.groupby(["candidate", "id"])["probability"].idxmax()
    ]
    held_out = predictions[predictions["split"] != "train"]
    accuracy = (
        (held_out["class_name"] == held_out["program"])
        .groupby(held_out["candidate"])
        .mean()
    )
    assert (
        min(accuracy["logistic"], accuracy["forest"]) >= 0.5
        and accuracy["tree"] >= 0.35
    )
    ranking = (
        scores.groupby("candidate")[["setting", "macro_f1", "rank"]]
        .first()
        .sort_values("rank")
    )
    assert (
        list(ranking["rank"]) == [1, 2, 3]
        and ranking["macro_f1"].is_monotonic_decreasing
    )
    assert ranking["setting"]["logistic"] in (0.001, 0.01, 0.1) and ranking["setting"][
        "tree"
    ] in (4, 8, 12)
    assert ranking["setting"]["forest"] == 400


def test_best_spark_ml_model_is_calibrated_and_scores_cohort(
    spark, small_dir, tmp_path
):
    grids = {
        "first": {"classifier": "NaiveBayes"},
        "pyspark.ml.classification.NaiveBayes": {"smoothing": [1.0]},
    }
    training.split_table(
        spark, [table_path(small_dir, "grade_sheets")], f"{tmp_path}/splits"
    )
    report = training.train_best_model(
        spark, f"{tmp_path}/splits", str(tmp_path), grids
    )
    assert (
        report["best_model_name"] == "first"
        and ProgramModel.load(spark, report["model_path"]).sigmoids
    )
    input_paths = table_paths(small_dir, "registrations", "rubrics")
    scoring_report = recommendation.recommend_by_model(
        spark, report["model_path"], *input_paths, f"{tmp_path}/ranked"
    )
    assert scoring_report["family"] == "NaiveBayes" and scoring_report["students"] > 0


@pytest.mark.parametrize(
    ("family", "message"),
    [("Oracle", "no classifier"), ("LinearSVC", "no probabilities")],
)
def test_unsupported_classifiers_are_rejected(spark, family, message):
    with pytest.raises(ValueError, match=message):
        build_settings(family, {})


def test_backtest_uses_expanding_training_window(spark, data_dir):
    scores = models.backtest_yearly_retraining(spark, data_dir).toPandas()
    by_student = scores.groupby("student_id")["probability"]
    assert set(by_student.size()) == {5} and np.allclose(by_student.sum(), 1)
    predictions = scores.loc[by_student.idxmax()]
    yearly_counts = predictions.groupby("year")["trained_on"].agg(["first", "size"])
    assert list(np.diff(yearly_counts["first"])) == list(yearly_counts["size"][:-1])
    eligible = predictions[predictions["trained_on"] >= 100]
    assert (
        len(eligible) >= 200
        and (eligible["department"] == eligible["actual"]).mean() >= 0.5
    )


def test_backtest_does_not_leak_future_data(spark, small_dir, tmp_path):
    declarations, registrations = (
        read_table(spark, small_dir, name) for name in ("declarations", "registrations")
    )
    report = backtest_retraining(
        spark, *table_paths(small_dir, *BACKTEST_TABLES), f"{tmp_path}/a", {"trees": 8}
    )
    in_last_year = (F.year("declared_at") == report["years"][-1]["year"]) & F.col(
        "student_id"
    ).isin(
        [
            student_id
            for (student_id,) in collect_tuples(
                read_parquet(spark, f"{tmp_path}/a/predictions"), "student_id"
            )
        ]
    )
    future_df = registrations.join(
        declarations.dropna(subset="declared_at"), "student_id"
    ).withColumns(
        {
            "recorded_at": F.col("declared_at"),
            "registration_id": F.col("registration_id") + 10**15,
            "grade": F.lit("F"),
        }
    )
    modified_tables = {
        "declarations": declarations.withColumn(
            "declared_program", F.when(in_last_year, "IT").otherwise(declarations[2])
        ),
        "registrations": registrations.union(registrations).union(
            future_df.select(*registrations.columns)
        ),
    }
    for name in BACKTEST_TABLES:
        if name in modified_tables:
            save(modified_tables[name], tmp_path / f"{name}.parquet")
        else:
            shutil.copy(table_path(small_dir, name), tmp_path)
    backtest_retraining(
        spark,
        *table_paths(str(tmp_path), *BACKTEST_TABLES),
        f"{tmp_path}/b",
        {"trees": 8},
    )
    assert_same_rows(
        *(
            collect_tuples(
                read_parquet(spark, f"{tmp_path}/{run}/predictions").drop("actual")
            )
            for run in "ab"
        )
    )
    assert set(report["years"][0]) == {
        "year",
        "cases",
        "accuracy",
        "macro_f1",
        "log_loss",
        "top2",
        "top3",
    }
