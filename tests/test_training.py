"""Tests for feature selection, training, hyperparameter search and model comparison, evaluated on held-out rows."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.learning.dataset import Dataset
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.search import FOREST_GRIDS, sample_settings
from cohortwise.learning.selection import FeatureSelectionConfig, select
from cohortwise.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSettings
from cohortwise.learning.training_set import TASK_SIZE_SETTING, TrainingSet
from cohortwise.plans import training
from cohortwise.queries import models
from cohortwise.session import session_settings
from cohortwise.sources import versions
from cohortwise.sources.records import read_parquet, read_table, table_path
from tests.support import (
    assert_same_rows,
    executed_plans,
    save,
    get_shuffled_columns,
    table,
    collect_tuples,
)

SMALL_GRIDS = {
    family: {"trees": [15], "max_depth": [2, 8]}
    for family in (RANDOM_FOREST, EXTRA_TREES)
}


@pytest.mark.parametrize(
    "query",
    [models.train_random_forest, models.train_extra_trees, models.calibrate_forest],
)
def test_forests_predict_held_out_students(spark, data_dir, query):
    scores_pdf = query(spark, data_dir).toPandas()
    assert (
        len(scores_pdf)
        == scores_pdf["id"].nunique() * scores_pdf["program"].nunique()
        == 990 * 5
    )
    for column in scores_pdf.filter(like="probability"):
        assert scores_pdf[column].between(0, 1).all()
        assert np.allclose(
            scores_pdf.groupby("id")[column].sum(), 1, rtol=0, atol=1e-12
        )
    test_pdf = scores_pdf[scores_pdf["split"] == "test"]
    predictions_pdf = test_pdf.loc[test_pdf.groupby("id")["probability"].idxmax()]
    assert (predictions_pdf["class_name"] == predictions_pdf["program"]).mean() >= 0.5
    assert (
        -np.log(
            test_pdf.loc[test_pdf["class_name"] == test_pdf["program"], "probability"]
        ).mean()
        < 1.3
    )


def test_rare_and_absent_classes_still_get_probabilities(spark, odd_dir, tmp_path):
    assert np.allclose(
        models.calibrate_forest(spark, odd_dir)
        .toPandas()
        .groupby("id")["probability"]
        .sum(),
        1,
    )

    rows = [
        {"id": i, "program": "ac"[i % 2], "features": [i % 2 + 0.0]} for i in range(8)
    ]
    df = table(spark, "id bigint, program string, features array<double>", *rows)
    model = ProgramModel.train(
        TrainingSet.of(df, "abc", 1),
        ["gpa"],
        ForestSettings(EXTRA_TREES, 5),
        str(tmp_path),
    )
    assert model.predict(df.where("id = 1")).first()["scores"] == {
        "a": 0,
        "b": 0,
        "c": 1,
    }


def test_task_size_changes_execution_plan_but_not_predictions(
    spark, small_dir, tmp_path
):
    training.split_table(
        spark, [table_path(small_dir, "grade_sheets")], f"{tmp_path}/splits"
    )
    settings = {"trees": 3, "max_depth": 4}
    df = Dataset.load(spark, f"{tmp_path}/splits").rows
    for task_size in ("128", "0.02"):
        with session_settings(spark, {TASK_SIZE_SETTING: task_size}), executed_plans(
            spark
        ) as plans:
            training.train_model(
                spark,
                f"{tmp_path}/splits",
                f"{tmp_path}/{task_size}",
                settings,
                calibrate=True,
            )
        assert ("features" in get_shuffled_columns(plans)) == (task_size == "128")
    large_task_model, small_task_model = (
        ProgramModel.load(spark, f"{tmp_path}/{task_size}")
        for task_size in ("128", "0.02")
    )
    assert (
        large_task_model.predict(df).orderBy("id").collect()
        == small_task_model.predict(df).orderBy("id").collect()
    )


def test_random_labels_cannot_be_learned(spark, data_dir, tmp_path):
    sheets_df = read_table(spark, data_dir, "grade_sheets").withColumn(
        "program", F.pmod(F.hash("id"), F.lit(4)).cast("string")
    )
    training.split_table(
        spark, [save(sheets_df, tmp_path / "sheets.parquet")], f"{tmp_path}/splits"
    )
    training.train_model(
        spark, f"{tmp_path}/splits", f"{tmp_path}/model", {"trees": 40}
    )
    model = ProgramModel.load(spark, f"{tmp_path}/model")
    dataset = Dataset.load(spark, f"{tmp_path}/splits")
    predictions = training.evaluate_model(model, dataset.part("test")).collect()
    assert np.mean([row["predicted"] == row["actual"] for row in predictions]) < 0.36


@pytest.mark.parametrize(("strong", "selected"), [(39, 120), (40, 40), (130, 120)])
def test_selection_falls_back_to_full_ranking_with_too_few_important_features(
    strong, selected
):
    importances = {
        f"f{i:03d}": 2.0 if i < strong else 1.0 for i in reversed(range(157))
    }
    assert (
        select(importances, FeatureSelectionConfig()) == sorted(importances)[:selected]
    )


def test_selection_prefers_marks_to_registration_flags(spark, data_dir):
    features_pdf = (
        models.preprocess_and_select_features(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        len(features_pdf) == 157
        and (features_pdf["kept"] == (features_pdf["variance"] > 0.001)).all()
    )
    assert (
        features_pdf["importance"].notna() == features_pdf["kept"]
    ).all() and not features_pdf["kept"].all()
    importances = features_pdf["importance"].dropna()
    assert importances.sum() == pytest.approx(1)
    assert (
        importances.filter(like="_result").mean()
        >= 2 * importances.filter(like="_registered").mean()
    )
    assert list(features_pdf["selected_rank"].dropna().sort_values().index) == select(
        importances.to_dict(), FeatureSelectionConfig()
    )


def test_held_out_marks_do_not_affect_feature_selection(spark, small_dir, tmp_path):
    report = training.select_features(
        spark,
        ["absent.csv", table_path(small_dir, "grade_sheets")],
        f"{tmp_path}/a",
        trees=20,
    )
    dataset = Dataset.load(spark, f"{tmp_path}/a/splits")
    assert (
        report["labelled_rows"]
        == dataset.rows.count()
        == 100 - report["unlabelled_rows"]
    )
    assert (
        report["features_selected"]
        == len(dataset.names)
        == len(dataset.rows.first()["features"])
    )

    is_held_out = F.col("id").isin(
        [row["id"] for row in dataset.part("validation", "test").collect()]
    )
    sheets_df = read_table(spark, small_dir, "grade_sheets")
    modified_columns = {
        name: F.when(is_held_out, "99").otherwise(sheets_df[name])
        for name in sheets_df.columns
        if name.endswith("_result")
    }
    training.select_features(
        spark,
        [save(sheets_df.withColumns(modified_columns), tmp_path / "b.parquet")],
        f"{tmp_path}/b",
        trees=20,
    )
    assert_same_rows(
        *(
            collect_tuples(read_parquet(spark, f"{tmp_path}/{run}/selection"))
            for run in "ab"
        )
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("id,gpa\n1,3\n", "no program column"),
        ("id,gpa,program\n1,3,a\n2,3,b\n3,3,a\n4,3,b\n", "No feature"),
    ],
)
def test_invalid_tables_raise_descriptive_errors(spark, tmp_path, content, message):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        training.select_features(
            spark, [str(tmp_path / "table.csv")], str(tmp_path / "out")
        )


def test_sampled_settings_are_distinct_reproducible_grid_points():
    grid = FOREST_GRIDS[RANDOM_FOREST]
    samples = sample_settings(RANDOM_FOREST, grid, 200)
    assert len(set(samples)) == 200 and samples == sample_settings(
        RANDOM_FOREST, grid, 200
    )
    assert {
        name: {getattr(settings, name) for settings in samples} for name in grid
    } == {name: set(grid[name]) for name in grid}


def test_random_search_flags_best_trial_per_family(spark, data_dir):
    trials_pdf = models.random_search(spark, data_dir).toPandas()
    assert set(trials_pdf["family"]) == set(FOREST_GRIDS) and set(
        trials_pdf["folds"]
    ) == {4}
    for _, family_pdf in trials_pdf.groupby("family"):
        assert list(family_pdf["draw"]) == [1, 2, 3]
        assert list(family_pdf.index[family_pdf["best"]]) == [
            family_pdf["mean_macro_f1"].idxmax()
        ]
        assert family_pdf["mean_macro_f1"].max() >= 0.4


def test_best_family_is_calibrated_and_evaluated_on_test_split(spark, data_dir):
    *candidates, final = models.train_and_compare_models(spark, data_dir).collect()
    best = max(
        candidates, key=lambda row: (row["macro_f1"], row["accuracy"], -row["log_loss"])
    )
    assert [(row["entry"], row["cases"]) for row in (*candidates, final)] == [
        (RANDOM_FOREST, 149),
        (EXTRA_TREES, 149),
        ("final", 198),
    ]
    assert (final["family"], json.loads(final["params"])) == (
        best["family"],
        json.loads(best["params"]),
    )
    assert (
        0.5 <= final["accuracy"] <= final["top2"] <= final["top3"]
        and final["log_loss"] < 1.3
    )


def test_model_selection_ignores_test_split_and_saves_metadata(
    spark, small_dir, tmp_path
):
    training.split_table(
        spark, [table_path(small_dir, "grade_sheets")], f"{tmp_path}/a"
    )
    dataset = Dataset.load(spark, f"{tmp_path}/a")
    corrupted_features = F.when(
        F.col("split") == "test", F.reverse("features")
    ).otherwise(F.col("features"))
    Dataset(
        dataset.rows.withColumn("features", corrupted_features),
        dataset.features,
        dataset.sizes,
    ).save(f"{tmp_path}/b")
    baseline_report, corrupted_report = (
        training.train_best_model(
            spark, f"{tmp_path}/{run}", f"{tmp_path}/{run}2", SMALL_GRIDS
        )
        for run in "ab"
    )

    assert versions.read_document(spark, f"{tmp_path}/a2/metadata") == baseline_report
    assert {row["class_name"] for row in baseline_report["test_report"]} >= {
        "macro avg",
        "Computer Science",
    }
    assert all(
        candidate["search_seconds"] > 0
        for candidate in baseline_report["candidates"].values()
    )
    assert baseline_report["test_metrics"] != corrupted_report["test_metrics"]
    predictions = [
        ProgramModel.load(spark, report["model_path"])
        .predict(dataset.rows)
        .orderBy("id")
        .collect()
        for report in (baseline_report, corrupted_report)
    ]
    assert predictions[0] == predictions[1]


def test_later_courses_cause_label_leakage(spark, data_dir):
    all_courses, early_courses = models.compare_course_sets(spark, data_dir).collect()
    assert (
        all_courses["feature_count"] > early_courses["feature_count"]
        and early_courses["feature_count"] % 6 == 1
    )
    assert (all_courses["students"], all_courses["cases"]) == (
        early_courses["students"],
        -(-early_courses["students"] // 5),
    )
    assert (
        all_courses["accuracy"] >= 0.8
        and all_courses["accuracy"] > early_courses["accuracy"] >= 0.4
    )
