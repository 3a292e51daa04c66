"""Feature selection, model training, hyperparameter search and calibration."""

from __future__ import annotations

import json
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.learning.dataset import FINAL_FIT_SPLITS, Dataset
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.search import CANDIDATE_GRIDS
from cohortwise.learning.selection import REPORT_SCHEMA
from cohortwise.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSettings
from cohortwise.operators.evaluation import METRICS
from cohortwise.plans import training
from cohortwise.plans.backtest import backtest_retraining
from cohortwise.plans.weighting import compare_weightings
from cohortwise.session import create_small_df, new_work_dir
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    table_path,
    table_paths,
)


def preprocess_and_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the splits with the selected features and return each feature's variance, importance and rank."""
    output_dir = new_work_dir(spark, "selection")
    training.select_features(spark, [table_path(data_dir, "grade_sheets")], output_dir)
    return read_records(spark, f"{output_dir}/selection", REPORT_SCHEMA)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a class-balanced, 300-tree random forest and return class probabilities per student."""
    return _predict_probabilities(
        spark, data_dir, ForestSettings(RANDOM_FOREST, trees=300)
    ).drop("raw_probability")


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a 400-tree extra-trees model and return class probabilities per student."""
    return _predict_probabilities(
        spark, data_dir, ForestSettings(EXTRA_TREES, trees=400)
    ).drop("raw_probability")


def calibrate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's class probabilities before and after cross-validated sigmoid calibration."""
    return _predict_probabilities(
        spark, data_dir, ForestSettings(RANDOM_FOREST, trees=300), calibrate=True
    )


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three random search trials per forest family and return their parameters and cross-validated macro F1."""
    output_dir = new_work_dir(spark, "search")
    training.split_table(
        spark, [table_path(data_dir, "grade_sheets")], f"{output_dir}/splits"
    )
    report = training.tune_families(
        spark, f"{output_dir}/splits", f"{output_dir}/models"
    )
    trials = [
        {"family": family, "folds": report["folds"], **trial}
        for family, search_result in report["families"].items()
        for trial in search_result["trials"]
    ]
    schema = """
        family string, draw int, trees int, max_depth int, min_split int, min_leaf int,
        max_features string, class_weight string, folds int, mean_macro_f1 double, best boolean"""
    return create_small_df(spark, trials, schema)


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for both tuned model families and test metrics for the calibrated best model."""
    output_dir = new_work_dir(spark, "comparison")
    training.select_features(
        spark, [table_path(data_dir, "grade_sheets")], f"{output_dir}/features"
    )
    report = training.train_best_model(
        spark, f"{output_dir}/features/splits", f"{output_dir}/training"
    )

    def build_metrics_row(name: str, split: str, family: str, metrics: dict) -> dict:
        params = json.dumps(report["candidates"][family]["params"])
        feature_count = report["selected_features_count"]
        return {
            "entry": name,
            "split": split,
            "family": family,
            "params": params,
            "feature_count": feature_count,
            **metrics,
        }

    rows = [
        build_metrics_row(name, "validation", name, result["validation_metrics"])
        for name, result in report["candidates"].items()
    ]
    rows.append(
        build_metrics_row(
            "final", "test", report["best_model_name"], report["test_metrics"]
        )
    )
    schema = "entry string, split string, family string, params string, cases bigint, feature_count int"
    return create_small_df(
        spark, rows, schema + "".join(f", {metric} double" for metric in METRICS)
    )


def compare_classifier_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and rank a logistic regression, decision tree and forest, and return their probabilities per student."""
    output_dir = new_work_dir(spark, "families")
    training.split_table(
        spark, [table_path(data_dir, "grade_sheets")], f"{output_dir}/splits"
    )
    report = training.compare_families(spark, f"{output_dir}/splits", output_dir)
    dataset = Dataset.load(spark, f"{output_dir}/splits")

    def score_candidate(name: str, result: dict) -> DataFrame:
        *_, param_name = CANDIDATE_GRIDS[name]
        predictions_df = ProgramModel.load(
            spark, f"{output_dir}/candidates/{name}"
        ).predict(dataset.rows)
        return _explode_class_scores(predictions_df).select(
            F.lit(name).alias("candidate"),
            *("id", "class_name", "program", "split", "probability"),
            F.lit(float(result["params"][param_name])).alias("setting"),
            F.lit(result["validation_metrics"]["macro_f1"]).alias("macro_f1"),
            F.lit(result["rank"]).alias("rank"),
        )

    return reduce(
        DataFrame.union, starmap(score_candidate, report["candidates"].items())
    )


def compare_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student with a logistic regression and a decision tree, with and without balanced class weights."""
    output_dir = new_work_dir(spark, "weightings")
    training.split_table(
        spark, [table_path(data_dir, "grade_sheets")], f"{output_dir}/splits"
    )
    compare_weightings(spark, f"{output_dir}/splits", output_dir)
    return read_parquet(spark, f"{output_dir}/predictions")


def backtest_yearly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forest retrained yearly, scoring each student on the grades they had before declaring."""
    output_dir = new_work_dir(spark, "backtest")
    input_paths = table_paths(
        data_dir, "registrations", "declarations", "course_catalog", "rubrics"
    )
    backtest_retraining(spark, *input_paths, output_dir)
    return read_parquet(spark, f"{output_dir}/predictions")


def compare_course_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy on all courses and on leakage-free courses to measure leakage from later courses."""
    input_paths = table_paths(data_dir, "transcripts", "course_catalog")
    report = training.measure_leakage(
        spark, *input_paths, new_work_dir(spark, "course-sets")
    )
    schema = "course_set string, feature_count int, students bigint, cases bigint, accuracy double, macro_f1 double"
    return create_small_df(
        spark,
        ({"course_set": name, **result} for name, result in report.items()),
        schema,
    )


def _predict_probabilities(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings,
    calibrate: bool = False,
) -> DataFrame:
    dataset = Dataset.of(
        training.read_labelled_sheet(spark, [table_path(data_dir, "grade_sheets")])
    ).materialized()
    training_set = dataset.training_set(*(FINAL_FIT_SPLITS if calibrate else ["train"]))
    model = ProgramModel.train(
        training_set, dataset.sources, settings, new_work_dir(spark, "model"), calibrate
    )
    raw_probability = F.col("raw_scores")[F.col("class_name")].alias("raw_probability")
    return _explode_class_scores(model.predict(dataset.rows)).select(
        "id", "class_name", "program", "split", raw_probability, "probability"
    )


def _explode_class_scores(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(
        "*", F.explode_outer("scores").alias("class_name", "probability")
    )
