"""Queries that evaluate logged model predictions against students' declared departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.learning.calibration import recalibrate
from cohortwise.operators import evaluation
from cohortwise.operators.departments import SCORE_KEY, standardize_scores
from cohortwise.plans.monitoring import SIGMOID_KEYS, fit_calibration
from cohortwise.queries.warehouse import Warehouse
from cohortwise.session import new_work_dir
from cohortwise.sources.records import read_parquet, table_paths


def match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one evaluated prediction per model and student with a declared department."""
    return _cases(spark, data_dir).drop("cohort")


def evaluate_and_rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1, log loss and top-k accuracy for each model, and rank the models."""
    registry_df = Warehouse(spark, data_dir).table("model_registry")
    return evaluation.rank_models(
        evaluation.compute_model_metrics(_cases(spark, data_dir)), registry_df
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with macro and weighted averages."""
    return evaluation.build_classification_report(_cases(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the department confusion matrix for each model and cohort."""
    return evaluation.compute_confusion_matrix(_cases(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's reliability curve, comparing predicted confidence with observed accuracy."""
    return evaluation.compute_reliability_curve(_cases(spark, data_dir))


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one sigmoid calibrator per model and department."""
    output_dir = new_work_dir(spark, "sigmoids")
    fit_calibration(
        spark,
        *table_paths(data_dir, "model_scores", "declarations", "rubrics"),
        output_dir,
    )
    return read_parquet(spark, output_dir).drop("converged")


def apply_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate all logged probabilities, including those of students who have not declared yet."""
    warehouse = Warehouse(spark, data_dir)
    scores_df = standardize_scores(warehouse.table("model_scores"), warehouse.codes)
    return recalibrate(
        scores_df.drop("labels"),
        fit_sigmoid_calibration(spark, data_dir),
        SIGMOID_KEYS,
        SCORE_KEY,
    )


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return evaluation.evaluate_predictions(
        evaluation.join_declared_labels(
            warehouse.logged_scores(), warehouse.declarations()
        )
    )
