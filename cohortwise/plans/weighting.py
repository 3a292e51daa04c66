"""Job that measures the effect of balanced class weights on minority classes (the small programs)."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.functions.columns import constant
from cohortwise.learning.classifiers import (
    CLASS_WEIGHT_MODES,
    compute_class_weights,
    build_settings,
)
from cohortwise.learning.dataset import Dataset
from cohortwise.learning.model import ProgramModel
from cohortwise.operators import evaluation
from cohortwise.plans.stages import Report, reported
from cohortwise.plans.training import evaluate_model
from cohortwise.sources import versions
from cohortwise.sources.records import write_parquet

WEIGHTING_CANDIDATES = {
    "logistic": {
        "classifier": "LogisticRegression",
        "family": "multinomial",
        "regParam": 0.01,
    },
    "tree": {"classifier": "DecisionTreeClassifier", "maxBins": 128, "maxDepth": 8},
}


def compare_weightings(
    spark: SparkSession,
    splits: str,
    output: str,
    candidates: dict | None = None,
    seed: int = SEED,
) -> Report:
    """Fit each candidate on the train split with and without balanced class weights, and evaluate it on held-out rows.

    Each candidate specifies parameters and, under ``classifier``, a forest or a Spark ML class that supports weights.
    Writes the ``models``, all ``predictions`` with each row's training weight and per-class recall, and the
    ``comparison`` of accuracy and macro F1, which is also returned as the report.
    """
    settings_by_variant = {}
    for name, candidate in (candidates or WEIGHTING_CANDIDATES).items():
        parameters = {
            key: value for key, value in candidate.items() if key != "classifier"
        }
        settings = build_settings(candidate.get("classifier", name), parameters, seed)
        settings_by_variant |= {
            (name, weighting): replace(settings, class_weight=weighting)
            for weighting in CLASS_WEIGHT_MODES
        }

    dataset = Dataset.load(spark, splits)
    training_set = dataset.training_set("train", seed=seed)
    results = []
    prediction_dfs = []
    for (name, weighting), settings in settings_by_variant.items():
        model = ProgramModel.train(
            training_set,
            dataset.sources,
            settings,
            f"{output}/models/{name}-{weighting}",
        )
        results.append(
            {
                "candidate": name,
                "weighting": weighting,
                **_compute_holdout_metrics(model, dataset),
            }
        )
        class_weights = compute_class_weights(
            training_set.counts.sum(axis=0), weighting
        )
        prediction_dfs.append(
            _build_predictions(model, dataset, class_weights, results[-1])
        )
    write_parquet(reduce(DataFrame.union, prediction_dfs), f"{output}/predictions")
    report = reported("compare_weightings", models=results)
    versions.write_document(spark, f"{output}/comparison", report)
    return report


def _compute_holdout_metrics(model: ProgramModel, dataset: Dataset) -> dict:
    class_metrics = sorted(
        evaluation.compute_class_metrics(
            evaluate_model(model, dataset.part("validation", "test"))
        ).collect()
    )
    total_support = sum(row["support"] for row in class_metrics)
    return {
        "accuracy": (
            sum(row["hits"] for row in class_metrics) / total_support
            if total_support
            else None
        ),
        "macro_f1": (
            sum(row["f1"] for row in class_metrics) / len(class_metrics)
            if total_support
            else None
        ),
        "recall": {
            row["class_name"]: row["recall"] for row in class_metrics if row["support"]
        },
    }


def _build_predictions(
    model: ProgramModel, dataset: Dataset, class_weights: list[float], result: dict
) -> DataFrame:
    scored_df = model.predict(dataset.rows).select(
        "*", F.explode_outer("scores").alias("class_name", "probability")
    )
    return scored_df.select(
        *(F.lit(result[name]).alias(name) for name in ("candidate", "weighting")),
        *("id", "class_name", "program", "split"),
        F.when(
            F.col("split") == "train",
            constant(class_weights, "array<double>")[F.col("label")],
        ).alias("weight"),
        "probability",
        F.try_element_at(
            constant(result["recall"], "map<string, double>"), "class_name"
        ).alias("recall"),
    )
