"""Tests for the Spark ML forest stages, using MLlib's random forest as a baseline."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector

from cohortwise.learning.dataset import Dataset
from cohortwise.learning.ml_stages import ForestClassifier, MacroF1Evaluator
from cohortwise.operators.features import MarkSheet
from cohortwise.sources.records import read_table


def test_macro_f1_includes_classes_present_only_in_predictions(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 2.0), (1.0, 1.0)], ["truth", "prediction"]
    )
    assert MacroF1Evaluator(labelCol="truth").evaluate(df) == pytest.approx(
        (2 / 3 + 1 + 0) / 3
    )


def test_saved_pipeline_f1_is_comparable_to_mllib_random_forest(
    spark, data_dir, tmp_path
):
    dataset = Dataset.of(
        MarkSheet.of(read_table(spark, data_dir, "grade_sheets"))
    ).materialized()
    train_df, holdout_df = (
        dataset.part(*splits).withColumn("features", array_to_vector("features"))
        for splits in (["train"], ["validation", "test"])
    )

    def fit_pipeline(classifier):
        return Pipeline(
            stages=[StringIndexer(inputCol="program", outputCol="label"), classifier]
        ).fit(train_df)

    fit_pipeline(
        ForestClassifier(
            settings={"trees": 100, "max_depth": 8, "class_weight": "none"}
        )
    ).save(f"{tmp_path}/pipeline")
    predictions_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(holdout_df)
    baseline_df = fit_pipeline(
        RandomForestClassifier(numTrees=100, maxDepth=8, seed=1)
    ).transform(holdout_df)
    assert predictions_df.columns == [
        *holdout_df.columns,
        "label",
        "probability",
        "prediction",
    ]
    assert all(
        row["probability"].toArray().argmax() == row["prediction"]
        for row in predictions_df.collect()
    )
    assert (
        MacroF1Evaluator().evaluate(predictions_df)
        >= MacroF1Evaluator().evaluate(baseline_df) - 0.04
    )
