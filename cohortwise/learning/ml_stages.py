"""Spark ML wrappers for the forests and macro F1, for use in pipelines and comparison with MLlib's classifiers."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.statistics import top_entry
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.training_set import TrainingSet
from cohortwise.operators import evaluation
from cohortwise.session import new_work_dir
from cohortwise.sources import versions


class _PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take their params as keyword arguments and persist only those params."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class ForestClassifier(
    _PersistableStage,
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
):
    """Fits a random forest or extremely randomized trees to feature vectors and 0-based label indices."""

    idCol = Param(
        Params._dummy(),
        "idCol",
        "a distinct integer per row, which seeds its draws",
        TypeConverters.toString,
    )
    settings = Param(Params._dummy(), "settings", "fields of ForestSettings, as a dict")
    calibrate = Param(
        Params._dummy(),
        "calibrate",
        "whether to fit sigmoids by folds",
        TypeConverters.toBoolean,
    )
    treesPath = Param(
        Params._dummy(),
        "treesPath",
        "where to keep the trees; by default in the shared folder",
    )

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(
            idCol="id",
            settings=asdict(ForestSettings()),
            calibrate=False,
            treesPath=None,
        )

    def _fit(self, dataset: DataFrame) -> ForestClassificationModel:
        settings = ForestSettings(**self.getOrDefault(self.settings))
        label = F.col(self.getLabelCol()).cast("int")
        features = vector_to_array(F.col(self.getFeaturesCol()))
        max_label, num_features = dataset.agg(
            F.max(label), F.max(F.size(features))
        ).first()
        train_df = dataset.select(
            self.getOrDefault(self.idCol), label.cast("string"), features
        )
        classes = [str(index) for index in range(max_label + 1)]
        training = TrainingSet.of(
            train_df.toDF("id", "program", "features"),
            classes,
            num_features,
            settings.seed,
        )
        path = self.getOrDefault(self.treesPath) or new_work_dir(
            dataset.sparkSession, "forest"
        )
        ProgramModel.train(
            training, [], settings, path, self.getOrDefault(self.calibrate)
        )
        return self._copyValues(
            ForestClassificationModel(
                folder=versions.resolve(dataset.sparkSession, path)
            )
        )


class ForestClassificationModel(
    _PersistableStage, Model, HasFeaturesCol, HasPredictionCol, HasProbabilityCol
):
    """Adds probability and prediction columns. Saving it stores only the ``folder`` path, not the trees."""

    folder = Param(
        Params._dummy(), "folder", "the published model", TypeConverters.toString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = ProgramModel.load(dataset.sparkSession, self.getOrDefault(self.folder))
        features = vector_to_array(F.col(self.getFeaturesCol()))
        return model.predict(
            dataset.select(F.struct("*").alias("row"), features.alias("features"))
        ).select(
            "row.*",
            array_to_vector(F.map_values("scores")).alias(self.getProbabilityCol()),
            top_entry(F.col("scores"))["key"]
            .cast("double")
            .alias(self.getPredictionCol()),
        )


class MacroF1Evaluator(_PersistableStage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes the unweighted mean F1 over all actual or predicted classes, which MLlib's evaluators lack."""

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions_df = dataset.select(
            F.lit("model"), self.getLabelCol(), self.getPredictionCol()
        )
        metrics_df = evaluation.compute_class_metrics(
            predictions_df.toDF("model_name", "actual", "predicted")
        )
        return metrics_df.agg(F.avg("f1")).first()[0]
