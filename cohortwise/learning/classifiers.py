"""Adapter that exposes any probabilistic Spark ML classifier through the ``Forest`` interface."""

from __future__ import annotations

import importlib
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cohortwise.domain import SEED
from cohortwise.functions.columns import constant
from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSettings
from cohortwise.learning.training_set import TrainingSet
from cohortwise.sources import files

CLASS_WEIGHT_MODES = ("none", "balanced")

_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for a Spark ML classifier.

    ``family`` is a class name in ``pyspark.ml.classification``, or the dotted path of a compatible estimator.
    If ``class_weight`` is "balanced", every class in the training rows gets the same total weight.
    """

    family: str
    params: Mapping[str, Any] = field(default_factory=dict)
    seed: int = SEED
    class_weight: str = "none"

    def __post_init__(self) -> None:
        estimator = self.estimator()
        if not estimator.hasParam("probabilityCol"):
            raise ValueError(f"{self.family} gives no probabilities.")
        if self.class_weight not in CLASS_WEIGHT_MODES:
            raise ValueError(
                f"The class weight is one of {', '.join(CLASS_WEIGHT_MODES)}, not {self.class_weight!r}."
            )
        if self.weighted and not estimator.hasParam("weightCol"):
            raise ValueError(f"{self.family} can't take class weights.")

    @property
    def weighted(self) -> bool:
        """Whether class weighting is enabled."""
        return self.class_weight != "none"

    def estimator(self) -> Estimator:
        """Create an estimator with these settings."""
        estimator = _import_estimator(self.family)(**self.params)
        if estimator.hasParam("seed") and "seed" not in self.params:
            estimator.set(estimator.getParam("seed"), self.seed)
        return estimator

    def parameters(self) -> dict:
        """Return the tunable hyperparameters."""
        return dict(self.params) | (
            {"class_weight": self.class_weight} if self.weighted else {}
        )


LearnerSettings = ForestSettings | ClassifierSettings


def build_settings(
    family: str, parameters: Mapping[str, Any], seed: int = SEED
) -> LearnerSettings:
    """Build the settings for a random forest, extra trees or a Spark ML classifier."""
    if family in (RANDOM_FOREST, EXTRA_TREES):
        return ForestSettings(family, **parameters, seed=seed)
    params = {
        name: value for name, value in parameters.items() if name != "class_weight"
    }
    return ClassifierSettings(
        family, params, seed, parameters.get("class_weight", "none")
    )


def compute_class_weights(class_counts: np.ndarray, mode: str) -> list[float]:
    """Compute each class's sample weight from the number of training rows per class."""
    balanced = class_counts.sum() / np.maximum(
        np.count_nonzero(class_counts) * class_counts, 1
    )
    return [1.0] * len(class_counts) if mode == "none" else balanced.tolist()


def get_learner_class(settings: LearnerSettings) -> type[Forest | ClassifierEnsemble]:
    """Return the class that fits and loads models with these settings."""
    return Forest if isinstance(settings, ForestSettings) else ClassifierEnsemble


@dataclass(frozen=True)
class ClassifierMetadata:
    """Metadata saved alongside the fitted classifiers."""

    settings: dict
    classes: list[str]
    members: int
    model_class: str


class ClassifierEnsemble:
    """A single fitted classifier, or one per cross-validation fold. Each member's votes are its class probabilities."""

    FILE = "classifiers.json"

    def __init__(self, spark: SparkSession, folder: str):
        self.summary = ClassifierMetadata(
            **files.read_json(spark, f"{folder}/{self.FILE}")
        )
        load_model = _import_estimator(self.summary.model_class).load
        self._models = [
            load_model(f"{folder}/member-{member}")
            for member in range(self.summary.members)
        ]

    @classmethod
    def grow(
        cls,
        training: TrainingSet,
        settings: ClassifierSettings,
        folder: str,
        cross_fit: bool = False,
    ) -> ClassifierEnsemble:
        """Fit the ensemble and save it to a new folder."""
        spark = training.rows.sparkSession
        models = _fit_models(training, settings, cross_fit)
        for member, model in enumerate(models):
            model.save(f"{folder}/member-{member}")
        model_class = f"{type(models[0]).__module__}.{type(models[0]).__name__}"
        metadata = ClassifierMetadata(
            asdict(settings), list(training.classes), len(models), model_class
        )
        files.write_json(spark, f"{folder}/{cls.FILE}", asdict(metadata))
        return cls(spark, folder)

    @classmethod
    def cross_validate(
        cls, training: TrainingSet, settings: ClassifierSettings
    ) -> DataFrame:
        """Return each row's ``id``, ``label`` and ``fold`` with its out-of-fold ``votes``."""
        return _add_votes(
            _fit_models(training, settings, cross_fit=True),
            training.rows,
            len(training.classes),
            held_out=True,
        )

    def vote(self, df: DataFrame, held_out: bool = False) -> DataFrame:
        """Replace the ``features`` column with ``votes``, using the same layout as ``Forest``."""
        return _add_votes(self._models, df, len(self.summary.classes), held_out)

    def release(self) -> None:
        """Do nothing: these models are serialized with each task, so executors hold nothing to release."""


def _fit_models(
    training: TrainingSet, settings: ClassifierSettings, cross_fit: bool
) -> list[Model]:
    # Declare the number of classes so that a class missing from the training rows still gets a probability entry.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(training.classes))}
    }
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    df = training.rows.select(
        "fold", label, array_to_vector("features").alias("features")
    )
    # Fitting runs many small jobs whose cost is dominated by per-task overhead, so use few partitions.
    df = df.coalesce(math.ceil(training.counts.sum() / _MIN_TASK_ROWS))

    @inheritable_thread_target(df.sparkSession)
    def fit_excluding_fold(fold: int) -> Model:
        estimator = settings.estimator()
        train_df = df.filter(F.col("fold") != fold)
        if not settings.weighted:
            return estimator.fit(train_df)
        class_counts = training.counts[np.arange(len(training.counts)) != fold].sum(
            axis=0
        )
        weight = constant(
            compute_class_weights(class_counts, settings.class_weight), "array<double>"
        )[F.col("label").cast("int")]
        return estimator.fit(
            train_df.withColumn("weight", weight),
            {estimator.getParam("weightCol"): "weight"},
        )

    held_out_folds = range(len(training.counts)) if cross_fit else [-1]
    with ThreadPoolExecutor(len(held_out_folds)) as pool:
        return list(pool.map(fit_excluding_fold, held_out_folds))


def _add_votes(
    models: list[Model], df: DataFrame, num_classes: int, held_out: bool
) -> DataFrame:
    def append_model_votes(scored_df: DataFrame, model: Model) -> DataFrame:
        probabilities = F.slice(vector_to_array(F.col("probability")), 1, num_classes)
        return model.transform(scored_df).select(
            "row", "features", F.concat("votes", probabilities).alias("votes")
        )

    features = array_to_vector(F.col("features").cast("array<float>"))
    initial_df = df.select(
        F.struct("*").alias("row"), features.alias("features"), F.array().alias("votes")
    )
    votes = (
        F.slice("votes", F.col("row.fold") * num_classes + 1, num_classes)
        if held_out
        else F.col("votes")
    )
    return (
        reduce(append_model_votes, models, initial_df)
        .select("row.*", votes.alias("votes"))
        .drop("features")
    )


def _import_estimator(name: str) -> type:
    module_name, _, class_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(module_name or "pyspark.ml.classification"),
            class_name,
        )
    except (AttributeError, ModuleNotFoundError) as exc:
        raise ValueError(f"There is no classifier {name!r}.") from exc
