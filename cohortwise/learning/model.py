"""The program classifier: a fitted learner with its label order, feature list and optional sigmoid calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.arrays import shares, vector_sum
from cohortwise.functions.columns import constant, once
from cohortwise.learning.calibration import fit_sigmoids, sigmoid
from cohortwise.learning.classifiers import (
    ClassifierEnsemble,
    LearnerSettings,
    get_learner_class,
)
from cohortwise.learning.forest import Forest
from cohortwise.learning.training_set import TrainingSet
from cohortwise.sources import files, versions

# Round stored coefficients so that floating-point summation order doesn't affect the saved model.
_COEFFICIENT_DECIMALS = 7

_LINK_FILE = "link.json"


@dataclass(frozen=True)
class ProgramModel:
    """A fitted program classifier.

    ``features`` lists the input names used for scoring. ``sigmoids`` holds the calibration coefficients ``[a, b]``
    by ensemble member and class. When used as a context manager, the model releases its broadcasts on exit.
    """

    learner: Forest | ClassifierEnsemble
    features: list[str]
    sigmoids: list[list[list[float]]] | None

    def __enter__(self) -> ProgramModel:
        return self

    def __exit__(self, *_: object) -> None:
        self.learner.release()

    @property
    def classes(self) -> list[str]:
        """The class labels, in the same order as the predicted probabilities."""
        return self.learner.summary.classes

    @classmethod
    def train(
        cls,
        training: TrainingSet,
        features: Sequence[str],
        settings: LearnerSettings,
        path: str,
        calibrate: bool = False,
    ) -> ProgramModel:
        """Fit a model, publish it at ``path`` and load it from there.

        Calibration fits one model per fold on the other folds, and one sigmoid per class on the held-out fold.
        """
        spark = training.rows.sparkSession
        with versions.publishing(spark, path) as folder:
            learner = get_learner_class(settings).grow(
                training, settings, folder, cross_fit=calibrate
            )
            sigmoids = _fit_calibration(learner, training) if calibrate else None
            files.write_json(
                spark,
                f"{folder}/model.json",
                {"features": list(features), "sigmoids": sigmoids},
            )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProgramModel:
        """Load a published model of any learner type."""
        folder = versions.resolve(spark, path)
        if files.exists(spark, f"{folder}/{_LINK_FILE}"):
            folder = f"{folder}/{files.read_json(spark, f'{folder}/{_LINK_FILE}')}"
        learner_cls = (
            ClassifierEnsemble
            if files.exists(spark, f"{folder}/{ClassifierEnsemble.FILE}")
            else Forest
        )
        return cls(
            learner_cls(spark, folder), **files.read_json(spark, f"{folder}/model.json")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with class probability maps: uncalibrated ``raw_scores`` and calibrated ``scores``."""
        num_classes = len(self.classes)
        num_members = self.learner.summary.members

        def mean_by_class(member_scores: Column) -> Column:
            mean = F.transform(
                vector_sum(member_scores, num_classes),
                lambda total: total / num_members,
            )
            return F.map_from_arrays(constant(self.classes, "array<string>"), mean)

        offsets = constant(
            [1 + member * num_classes for member in range(num_members)], "array<int>"
        )
        member_scores = F.transform(
            offsets, lambda offset: shares(F.slice("votes", offset, num_classes))
        )
        raw = calibrated = F.col("per_member")
        if self.sigmoids:
            calibrated = F.zip_with(
                raw,
                constant(self.sigmoids, "array<array<array<double>>>"),
                _apply_sigmoids,
            )
        return (
            self.learner.vote(df)
            .withColumn("per_member", once(member_scores))
            .withColumns(
                {"raw_scores": mean_by_class(raw), "scores": mean_by_class(calibrated)}
            )
            .drop("votes", "per_member")
        )


def link_model(spark: SparkSession, folder: str, name: str, target: str) -> None:
    """Publish ``folder/name`` as a link to the current version of ``folder/target``, without refitting or copying."""
    version = versions.resolve(spark, f"{folder}/{target}").rpartition("/")[2]
    with versions.publishing(spark, f"{folder}/{name}") as link_folder:
        files.write_json(
            spark, f"{link_folder}/{_LINK_FILE}", f"../../{target}/{version}"
        )


def _apply_sigmoids(scores: Column, fits: Column) -> Column:
    return shares(
        F.zip_with(
            scores, fits, lambda score, coefs: sigmoid(score, coefs[0], coefs[1])
        )
    )


def _fit_calibration(
    learner: Forest | ClassifierEnsemble, training: TrainingSet
) -> list[list[list[float]]]:
    votes_df = learner.vote(training.rows, held_out=True)
    scores_df = votes_df.select(
        "fold",
        "label",
        F.posexplode(shares(F.col("votes"))).alias("class_index", "score"),
    )
    coefs_df = fit_sigmoids(
        scores_df.withColumn("positive", F.col("label") == F.col("class_index")),
        ("fold", "class_index"),
    )
    learner.release()
    sigmoids = [[[0.0, 0.0] for _ in training.classes] for _ in training.counts]
    for row in coefs_df.collect():
        sigmoids[row["fold"]][row["class_index"]] = [
            round(row[name], _COEFFICIENT_DECIMALS) for name in "ab"
        ]
    return sigmoids
