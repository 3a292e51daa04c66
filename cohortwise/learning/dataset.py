"""A feature matrix split into train, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.learning.training_set import TrainingSet, label_index
from cohortwise.operators.features import (
    Feature,
    MarkSheet,
    build_feature_matrix,
    select_features,
)
from cohortwise.operators.sampling import plan_split
from cohortwise.session import materialize
from cohortwise.sources import files, versions

FINAL_FIT_SPLITS = ("train", "validation")

_SCHEMA = "id bigint, program string, label int, features array<double>, split string"


@dataclass(frozen=True)
class Dataset:
    """A labelled feature matrix with split assignments.

    ``rows`` has ``id``, ``program``, ``features`` and ``split``. ``sizes`` holds each class's row count per split.
    """

    rows: DataFrame
    features: Sequence[Feature]
    sizes: dict[str, Sequence[int]]

    @classmethod
    def of(cls, sheet: MarkSheet, seed: int = SEED) -> Dataset:
        """Build features for a mark sheet's labelled rows and split them, stratified by program."""
        matrix_df = build_feature_matrix(sheet)
        split, sizes = plan_split(matrix_df, seed)
        return cls(matrix_df.withColumn("split", split), sheet.features, sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dataset:
        """Load a dataset published by ``save``. Filtering by split then reads only the matching partitions."""
        version_dir = versions.resolve(spark, path)
        metadata = files.read_json(spark, f"{version_dir}/_dataset.json")
        features = [Feature(**feature) for feature in metadata["features"]]
        return cls(
            spark.read.schema(_SCHEMA).parquet(version_dir), features, metadata["sizes"]
        )

    def save(self, path: str) -> None:
        """Publish the rows as Parquet, partitioned by split, with the label order and the feature list."""
        spark = self.rows.sparkSession
        features = [feature._asdict() for feature in self.features]
        metadata = {"classes": self.classes, "features": features, "sizes": self.sizes}
        with versions.publishing(spark, path) as version_dir:
            self.rows.withColumn("label", label_index(self.classes)).write.partitionBy(
                "split"
            ).parquet(version_dir)
            files.write_json(spark, f"{version_dir}/_dataset.json", metadata)

    @property
    def classes(self) -> list[str]:
        """The class labels in code-point order."""
        return sorted(self.sizes)

    @property
    def names(self) -> list[str]:
        """The feature column names."""
        return [feature.name for feature in self.features]

    @property
    def sources(self) -> list[str]:
        """The feature names used for scoring."""
        return [feature.source for feature in self.features]

    def materialized(self) -> Dataset:
        """Return a copy with the rows materialized to avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    def select(self, names: Sequence[str]) -> Dataset:
        """Select the named features, in the given order."""
        position_by_name = {name: position for position, name in enumerate(self.names)}
        positions = [position_by_name[name] for name in names]
        features = [self.features[position] for position in positions]
        return Dataset(select_features(self.rows, positions), features, self.sizes)

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(F.col("split").isin(*splits))

    def training_set(self, *splits: str, seed: int = SEED) -> TrainingSet:
        """Build a training set from the given splits."""
        return TrainingSet.of(
            self.part(*splits), self.classes, len(self.features), seed
        )
