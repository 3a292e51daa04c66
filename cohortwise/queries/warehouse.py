"""Access to warehouse tables and to derived inputs shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import questionnaire
from cohortwise.operators.departments import (
    DepartmentCodes,
    encode_declarations,
    build_score_maps,
)
from cohortwise.operators.rubric import ScoringKey
from cohortwise.sources.records import read_table


@dataclass(frozen=True)
class Warehouse:
    """Reader for a directory containing one ``<name>.parquet`` per table."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def codes(self) -> DepartmentCodes:
        """The mapping from labels to department codes."""
        return DepartmentCodes.of(self.table("rubrics"))

    @cached_property
    def key(self) -> ScoringKey:
        """The questionnaire's scoring key."""
        return ScoringKey.of(self.table("rubrics"))

    def declarations(self) -> DataFrame:
        """Return the declarations with department codes."""
        return encode_declarations(self.table("declarations"), self.codes)

    def logged_scores(self) -> DataFrame:
        """Return one map of logged department probabilities per student and model."""
        return build_score_maps(self.table("model_scores"), self.codes)

    def sittings(self) -> DataFrame:
        """Return all questionnaire attempts with their scores."""
        return questionnaire.score_events(self.table("questionnaire_answers"), self.key)

    def latest_sittings(self) -> DataFrame:
        """Return each student's latest questionnaire attempt with its scores."""
        return questionnaire.latest_sittings(
            self.table("questionnaire_answers"), self.key
        )
