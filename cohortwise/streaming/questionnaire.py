"""Streaming job that scores questionnaire answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.questionnaire import (
    SITTING_KEY,
    explode_department_scores,
    score_events,
)
from cohortwise.operators.rubric import ScoringKey
from cohortwise.plans.stages import Report, reported
from cohortwise.sources import schemas
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.records import read_records
from cohortwise.streaming.runner import Arrivals, revision_table, make_revision_sink

_PROGRESS_COLUMNS = ("answered", "complete")


def follow_sittings(
    spark: SparkSession, arrivals: Arrivals, rubrics: str, output: str
) -> Report:
    """Incrementally update the progress and scores of each questionnaire sitting.

    The state holds the latest event per sitting and question, so a changed answer replaces the earlier points.
    Only the sittings in a micro-batch are rescored and upserted. Late answers are never dropped.
    """
    scoring_key = ScoringKey.of(read_records(spark, rubrics, schemas.RUBRIC))
    stream_df = score_events(arrivals.read(spark, schemas.ANSWER), scoring_key).select(
        *SITTING_KEY, "totals", "shares", *_PROGRESS_COLUMNS
    )
    table = _sittings_table(spark, output)
    return reported(
        "follow_sittings",
        **arrivals.run(stream_df, output, make_revision_sink(table), table),
    )


def read_live_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored scores, with one row per sitting and department."""
    return explode_department_scores(
        _sittings_table(spark, output).read(), *_PROGRESS_COLUMNS
    )


def _sittings_table(spark: SparkSession, output: str) -> KeyedTable:
    return revision_table(spark, f"{output}/sittings", SITTING_KEY)
