"""Streaming jobs for course registrations.

The merge rules depend only on registration ids, not on arrival order, so the stored table is the only
state, and late or duplicate rows need no special handling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.marks import MARK_COLUMNS
from cohortwise.operators.catalog import merge_sightings, extract_course_occurrences
from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.operators.registrations import ATTEMPT_KEY, coded_attempts
from cohortwise.plans.stages import Report, reported
from cohortwise.sources import schemas
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.streaming.runner import Arrivals


def marks_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of the latest attempt per student and course."""
    return KeyedTable(
        spark,
        f"{output}/marks",
        lambda df: get_latest_per_key(df, ATTEMPT_KEY, ["registration_id"]),
    )


def follow_marks(spark: SparkSession, arrivals: Arrivals, output: str) -> Report:
    """Upsert the latest marks for each student and course."""
    attempts_df = coded_attempts(
        arrivals.read(spark, schemas.REGISTRATION), "recorded_at", *MARK_COLUMNS
    )
    table = marks_table(spark, output)
    return reported(
        "follow_marks", **arrivals.run(attempts_df, output, table.upsert, table)
    )


def catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the course catalog table.

    ``seen`` and ``term_seen`` hold the registration ids at which each course and its term first appeared.
    """
    return KeyedTable(spark, f"{output}/catalog", merge_sightings)


def follow_catalog(spark: SparkSession, arrivals: Arrivals, output: str) -> Report:
    """Upsert courses into the catalog, filling in missing terms as they become available."""
    courses_df = extract_course_occurrences(
        arrivals.read(spark, schemas.REGISTRATION),
        F.col("course"),
        F.col("registration_id"),
    )
    return reported(
        "follow_catalog",
        **arrivals.run(courses_df, output, catalog_table(spark, output).upsert),
    )
