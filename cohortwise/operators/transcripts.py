"""Build and explode nested transcripts, assign surrogate ids and filter by program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import PROGRAMS
from cohortwise.functions.columns import named
from cohortwise.functions.text import normalize_text, fold, strip
from cohortwise.operators.keyed import estimate_num_partitions
from cohortwise.operators.ranking import with_row_number_by_value
from cohortwise.operators.registrations import (
    first_non_null_student,
    registration_attempt_columns,
    profile_fields,
)
from cohortwise.session import materialize

PROFILE_COLUMNS = ("program", "min_gpa", "gpa", "total", "max_total", "percentage")


def is_catalog_program(program: Column | str = "program") -> Column:
    """Check whether a program is in ``PROGRAMS``, ignoring case and surrounding whitespace."""
    return fold(program).isin(*PROGRAMS)


def is_training_program(program: Column | str = "program") -> Column:
    """Check whether a program is in ``PROGRAMS``, ignoring case and normalizing surrounding and internal whitespace."""
    return normalize_text(program).isin(*PROGRAMS)


def assign_surrogate_ids(responses: DataFrame) -> DataFrame:
    """Assign each distinct ``source_id`` its 1-based rank as ``id``. This masks source ids but does not anonymise them."""
    return with_row_number_by_value(
        materialize(responses.select("source_id").distinct()), "id", "source_id"
    )


def apply_surrogate_ids(deduplicated: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Key each student's deduplicated response by surrogate id. Only failed responses keep the source id."""
    is_failed = ~F.col("accepted")
    return deduplicated.join(id_mapping, "source_id").select(
        "id",
        *PROFILE_COLUMNS,
        "courses",
        F.when(is_failed, F.col("outcome")).alias("error"),
        F.when(is_failed, F.col("source_id")).alias("failed_original_studentid"),
    )


def explode_courses(transcripts: DataFrame) -> DataFrame:
    """Return one row per course with its 1-based position as ``seq``. Empty transcripts keep one row with ``seq`` 0."""
    other_columns = [
        column for column in transcripts.columns if column not in ("id", "courses")
    ]
    courses = transcripts.select(
        "id", *other_columns, F.posexplode_outer("courses").alias("index", "course")
    )
    return courses.select(
        "id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("seq"),
        *other_columns,
        "course.*",
    )


def explode_coded_courses(transcripts: DataFrame) -> DataFrame:
    """Return the rows of ``explode_courses`` that have a course code."""
    return explode_courses(transcripts).filter(F.col("code") != "")


def get_enrolments(transcripts: DataFrame) -> DataFrame:
    """Return one row per student in ``PROGRAMS`` and distinct course ``code`` taken, with the normalized ``program``."""
    eligible = transcripts.filter(is_training_program()).withColumn(
        "program", normalize_text("program")
    )
    enrolments = eligible.select(
        "id", "program", F.explode(F.array_distinct("courses.code")).alias("code")
    )
    return enrolments.filter(F.col("code") != "")


def count_programs(transcripts: DataFrame) -> DataFrame:
    """Count students per program spelling and flag whether each program filter accepts that spelling."""
    by_program = transcripts.filter(F.col("program") != "").groupBy(
        strip("program").alias("program")
    )
    return by_program.agg(F.count("*").alias("students")).withColumns(
        {"catalog_match": is_catalog_program(), "training_match": is_training_program()}
    )


def nest(registrations: DataFrame) -> DataFrame:
    """Group registrations into one transcript per student: ``id``, profile and ``courses`` in registration order.

    Rows are deduplicated across all partitions first, so only distinct rows are shuffled to a student's partition.
    """
    attempts = registrations.select(
        "registration_id",
        "student_id",
        "student",
        F.struct(*registration_attempt_columns()).alias("course"),
    )
    courses = F.sort_array(F.collect_list(F.struct("registration_id", "course")))[
        "course"
    ]
    num_partitions = estimate_num_partitions(registrations)
    return (
        attempts.repartition(num_partitions, "registration_id", "student_id")
        .distinct()
        .repartition(num_partitions, "student_id")
        .groupBy(F.col("student_id").alias("id"))
        .agg(courses.alias("courses"), first_non_null_student().alias("student"))
        .select("id", *named(profile_fields(F.col("student"))), "courses")
    )


def summarize(transcripts: DataFrame) -> DataFrame:
    """Summarize each transcript from ``nest``: student id, profile, course count, and pipe-delimited codes and grades."""
    return transcripts.select(
        F.col("id").alias("student_id"),
        *PROFILE_COLUMNS,
        F.size("courses").alias("course_count"),
        F.array_join("courses.code", "|", "").alias("codes"),
        F.array_join("courses.grade", "|", "").alias("grades"),
    )
