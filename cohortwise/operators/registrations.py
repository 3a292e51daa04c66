"""Transformations of raw registration records: flattening, latest attempts and per-course statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import named
from cohortwise.functions.marks import MARK_COLUMNS, NUMERIC_MARKS
from cohortwise.functions.text import finite_or_null, strip, strip_field
from cohortwise.operators.keyed import get_latest_per_key, estimate_num_partitions

ATTEMPT_KEY = ("student_id", "code")


def attempt_fields(record: Column) -> dict[str, Column]:
    """Flatten a nested record into its 13 attempt fields, stripping whitespace from strings."""
    course = record["course"]
    return {
        "code": strip_field(course["code"]),
        "name": strip_field(course["name"]),
        "credit_hours": course["numofhours"],
        "level": strip_field(course["level"]["name"]),
        "term": strip_field(course["term"]["name"]),
        "type": strip_field(course["type"]["name"]),
        "grade": strip_field(record["grade"]),
        **{mark: finite_or_null(record[mark]) for mark in NUMERIC_MARKS},
        "register_level": strip_field(record["level"]["name"]),
        "register_term": strip_field(record["term"]["name"]),
    }


def profile_fields(student: Column) -> dict[str, Column]:
    """Extract the six profile fields from a record's ``student`` struct."""
    return {
        "program": strip(student["program"]["name"]),
        "min_gpa": finite_or_null(student["program"]["mingpa"]),
        "gpa": finite_or_null(student["gpa"]),
        "total": finite_or_null(student["total"]),
        "max_total": finite_or_null(student["grade4totalcourses"]),
        "percentage": finite_or_null(student["percentage"]),
    }


def course_code() -> Column:
    """Return a registration's course code with whitespace stripped."""
    return strip_field(F.col("course.code"))


def registration_attempt_columns() -> list[Column]:
    """Return the ``attempt_fields`` of a registration row as aliased columns."""
    return named(attempt_fields(F.struct(*MARK_COLUMNS, "level", "term", "course")))


def first_non_null_student() -> Column:
    """Return an aggregate expression for the first non-null ``student``, ordered by ``registration_id``."""
    return F.min_by(
        "student", F.when(F.col("student").isNotNull(), F.col("registration_id"))
    )


def flatten(registrations: DataFrame) -> DataFrame:
    """Return one flat row per registration, removing exact duplicates but keeping retakes."""
    attempts_df = registrations.select(
        "registration_id", "student_id", *registration_attempt_columns()
    )
    return attempts_df.repartition(
        estimate_num_partitions(registrations), "registration_id", "student_id"
    ).distinct()


def get_student_profiles(registrations: DataFrame) -> DataFrame:
    """Return each student's profile, taking all fields from their first registration with a non-null ``student``."""
    students_df = registrations.groupBy("student_id").agg(
        first_non_null_student().alias("student")
    )
    return students_df.select("student_id", *named(profile_fields(F.col("student"))))


def coded_attempts(registrations: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``student_id``, ``code``, ``registration_id`` and ``columns`` from registrations with a course code."""
    attempts_df = registrations.select(
        "student_id", course_code().alias("code"), "registration_id", *columns
    )
    return attempts_df.filter(F.col("code") != "")


def get_latest_attempts(registrations: DataFrame) -> DataFrame:
    """Return the latest attempt per student and course, even if it is ungraded, with the attempt count."""
    attempts_df = coded_attempts(registrations, *MARK_COLUMNS).distinct()
    return get_latest_per_key(
        attempts_df, ATTEMPT_KEY, ["registration_id"], attempts=F.count("*")
    )


def audit_retakes(registrations: DataFrame) -> DataFrame:
    """Report the per-course impact of keeping only the latest attempt: retakes, lost grades and mean result change."""
    is_blank = F.col("grade").isNull() & F.coalesce(*NUMERIC_MARKS).isNull()
    attempt_stats_df = (
        coded_attempts(registrations, "result", is_blank.alias("blank"))
        .repartition(estimate_num_partitions(registrations), *ATTEMPT_KEY)
        .distinct()
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("blank", "registration_id").alias("blank_last"),
            F.bool_and("blank").alias("all_blank"),
            (
                F.max_by("result", "registration_id")
                - F.min_by("result", "registration_id")
            ).alias("gain"),
        )
    )
    has_retake = F.col("attempts") > 1
    return attempt_stats_df.groupBy("code").agg(
        F.count("*").alias("students"),
        F.sum("attempts").alias("attempts"),
        F.count_if(has_retake).alias("retakers"),
        F.count_if("blank_last").alias("blank_last"),
        F.count_if(F.col("blank_last") & ~F.col("all_blank")).alias("erased"),
        F.avg(F.when(has_retake, F.col("gain"))).alias("mean_gain"),
    )


def approximate_course_stats(registrations: DataFrame) -> DataFrame:
    """Compute summary statistics per course.

    The result count is exact. Distinct students (about 1% error) and result percentiles (0.1% rank error)
    are approximate.
    """
    attempts_df = coded_attempts(registrations, "result").distinct()
    stats_df = attempts_df.groupBy("code").agg(
        F.count("result").alias("graded"),
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", 14)).alias("students"),
        F.percentile_approx("result", [0.1, 0.5, 0.9], 1000).alias("deciles"),
    )
    deciles = {
        name: F.col("deciles")[index]
        for index, name in enumerate(("p10", "p50", "p90"))
    }
    return stats_df.select("code", "graded", "students", *named(deciles))
