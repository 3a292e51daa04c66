"""Build, filter and upsert the course catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import (
    EARLY_LEVELS,
    FACULTY_PREFIXES,
    HUMANITIES_PREFIX,
    SPECIALIZATION_TYPE,
)
from cohortwise.functions.columns import named
from cohortwise.functions.text import fold
from cohortwise.operators.responses import explode_records
from cohortwise.operators.transcripts import explode_coded_courses, is_catalog_program

DETAIL_COLUMNS = (
    "name",
    "arabicname",
    "credithours",
    "type",
    "level",
    "term",
    "coursedescription",
)


def catalog_fields(course: Column) -> dict[str, Column]:
    """Map the eight catalog columns to their raw values in a record's ``course`` struct."""
    return {
        "code": course["code"],
        "name": course["name"],
        "arabicname": course["arabicname"],
        "credithours": course["numofhours"],
        "type": course["type"]["name"],
        "level": course["level"]["name"],
        "term": course["term"]["name"],
        "coursedescription": course["coursedescription"]["coursedescription"],
    }


def extract_course_occurrences(
    records_df: DataFrame, course: Column, sort_key: Column
) -> DataFrame:
    """Return one catalog row per record with a course code, adding the sort keys ``seen`` and ``term_seen``."""
    occurrences_df = records_df.select(
        *named(catalog_fields(course)), sort_key.alias("seen")
    ).filter(F.col("code") != "")
    return occurrences_df.withColumn(
        "term_seen", F.when(F.col("term").isNotNull(), F.col("seen"))
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate by code, keeping the first occurrence and the first non-null ``term``. The merge is associative."""
    non_term_cols = [name for name in DETAIL_COLUMNS if name != "term"]
    merged_df = rows.groupBy("code").agg(
        F.min_by(F.struct(*non_term_cols), "seen").alias("first"),
        F.min_by("term", "term_seen").alias("term"),
        F.min("seen").alias("seen"),
        F.min("term_seen").alias("term_seen"),
    )
    return merged_df.select("*", "first.*").select(
        "code", *DETAIL_COLUMNS, "seen", "term_seen"
    )


def build_catalog_from_responses(parsed_df: DataFrame) -> DataFrame:
    """Build a catalog of all courses in parsed responses, backfilling missing terms from later occurrences."""
    sort_key = F.struct("source_id", "response_id", "seq")
    return merge_sightings(
        extract_course_occurrences(
            explode_records(parsed_df), F.col("record.course"), sort_key
        )
    ).select("code", *DETAIL_COLUMNS)


def build_catalog_from_transcripts(transcripts_df: DataFrame) -> DataFrame:
    """Build a catalog of courses taken by students in the five programs, keeping each first occurrence as is."""
    null_string = F.lit(None).cast("string")
    courses_df = explode_coded_courses(
        transcripts_df.filter(is_catalog_program()).select("id", "courses")
    ).withColumns(
        {
            "credithours": F.col("credit_hours"),
            "arabicname": null_string,
            "coursedescription": null_string,
        }
    )
    first_occurrence = F.min_by(F.struct(*DETAIL_COLUMNS), F.struct("id", "seq"))
    return (
        courses_df.groupBy("code")
        .agg(first_occurrence.alias("first"))
        .select("code", "first.*")
    )


def is_pre_specialization() -> Column:
    """Check whether a catalog course is taken early enough not to leak the student's department."""
    return fold("level").isin(*EARLY_LEVELS) & ~fold("type").eqNullSafe(
        SPECIALIZATION_TYPE
    )


def is_humanities(code: Column | str = "code") -> Column:
    """Check whether a course code has the humanities prefix (case-insensitive)."""
    return F.upper(code).startswith(HUMANITIES_PREFIX)


def flag_pre_specialization(
    rows: DataFrame, catalog_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's ``code`` is a pre-specialization course in the catalog."""
    early_courses_df = (
        catalog_df.filter(is_pre_specialization())
        .select("code", F.lit(True).alias(flag_col))
        .distinct()
    )
    return rows.join(early_courses_df, "code", "left").fillna({flag_col: False})


def get_faculty_descriptions(catalog_df: DataFrame) -> DataFrame:
    """Return the descriptive fields of courses with a faculty prefix (case-insensitive)."""
    faculty_courses_df = catalog_df.filter(
        F.upper(F.substring("code", 1, 2)).isin(*FACULTY_PREFIXES)
    )
    return faculty_courses_df.select(
        "code", "name", "arabicname", "type", "coursedescription"
    )


def list_faculty_courses(catalog_df: DataFrame) -> DataFrame:
    """Return the code and name of courses with a faculty prefix. The prefix must be uppercase."""
    return catalog_df.filter(F.substring("code", 1, 2).isin(*FACULTY_PREFIXES)).select(
        "code", "name"
    )


def upsert_catalog(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming courses into the existing catalog, adding each course's ``action`` and ``changed_fields``."""
    old, new = F.col("old"), F.col("new")
    joined_df = existing_df.select("code", F.struct(*DETAIL_COLUMNS).alias("old")).join(
        incoming_df.select("code", F.struct(*DETAIL_COLUMNS).alias("new")),
        "code",
        "full",
    )
    diff_count = sum(
        (~old[name].eqNullSafe(new[name])).cast("int") for name in DETAIL_COLUMNS
    )
    changed_field_count = F.when(
        old.isNotNull() & new.isNotNull(), diff_count
    ).otherwise(0)
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "unseen")
        .when(changed_field_count > 0, "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.withColumns(
        {
            "course": F.coalesce(new, old),
            "action": action,
            "changed_fields": changed_field_count,
        }
    )
    return merged_df.select("code", "course.*", "action", "changed_fields")
