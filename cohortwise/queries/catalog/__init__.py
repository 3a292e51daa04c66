"""Queries that build, filter and export the course catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.ranking import with_row_number_by_text
from cohortwise.plans import catalog
from cohortwise.session import new_work_dir
from cohortwise.sources import schemas
from cohortwise.sources.descriptions import read_descriptions
from cohortwise.sources.records import read_records, table_path, table_paths


def build_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted catalog of all courses in the stored portal responses, filling in missing terms."""
    output_dir = new_work_dir(spark, "catalog")
    catalog.build_catalog(spark, table_path(data_dir, "portal_responses"), output_dir)
    return with_row_number_by_text(
        read_records(spark, output_dir, schemas.CATALOG), "position", "code"
    )


def extract_transcript_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a sorted catalog of the courses taken by students in the five programs."""
    output_dir = new_work_dir(spark, "transcript-catalog")
    catalog.extract_catalog(spark, table_path(data_dir, "transcripts"), output_dir)
    return with_row_number_by_text(
        read_records(spark, output_dir, schemas.CATALOG), "position", "code"
    )


def filter_pre_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to pre-specialization courses that do not leak a student's department."""
    output_dir = new_work_dir(spark, "early-courses")
    catalog.reduce_catalog(spark, table_path(data_dir, "course_catalog"), output_dir)
    return read_records(spark, output_dir, schemas.CATALOG)


def export_course_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the faculty's course descriptions as a single JSON document and return one row per course."""
    output_dir = new_work_dir(spark, "descriptions")
    catalog.export_descriptions(
        spark, table_path(data_dir, "course_catalog"), output_dir
    )
    return read_descriptions(spark, output_dir)


def simplify_course_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and name of each course offered by the faculty."""
    output_dir = new_work_dir(spark, "course-list")
    catalog.simplify_catalog(spark, table_path(data_dir, "course_catalog"), output_dir)
    return read_records(spark, output_dir, schemas.COURSE_LIST)


def refresh_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge courses from the stored portal responses into the catalog and return it with changes flagged."""
    output_dir = new_work_dir(spark, "refreshed-catalog")
    catalog.refresh_catalog(
        spark, *table_paths(data_dir, "portal_responses", "course_catalog"), output_dir
    )
    return read_records(spark, output_dir, catalog.REFRESHED_CATALOG_SCHEMA)
