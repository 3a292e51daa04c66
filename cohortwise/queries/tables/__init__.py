"""Queries that build the wide training table. Tables are written as CSV and returned in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.training_table import unpivot
from cohortwise.plans import tables
from cohortwise.session import new_work_dir
from cohortwise.sources.records import table_path
from cohortwise.sources.sheets import read_sheet, read_typed_sheet


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each eligible student's latest grades in all courses."""
    output_dir = new_work_dir(spark, "training-table")
    tables.build_training_table(spark, table_path(data_dir, "transcripts"), output_dir)
    return _read_marks(spark, output_dir)


def build_pre_specialization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each eligible student's latest grades in pre-specialization courses, excluding humanities."""
    output_dir = new_work_dir(spark, "leak-free-table")
    catalog_path = table_path(data_dir, "course_catalog")
    tables.build_training_table(
        spark,
        table_path(data_dir, "transcripts"),
        output_dir,
        catalog_path,
        exclude_hu=True,
    )
    return _read_marks(spark, output_dir)


def responses_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leakage-free training table in restartable stages, using only the stored portal responses."""
    output_dir = new_work_dir(spark, "preparation")
    tables.prepare_training_table(
        spark, table_path(data_dir, "portal_responses"), output_dir
    )
    return _read_marks(spark, f"{output_dir}/training_table")


def sample_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 5% sample of the grade sheets and return each sampled row's id, GPA and program."""
    output_dir = new_work_dir(spark, "sample")
    tables.sample_table(spark, table_path(data_dir, "grade_sheets"), output_dir)
    return read_sheet(spark, output_dir).select("id", "gpa", "program")


def _read_marks(spark: SparkSession, path: str) -> DataFrame:
    return unpivot(read_typed_sheet(spark, path))
