"""Ingestion queries for portal responses, registrations and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import registrations, responses, transcripts
from cohortwise.plans import ingest
from cohortwise.session import new_work_dir
from cohortwise.sources import schemas
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    read_table,
    table_path,
)


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored responses into accepted and rejected tables and return each response's parse outcome."""
    output_dir = new_work_dir(spark, "classified")
    ingest.classify_responses(
        spark, table_path(data_dir, "portal_responses"), output_dir
    )
    return responses.get_parse_outcomes(
        read_parquet(spark, f"{output_dir}/accepted")
    ).union(read_parquet(spark, f"{output_dir}/rejects"))


def unwrap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten response bodies into one row per course attempt, regardless of payload structure."""
    responses_df = read_table(spark, data_dir, "portal_responses", spread=True)
    return responses.flatten_attempts(
        responses.parse(responses_df, responses.ATTEMPTS_SCHEMA)
    )


def ingest_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one numbered transcript per student, including failures, and return one row per transcript course."""
    output_dir = new_work_dir(spark, "transcripts")
    ingest.ingest_transcripts(
        spark, table_path(data_dir, "portal_responses"), output_dir
    )
    courses_df = transcripts.explode_courses(
        read_records(spark, f"{output_dir}/transcripts", schemas.TRANSCRIPT)
    )
    data_columns = courses_df.drop("error", "failed_original_studentid").columns
    return courses_df.select(
        *data_columns,
        "error",
        courses_df["failed_original_studentid"].alias("failed_source_id"),
    )


def read_transcript_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the transcripts through JSON and return one row per course that has a code."""
    output_dir = new_work_dir(spark, "transcript-files")
    ingest.export_transcripts(spark, table_path(data_dir, "transcripts"), output_dir)
    exported_df = read_records(spark, output_dir, schemas.TRANSCRIPT)
    return transcripts.explode_coded_courses(
        exported_df.select("id", "program", "gpa", "courses")
    )


def flatten_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested registrations into a cleaned, long-format table of course attempts."""
    return registrations.flatten(read_table(spark, data_dir, "registrations"))


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's program, GPA and totals from the first registration that contains them."""
    return registrations.get_student_profiles(
        read_table(spark, data_dir, "registrations")
    )


def nest_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each student's registrations as a nested transcript and return one summary row per transcript."""
    output_dir = new_work_dir(spark, "nested")
    ingest.nest_registrations(spark, table_path(data_dir, "registrations"), output_dir)
    return transcripts.summarize(read_parquet(spark, output_dir))


def latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attempt for each student and course."""
    return registrations.get_latest_attempts(
        read_table(spark, data_dir, "registrations")
    )
