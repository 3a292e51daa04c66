"""Data quality audits and profiling for training and scoring data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import audits, features, registrations
from cohortwise.operators.scoring_features import (
    build_student_vectors,
    build_paired_vectors,
)
from cohortwise.operators.transcripts import count_programs
from cohortwise.queries.warehouse import Warehouse
from cohortwise.sources.records import read_table


def program_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per program name variant and report which program filters match each variant."""
    return count_programs(read_table(spark, data_dir, "transcripts"))


def course_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course codes used as training columns under each combination of the two course filters."""
    warehouse = Warehouse(spark, data_dir)
    return audits.audit_course_filters(
        warehouse.table("transcripts"), warehouse.table("course_catalog")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, retained and dropped rows at each data preparation stage."""
    warehouse = Warehouse(spark, data_dir)
    return audits.count_rows_by_stage(
        warehouse.table("transcripts"), warehouse.table("course_catalog")
    )


def course_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage per course: how strongly enrollment alone predicts a student's program."""
    warehouse = Warehouse(spark, data_dir)
    return audits.audit_leakage(
        warehouse.table("transcripts"), warehouse.table("course_catalog")
    )


def retake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retakes, grades overwritten by ungraded retakes, and the mean change in result per course."""
    return registrations.audit_retakes(read_table(spark, data_dir, "registrations"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and dispersion between the training table and the scoring cohort."""
    grade_sheet = features.MarkSheet.of(
        read_table(spark, data_dir, "grade_sheets", spread=True)
    )
    feature_names, feature_sources = zip(*grade_sheet.features)
    cohort_vectors_df = build_student_vectors(
        read_table(spark, data_dir, "registrations"), feature_sources
    )
    return features.compute_feature_drift(
        features.build_feature_matrix(grade_sheet), cohort_vectors_df, feature_names
    )


def scoring_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students affected by training-serving skew caused solely by differences in missing value handling."""
    grade_sheet = features.MarkSheet.of(read_table(spark, data_dir, "grade_sheets"))
    feature_names, feature_sources = zip(*grade_sheet.features)
    registrations_df = read_table(spark, data_dir, "registrations")
    return features.compute_training_serving_skew(
        build_paired_vectors(
            registrations_df,
            feature_sources,
            features.compute_gpa_median(grade_sheet.rows),
        ),
        feature_names,
    )


def approx_course_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate student count and approximate result quantiles for each course."""
    return registrations.approximate_course_stats(
        read_table(spark, data_dir, "registrations")
    )


def approx_gpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate GPA quartiles per program, plus an overall row with an empty program value."""
    return features.approximate_gpa_quartiles(
        read_table(spark, data_dir, "grade_sheets")
    )
