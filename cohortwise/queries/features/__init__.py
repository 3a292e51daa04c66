"""Feature engineering for training and scoring, plus dataset splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import constant
from cohortwise.learning.dataset import FINAL_FIT_SPLITS, Dataset
from cohortwise.operators import features, sampling, scoring_features
from cohortwise.operators.catalog import is_pre_specialization
from cohortwise.operators.training_table import pivot, get_retained_codes
from cohortwise.plans.training import write_selected_columns, split_table
from cohortwise.session import materialize, new_work_dir
from cohortwise.sources.records import read_parquet, read_table, table_path


def engineer_course_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six non-null numeric features for each student and course in the grade sheets."""
    return features.engineer(_sheet(spark, data_dir))


def impute_gpa_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's GPA, imputing missing values with the exact median."""
    gpa_df = read_table(spark, data_dir, "grade_sheets").select("id", "gpa")
    return features.impute_gpa(gpa_df, features.compute_gpa_median(gpa_df))


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix: one row per labelled student, with the label and one column per feature."""
    grade_sheet = _sheet(spark, data_dir)
    return features.expand_feature_columns(
        features.build_feature_matrix(grade_sheet),
        [feature.name for feature in grade_sheet.features],
    )


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the model uses each column of the leakage-free training table, with academic standing added."""
    output_dir = new_work_dir(spark, "columns")
    pre_specialization_df = read_table(spark, data_dir, "course_catalog").filter(
        is_pre_specialization()
    )
    course_codes = get_retained_codes(
        read_table(spark, data_dir, "transcripts"),
        pre_specialization_df,
        exclude_hu=True,
    )
    training_df = pivot(
        read_table(spark, data_dir, "transcripts", spread=True),
        course_codes,
        with_standing=True,
    )
    write_selected_columns(materialize(training_df), output_dir)
    return read_parquet(spark, f"{output_dir}/columns")


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean, variance and whether it passes the variance threshold."""
    grade_sheet = _sheet(spark, data_dir)
    return features.compute_variance_mask(
        features.build_feature_matrix(grade_sheet),
        [feature.name for feature in grade_sheet.features],
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's label index, class size and class weight, and the fold count the class sizes allow."""
    return features.compute_class_weights(read_table(spark, data_dir, "grade_sheets"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an exactly stratified 65/15/20 split and return each student's split assignment and class sizes."""
    output_dir = new_work_dir(spark, "splits")
    split_table(spark, [table_path(data_dir, "grade_sheets")], output_dir)
    dataset = Dataset.load(spark, output_dir)
    split_sizes = constant(dataset.sizes, "map<string, array<bigint>>")[
        F.col("program")
    ]
    return (
        dataset.part(*FINAL_FIT_SPLITS)
        .union(dataset.part("test"))
        .select(
            "id",
            "program",
            "split",
            F.col("split").isin(*FINAL_FIT_SPLITS).alias("final_fit"),
            *(
                split_sizes[index].alias(f"class_{split}")
                for index, split in enumerate(sampling.SPLITS)
            ),
        )
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled student to a shuffled, stratified cross-validation fold."""
    grade_sheets_df = read_table(spark, data_dir, "grade_sheets")
    labelled_df = grade_sheets_df.select(
        "id", features.parse_label(F.col("program")).alias("program")
    ).dropna()
    fold_col, fold_sizes = sampling.plan_folds(labelled_df)
    return labelled_df.withColumns(
        {
            "fold": fold_col,
            "folds": F.lit(max(map(len, fold_sizes.values()), default=0)),
        }
    )


def align_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's input features for every registered model, in the model's saved feature order."""
    model_features = scoring_features.get_registered_features(
        read_table(spark, data_dir, "model_registry")
    )
    return scoring_features.align_features(
        read_table(spark, data_dir, "registrations"), model_features
    )


def courses_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each model's graded courses appear in each student's record."""
    model_features = scoring_features.get_registered_features(
        read_table(spark, data_dir, "model_registry")
    )
    return scoring_features.count_matched_courses(
        read_table(spark, data_dir, "registrations"), model_features
    )


def _sheet(spark: SparkSession, data_dir: str) -> features.MarkSheet:
    return features.MarkSheet.of(
        read_table(spark, data_dir, "grade_sheets", spread=True)
    )
