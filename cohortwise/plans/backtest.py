"""Backtest yearly retraining to measure how well a model generalizes to later student cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import COURSE_FEATURES, PROGRAMS
from cohortwise.functions.arrays import zeros
from cohortwise.functions.columns import null_to_zero
from cohortwise.functions.marks import MARK_COLUMNS
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.training_set import TrainingSet
from cohortwise.operators import evaluation
from cohortwise.operators.catalog import is_pre_specialization
from cohortwise.operators.departments import DepartmentCodes, encode_declarations
from cohortwise.operators.registrations import course_code
from cohortwise.operators.scoring_features import build_student_vectors
from cohortwise.plans.stages import Report, reported
from cohortwise.session import collect_bounded, materialize, create_small_df
from cohortwise.sources import schemas, versions
from cohortwise.sources.records import read_records, write_parquet

DEPARTMENTS = sorted(PROGRAMS.values())

_PREDICTION_SCHEMA = "id bigint, year int, actual string, attempts bigint, trained_on bigint, scores map<string, double>"


def backtest_retraining(
    spark: SparkSession,
    registrations: str,
    declarations: str,
    catalog: str,
    rubrics: str,
    output: str,
    settings: dict | None = None,
) -> Report:
    """Predict each year's declarations with a forest trained on all earlier years.

    Features use only the pre-specialization marks recorded before the student declared. Writes each year's
    forest to ``models``, the ``predictions``, and the yearly ``metrics``, which are also returned in the report.
    """
    pre_specialization_df = (
        read_records(spark, catalog, schemas.CATALOG)
        .filter(is_pre_specialization())
        .select("code")
        .dropna()
    )
    codes = sorted(
        code for (code,) in collect_bounded(pre_specialization_df.distinct(), "courses")
    )
    # With no pre-specialization courses, use a single all-zero feature so the forest predicts the class priors.
    features = [f"{code}_{suffix}" for code in codes for suffix in COURSE_FEATURES] or [
        None
    ]
    department_codes = DepartmentCodes.of(read_records(spark, rubrics, schemas.RUBRIC))
    declarations_df = encode_declarations(
        read_records(spark, declarations, schemas.DECLARATION), department_codes
    )
    examples_df = materialize(
        _cases(
            read_records(spark, registrations, schemas.REGISTRATION),
            declarations_df,
            codes,
            features,
        )
    )
    forest_settings = ForestSettings(**(settings or {}))
    years = sorted(examples_df.select("year").distinct().collect())

    def predict_year(year: int) -> DataFrame:
        training_set = TrainingSet.of(
            examples_df.filter(F.col("year") < year),
            DEPARTMENTS,
            len(features),
            forest_settings.seed,
        )
        with ProgramModel.train(
            training_set, features, forest_settings, f"{output}/models/{year}"
        ) as model:
            trained_on = F.lit(int(training_set.counts.sum())).cast("bigint")
            scored_df = model.predict(examples_df.filter(F.col("year") == year))
            return materialize(
                scored_df.select(
                    "id", "year", "program", "attempts", trained_on, "scores"
                )
            )

    predictions_df = reduce(
        DataFrame.union,
        (predict_year(year) for (year,) in years[1:]),
        create_small_df(spark, [], _PREDICTION_SCHEMA),
    )
    department_scores_df = predictions_df.select(
        "*", F.explode("scores").alias("department", "probability")
    ).select(
        F.col("id").alias("student_id"),
        "department",
        "year",
        "actual",
        "attempts",
        "trained_on",
        "probability",
    )
    write_parquet(department_scores_df, f"{output}/predictions")
    metrics_df = evaluation.compute_model_metrics(
        evaluation.evaluate_predictions(
            predictions_df.withColumnRenamed("year", "model_name")
        )
    )
    metrics = [
        row.asDict()
        for row in sorted(metrics_df.withColumnRenamed("model_name", "year").collect())
    ]
    versions.write_document(spark, f"{output}/metrics", metrics)
    return reported("backtest_retraining", years=metrics)


def _cases(
    registrations: DataFrame,
    declarations_df: DataFrame,
    codes: Sequence[str],
    features: Sequence[str | None],
) -> DataFrame:
    """Build point-in-time labelled examples for students with a timestamped declaration of a known department."""
    students_df = declarations_df.filter(
        F.col("declared").isin(DEPARTMENTS) & F.col("declared_at").isNotNull()
    )
    prior_registrations_df = materialize(
        registrations.filter(course_code().isin(list(codes)))
        .join(students_df.select("student_id", "declared_at"), "student_id")
        .filter(F.col("recorded_at") < F.col("declared_at"))
        .select(
            "student_id",
            "registration_id",
            *MARK_COLUMNS,
            F.struct("course.code").alias("course"),
        )
    )
    attempts_df = prior_registrations_df.groupBy("student_id").agg(
        F.count_distinct("registration_id").alias("attempts")
    )
    vectors_df = build_student_vectors(
        prior_registrations_df.withColumn("student", F.lit(None).cast(schemas.STUDENT)),
        features,
    )
    return students_df.join(
        attempts_df.join(vectors_df, "student_id"), "student_id", "left"
    ).select(
        F.col("student_id").alias("id"),
        F.year("declared_at").alias("year"),
        F.col("declared").alias("program"),
        null_to_zero("attempts").alias("attempts"),
        F.coalesce("features", zeros(len(features))).alias("features"),
    )
