"""Jobs that compare and calibrate the probabilities logged by earlier models."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import MODEL_WEIGHT, QUESTIONNAIRE_WEIGHT
from cohortwise.learning.calibration import fit_sigmoids
from cohortwise.operators.blending import (
    blend,
    unpivot_comparison_table,
    build_comparison_table,
)
from cohortwise.operators.departments import (
    DepartmentCodes,
    encode_declarations,
    build_score_maps,
    standardize_scores,
)
from cohortwise.operators.evaluation import join_declared_labels
from cohortwise.operators.questionnaire import latest_sittings
from cohortwise.operators.rubric import ScoringKey
from cohortwise.plans.stages import Report, reported
from cohortwise.sources import schemas
from cohortwise.sources.records import read_parquet, read_records, write_parquet

SIGMOID_KEYS = ("model_name", "department")


def export_comparison(
    spark: SparkSession,
    scores: str,
    answers: str,
    rubrics: str,
    output: str,
    model_weight: float = MODEL_WEIGHT,
    questionnaire_weight: float = QUESTIONNAIRE_WEIGHT,
) -> Report:
    """Write model, questionnaire and blended scores for advisors, in wide (``table``) and long (``chart``) format."""
    rubrics_df = read_records(spark, rubrics, schemas.RUBRIC)
    scores_df = build_score_maps(
        read_records(spark, scores, schemas.MODEL_SCORE), DepartmentCodes.of(rubrics_df)
    )
    sittings_df = latest_sittings(
        read_records(spark, answers, schemas.ANSWER), ScoringKey.of(rubrics_df)
    )
    comparison_df = build_comparison_table(
        blend(scores_df, sittings_df, model_weight, questionnaire_weight)
    )
    write_stats = write_parquet(comparison_df, f"{output}/table")
    write_parquet(
        unpivot_comparison_table(read_parquet(spark, f"{output}/table", comparison_df)),
        f"{output}/chart",
    )
    return reported("export_comparison", **write_stats)


def fit_calibration(
    spark: SparkSession, scores: str, declarations: str, rubrics: str, output: str
) -> Report:
    """Fit a calibration sigmoid per model and department on logged scores and declarations, and save the coefficients."""
    department_codes = DepartmentCodes.of(read_records(spark, rubrics, schemas.RUBRIC))
    scores_df = standardize_scores(
        read_records(spark, scores, schemas.MODEL_SCORE), department_codes
    )
    labelled_df = join_declared_labels(
        scores_df,
        encode_declarations(
            read_records(spark, declarations, schemas.DECLARATION), department_codes
        ),
    )
    labelled_df = labelled_df.withColumns(
        {
            "score": F.col("probability"),
            "positive": F.col("department") == F.col("actual"),
        }
    )
    sigmoids_df = fit_sigmoids(labelled_df, SIGMOID_KEYS)
    not_converged = [
        row.asDict()
        for row in sigmoids_df.filter(~F.col("converged"))
        .select(*SIGMOID_KEYS)
        .collect()
    ]
    write_stats = write_parquet(sigmoids_df.coalesce(1), output)
    return reported(
        "fit_calibration", sigmoids=write_stats["rows"], not_converged=not_converged
    )
