"""Jobs that recommend programs with a saved model."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import MODEL_WEIGHT, QUESTIONNAIRE_WEIGHT, SEED
from cohortwise.learning.explanation import explain_students
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.prediction import score_students
from cohortwise.learning.search import DEFAULT_NUM_DRAWS
from cohortwise.operators import blending
from cohortwise.operators.departments import DepartmentCodes
from cohortwise.operators.questionnaire import latest_sittings
from cohortwise.operators.rubric import ScoringKey
from cohortwise.operators.scoring_features import build_student_vectors
from cohortwise.plans.questionnaire import check_rubric
from cohortwise.plans.stages import Report, StageRunner, reported
from cohortwise.plans.tables import build_training_table
from cohortwise.plans.training import select_features, train_best_model
from cohortwise.session import cached
from cohortwise.sources import schemas, versions
from cohortwise.sources.records import read_parquet, read_records, write_parquet


def recommend_by_model(
    spark: SparkSession,
    model: str,
    registrations: str,
    rubrics: str,
    output: str,
    metadata: str | None = None,
) -> Report:
    """Rank the departments for each student using only their registrations. The model's ``metadata`` is optional."""
    loaded_model = ProgramModel.load(spark, model)
    model_metadata = (
        versions.read_document(spark, metadata)
        if metadata and versions.resolve_path(spark, metadata)
        else {}
    )
    department_codes = DepartmentCodes.of(read_records(spark, rubrics, schemas.RUBRIC))
    scores_df = score_students(
        read_records(spark, registrations, schemas.REGISTRATION),
        loaded_model,
        department_codes,
    )
    ranked_df = blending.rank_scores(scores_df, ["student_id", "gpa"])
    recommendations_df = ranked_df.select(
        "student_id", "department", "gpa", "probability", "rank"
    )
    with loaded_model:
        write_stats = write_parquet(
            recommendations_df, output, students=F.count_if(F.col("rank") == 1)
        )
    return reported(
        "recommend_by_model",
        students=write_stats["students"],
        family=loaded_model.learner.summary.settings["family"],
        test_metrics=model_metadata.get("test_metrics"),
    )


def explain_model(
    spark: SparkSession, model: str, registrations: str, output: str
) -> Report:
    """Write each course's signed contribution to a saved forest's top predicted program for each student.

    The report contains each factor's mean absolute contribution, grouped by recommended program.
    """
    with ProgramModel.load(spark, model) as loaded_model:
        vectors_df = build_student_vectors(
            read_records(spark, registrations, schemas.REGISTRATION),
            loaded_model.features,
        )
        contributions_df = explain_students(vectors_df, loaded_model)
        write_stats = write_parquet(
            contributions_df, output, students=F.count_if(F.col("rank") == 1)
        )
    means_df = (
        read_parquet(spark, output, contributions_df)
        .groupBy("program", "factor")
        .agg(F.avg(F.abs("contribution")))
    )
    means_by_program: dict[str, dict[str, float]] = {}
    for program, factor, mean in sorted(means_df.collect()):
        means_by_program.setdefault(program, {})[factor] = mean
    return reported(
        "explain_model",
        students=write_stats["students"],
        mean_absolute_contribution=means_by_program,
    )


def recommend_combined(
    spark: SparkSession,
    model: str,
    registrations: str,
    answers: str,
    rubrics: str,
    output: str,
    model_weight: float = MODEL_WEIGHT,
    questionnaire_weight: float = QUESTIONNAIRE_WEIGHT,
) -> Report:
    """Blend model and questionnaire scores, writing all ``scores`` and each student's ``recommendations``."""
    loaded_model = ProgramModel.load(spark, model)
    rubric_report = check_rubric(spark, rubrics)
    rubrics_df = read_records(spark, rubrics, schemas.RUBRIC)
    scores_df = score_students(
        read_records(spark, registrations, schemas.REGISTRATION),
        loaded_model,
        DepartmentCodes.of(rubrics_df),
    )
    sittings_df = latest_sittings(
        read_records(spark, answers, schemas.ANSWER), ScoringKey.of(rubrics_df)
    )
    with loaded_model, cached(
        blending.blend(scores_df, sittings_df, model_weight, questionnaire_weight)
    ) as blended_df:
        ranked_df = blending.rank_departments(blended_df, ["student_id"]).drop(
            "model_rank"
        )
        column_renames = {
            "model_score": "model_probability",
            "questionnaire_score": "questionnaire_share",
        }
        write_parquet(ranked_df.withColumnsRenamed(column_renames), f"{output}/scores")
        top_departments_df = blending.get_top_departments(blended_df, ["student_id"])
        write_stats = write_parquet(
            top_departments_df,
            f"{output}/recommendations",
            asked=F.count("questionnaire_top"),
        )
    return reported(
        "recommend_combined",
        students=write_stats["rows"],
        with_questionnaire=write_stats["asked"],
        rubric=rubric_report,
    )


def train_and_recommend(
    spark: SparkSession,
    transcripts: str,
    catalog: str,
    registrations: str,
    answers: str,
    rubrics: str,
    output: str,
    grids: dict | None = None,
    draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> Report:
    """Go from transcripts to ``advice/recommendations`` for a cohort, resuming where an earlier run stopped."""
    training_inputs = {"transcripts": transcripts, "catalog": catalog}
    search_settings = {"grids": grids, "draws": draws, "seed": seed}
    cohort_inputs = {
        "registrations": registrations,
        "answers": answers,
        "rubrics": rubrics,
    }
    runner = StageRunner(spark, output)
    table_path = runner.run(
        "training_table", build_training_table, training_inputs, exclude_hu=True
    )
    features_path = runner.run(
        "features",
        select_features,
        {"table": table_path},
        merge_spellings=True,
        seed=seed,
    )
    training_path = runner.run(
        "training",
        train_best_model,
        {"splits": f"{features_path}/splits"},
        **search_settings,
    )
    runner.run(
        "advice",
        recommend_combined,
        {"model": f"{training_path}/model", **cohort_inputs},
    )
    return runner.reports
