"""Recommendation queries based on newly trained models and on scores logged by earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.domain import MODEL_WEIGHT, QUESTIONNAIRE_WEIGHT
from cohortwise.learning.dataset import FINAL_FIT_SPLITS, Dataset
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSettings
from cohortwise.operators import blending
from cohortwise.operators.departments import standardize_scores
from cohortwise.plans import recommendation
from cohortwise.plans.monitoring import export_comparison
from cohortwise.plans.training import read_labelled_sheet
from cohortwise.queries.warehouse import Warehouse
from cohortwise.session import new_work_dir
from cohortwise.sources.records import read_parquet, table_path, table_paths

# Keep recommendation models small enough to broadcast to the executors.
RECOMMENDER_FOREST_SETTINGS = ForestSettings(
    EXTRA_TREES, trees=100, max_depth=12, min_leaf=2
)
RECOMMENDER_PARAM_GRID = {
    "trees": [100],
    "max_depth": [8, 12],
    "min_leaf": [2, 4],
    "max_features": ["sqrt", "log2"],
}


def train_advising_model(spark: SparkSession, data_dir: str) -> str:
    """Train and calibrate a model on the grade sheets and return the saved model's path."""
    model_path = new_work_dir(spark, "advising-model")
    dataset = Dataset.of(
        read_labelled_sheet(spark, [table_path(data_dir, "grade_sheets")])
    )
    ProgramModel.train(
        dataset.training_set(*FINAL_FIT_SPLITS),
        dataset.sources,
        RECOMMENDER_FOREST_SETTINGS,
        model_path,
        calibrate=True,
    )
    return model_path


def recommend_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments for each student with a saved, calibrated model, using only their registrations."""
    output_dir = new_work_dir(spark, "ranking")
    model_path = train_advising_model(spark, data_dir)
    recommendation.recommend_by_model(
        spark,
        model_path,
        *table_paths(data_dir, "registrations", "rubrics"),
        output_dir,
    )
    return read_parquet(spark, output_dir)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course and GPA contributions to the random forest probability of each student's predicted program."""
    output_dir = new_work_dir(spark, "explanations")
    registrations_path = table_path(data_dir, "registrations")
    dataset = Dataset.of(
        read_labelled_sheet(spark, [table_path(data_dir, "grade_sheets")])
    )
    ProgramModel.train(
        dataset.training_set("train"),
        dataset.sources,
        ForestSettings(),
        f"{output_dir}/model",
    )
    recommendation.explain_model(
        spark, f"{output_dir}/model", registrations_path, f"{output_dir}/explanations"
    )
    return read_parquet(spark, f"{output_dir}/explanations")


def recommend_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments for each student by blending a saved model's scores with their questionnaire scores."""
    output_dir = new_work_dir(spark, "advice")
    model_path = train_advising_model(spark, data_dir)
    input_paths = table_paths(
        data_dir, "registrations", "questionnaire_answers", "rubrics"
    )
    recommendation.recommend_combined(spark, model_path, *input_paths, output_dir)
    return read_parquet(spark, f"{output_dir}/scores")


def transcripts_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from transcripts through model selection and return each student's recommendation."""
    output_dir = new_work_dir(spark, "end-to-end")
    input_paths = table_paths(
        data_dir,
        "transcripts",
        "course_catalog",
        "registrations",
        "questionnaire_answers",
        "rubrics",
    )
    param_grids = {
        RANDOM_FOREST: RECOMMENDER_PARAM_GRID,
        EXTRA_TREES: RECOMMENDER_PARAM_GRID,
    }
    recommendation.train_and_recommend(spark, *input_paths, output_dir, param_grids)
    return read_parquet(spark, f"{output_dir}/advice/recommendations").drop(
        "model_score", "questionnaire_score"
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map logged labels to department codes and sum the probabilities of equivalent labels."""
    warehouse = Warehouse(spark, data_dir)
    return standardize_scores(warehouse.table("model_scores"), warehouse.codes)


def blend_scores(
    spark: SparkSession,
    data_dir: str,
    model_weight: float = MODEL_WEIGHT,
    questionnaire_weight: float = QUESTIONNAIRE_WEIGHT,
) -> DataFrame:
    """Blend logged probabilities with questionnaire shares and rank departments per student and model."""
    return blending.rank_departments(
        _blend_warehouse_scores(
            Warehouse(spark, data_dir), model_weight, questionnaire_weight
        )
    )


def compare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export model, questionnaire and combined scores in long and wide format, and return the long one for charts."""
    output_dir = new_work_dir(spark, "comparison")
    export_comparison(
        spark,
        *table_paths(data_dir, "model_scores", "questionnaire_answers", "rubrics"),
        output_dir,
    )
    return read_parquet(spark, f"{output_dir}/chart")


def compare_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model, questionnaire and combined scores in wide format for tabular display."""
    return blending.build_comparison_table(
        _blend_warehouse_scores(Warehouse(spark, data_dir))
    )


def recommend_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's top department by model, questionnaire and blended score, for each logged model."""
    return blending.get_top_departments(
        _blend_warehouse_scores(Warehouse(spark, data_dir))
    )


def program_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per cohort and department and compare it with the same students' declarations."""
    warehouse = Warehouse(spark, data_dir)
    return blending.forecast_demand(
        _blend_warehouse_scores(warehouse), warehouse.declarations()
    )


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each weighting of model and questionnaire scores predicts declared departments."""
    warehouse = Warehouse(spark, data_dir)
    return blending.tune_weight(
        _blend_warehouse_scores(warehouse), warehouse.declarations()
    )


def _blend_warehouse_scores(warehouse: Warehouse, *weights: float) -> DataFrame:
    return blending.blend(
        warehouse.logged_scores(), warehouse.latest_sittings(), *weights
    )
