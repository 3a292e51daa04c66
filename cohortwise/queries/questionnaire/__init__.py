"""Queries that score the preference questionnaire and measure its reliability and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import fit, funnel, questionnaire, rubric, validity
from cohortwise.plans.questionnaire import check_rubric, revise_rubric
from cohortwise.queries.warehouse import Warehouse
from cohortwise.session import materialize, new_work_dir
from cohortwise.sources.records import read_parquet, table_path, table_paths


def load_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rubric as a flat points table, logging any entries that scoring ignores."""
    check_rubric(spark, table_path(data_dir, "rubrics"))
    return rubric.build_points_table(Warehouse(spark, data_dir).table("rubrics"))


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each questionnaire attempt's final answers, with points per question and department."""
    return questionnaire.explode_item_scores(Warehouse(spark, data_dir).sittings())


def score_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total score and preference share per questionnaire attempt and department."""
    warehouse = Warehouse(spark, data_dir)
    attempts_df = questionnaire.get_final_answers(
        warehouse.table("questionnaire_answers"), warehouse.key
    )
    scored_df = questionnaire.score_sittings(
        questionnaire.flag_latest(attempts_df, warehouse.key), warehouse.key
    )
    return questionnaire.explode_department_scores(scored_df, "is_latest")


def questionnaire_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics per question: attempts reaching it, drop-offs, answers, changes and response time."""
    warehouse = Warehouse(spark, data_dir)
    return funnel.build_question_funnel(
        warehouse.table("questionnaire_answers"), warehouse.key
    )


def fit_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, fit tier and percentile of each department for every questionnaire attempt."""
    return fit.assign_tiers(
        materialize(
            Warehouse(spark, data_dir)
            .sittings()
            .select(*questionnaire.SITTING_KEY, "totals")
        )
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of department totals within each cohort."""
    warehouse = Warehouse(spark, data_dir)
    return fit.summarize_distribution(
        warehouse.latest_sittings(), warehouse.declarations()
    )


def multi_fit_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who are a strong fit for multiple departments and should be referred to an advisor."""
    return fit.find_multiple_fits(Warehouse(spark, data_dir).latest_sittings())


def agreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the top-scoring department matches the declared department or the advisor's choice."""
    warehouse = Warehouse(spark, data_dir)
    return validity.compute_agreement_rates(
        warehouse.latest_sittings(), warehouse.declarations()
    )


def satisfaction_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satisfaction and regret for students with and without a strong match to their declared department."""
    warehouse = Warehouse(spark, data_dir)
    return validity.summarize_satisfaction_by_match(
        warehouse.latest_sittings(), warehouse.declarations()
    )


def annual_regret_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-declaration regret rates per department and year."""
    return validity.compute_annual_regret(Warehouse(spark, data_dir).declarations())


def item_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each question's points predict later satisfaction with the declared department."""
    warehouse = Warehouse(spark, data_dir)
    return validity.compute_item_satisfaction(
        warehouse.latest_sittings(), warehouse.declarations()
    )


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify answer options that are never selected, always selected, or award points to the wrong department."""
    warehouse = Warehouse(spark, data_dir)
    return validity.compute_answer_distribution(
        warehouse.latest_sittings(), warehouse.declarations(), warehouse.key
    )


def rescore_across_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore answers under other rubric versions to identify students whose top department changes."""
    warehouse = Warehouse(spark, data_dir)
    attempts_df = questionnaire.get_final_answers(
        warehouse.table("questionnaire_answers"), warehouse.key
    )
    return questionnaire.rescore(attempts_df, warehouse.key)


def refit_rubric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the next rubric version on declarations, satisfaction and regret, save it and return its points."""
    output_dir = new_work_dir(spark, "revised-rubric")
    revise_rubric(
        spark,
        *table_paths(data_dir, "questionnaire_answers", "rubrics", "declarations"),
        output_dir,
    )
    return read_parquet(spark, f"{output_dir}/points")


def department_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between departments and flag pairs the questionnaire cannot distinguish."""
    warehouse = Warehouse(spark, data_dir)
    totals_df = warehouse.latest_sittings().select(
        "student_id", "rubric_version", "totals"
    )
    return validity.compute_department_correlation(
        materialize(totals_df), warehouse.key
    )


def compare_rubric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual validation report comparing each rubric version's metrics to targets and the first version."""
    warehouse = Warehouse(spark, data_dir)
    attempts_df = materialize(warehouse.sittings().drop("answers", "given", "shares"))
    return validity.build_version_report(
        attempts_df, warehouse.declarations(), warehouse.key
    )
