"""Blend model probabilities with questionnaire shares into ranked recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.domain import MODEL_WEIGHT, QUESTIONNAIRE_WEIGHT
from cohortwise.functions.columns import once, null_to_zero
from cohortwise.functions.statistics import ranked_entries, top_entry
from cohortwise.operators.departments import SCORE_KEY

# Display labels shown to advisors for the three scores.
SCORE_TYPES = {
    "model_score": "1. Academic Model",
    "questionnaire_score": "2. Questionnaire",
    "combined": "3. Combined Final",
}


def blend(
    scores_df: DataFrame,
    submissions_df: DataFrame,
    model_weight: float = MODEL_WEIGHT,
    questionnaire_weight: float = QUESTIONNAIRE_WEIGHT,
) -> DataFrame:
    """Join ``scores`` maps to questionnaire submissions, adding ``shares``, ``mode`` and ``blended``.

    Expects at most one submission per student. A department missing from either side counts as zero on that side.
    Students without a submission fall back to the model scores.
    """
    has_submission = F.col("shares").isNotNull()
    preferences_df = submissions_df.select(
        "student_id", once(F.col("shares")).alias("shares")
    )
    return scores_df.join(preferences_df, "student_id", "left").withColumns(
        {
            "mode": F.when(has_submission, "combined").otherwise("model_only"),
            "blended": F.when(
                has_submission, _weighted_scores(model_weight, questionnaire_weight)
            ).otherwise(F.col("scores")),
        }
    )


def rank_scores(scores_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode a ``scores`` map into one row per ``department``, with its ``probability`` and ``rank``."""
    ranked_df = scores_df.select(
        *key_cols, F.posexplode(ranked_entries(F.col("scores"))).alias("index", "entry")
    )
    return ranked_df.select(
        *key_cols,
        F.col("entry.key").alias("department"),
        F.col("entry.value").alias("probability"),
        (F.col("index") + 1).alias("rank"),
    )


def rank_departments(
    blended_df: DataFrame, key_cols: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Return one row per department with its three scores, blended ``rank`` and ``model_rank``."""
    model_scores = F.transform_values(
        "blended", lambda code, _: null_to_zero(F.try_element_at("scores", code))
    )
    department = F.col("entry.key")
    share = F.when(
        F.col("shares").isNotNull(),
        null_to_zero(F.try_element_at("shares", department)),
    )
    return (
        blended_df.withColumn("model_order", ranked_entries(model_scores)["key"])
        .select(
            "*", F.posexplode(ranked_entries(F.col("blended"))).alias("index", "entry")
        )
        .select(
            *key_cols,
            department.alias("department"),
            "mode",
            null_to_zero(F.try_element_at("scores", department)).alias("model_score"),
            share.alias("questionnaire_score"),
            F.col("entry.value").alias("combined"),
            (F.col("index") + 1).alias("rank"),
            F.array_position("model_order", department).cast("int").alias("model_rank"),
        )
    )


def get_top_departments(
    blended_df: DataFrame, key_cols: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Return the top department and its score for the model, the questionnaire and their blend."""
    top_entries_df = blended_df.withColumns(
        {name: top_entry(F.col(name)) for name in ("scores", "shares", "blended")}
    )
    return top_entries_df.select(
        *key_cols,
        "mode",
        F.col("scores.key").alias("model_top"),
        F.col("scores.value").alias("model_score"),
        F.col("shares.key").alias("questionnaire_top"),
        F.col("shares.value").alias("questionnaire_score"),
        F.col("blended.key").alias("recommended"),
        F.col("blended.value").alias("score"),
    )


def build_comparison_table(
    blended_df: DataFrame, key_cols: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Return each department's ``position`` and a column per score type, for students with a submission."""
    ranked_df = rank_departments(
        blended_df.filter(F.col("mode") == "combined"), key_cols
    )
    return ranked_df.select(
        *key_cols, "department", *SCORE_TYPES, F.col("rank").alias("position")
    )


def unpivot_comparison_table(comparison_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``build_comparison_table`` to long format, with one row per ``score_type`` label."""
    key_cols = comparison_df.drop(*SCORE_TYPES, "position").columns
    score_cols = [F.col(name).alias(label) for name, label in SCORE_TYPES.items()]
    long_df = comparison_df.unpivot(
        [*key_cols, "position"], score_cols, "score_type", "probability"
    )
    return long_df.select(*key_cols, "score_type", "probability", "position")


def forecast_demand(blended_df: DataFrame, declarations_df: DataFrame) -> DataFrame:
    """Aggregate recommended, expected, declared and followed student counts per model, cohort and department."""
    students_df = blended_df.join(
        declarations_df.select("student_id", "cohort", "declared"), "student_id", "left"
    )
    is_recommended = F.col("rank") == 1
    is_declared = F.col("declared") == F.col("department")
    return (
        rank_departments(students_df, ["model_name", "cohort", "declared"])
        .groupBy("model_name", null_to_zero("cohort").alias("cohort"), "department")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_recommended).alias("recommended"),
            F.sum("combined").alias("expected"),
            F.count_if(is_declared).alias("declared"),
            F.count_if(is_recommended & is_declared).alias("followed"),
        )
    )


def tune_weight(
    blended_df: DataFrame, declarations_df: DataFrame, step: int = 10
) -> DataFrame:
    """Grid-search model weights from 0 to 100 percent, measuring each blend's accuracy against declared departments."""
    labels_df = declarations_df.select("student_id", "declared").dropna()
    labelled_df = blended_df.filter(F.col("mode") == "combined").join(
        labels_df, "student_id"
    )
    model_percent = F.col("model_percent")
    prediction = top_entry(
        _weighted_scores(model_percent / 100, 1 - model_percent / 100)
    )["key"]
    trials_df = (
        labelled_df.withColumn(
            "model_percent", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step)))
        )
        .groupBy("model_name", "model_percent")
        .agg(
            F.count("*").alias("cases"),
            F.sum((prediction == F.col("declared")).cast("int")).alias("hits"),
        )
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("hits"), F.abs(model_percent - 50), model_percent
    )
    return trials_df.withColumns(
        {
            "accuracy": F.col("hits") / F.col("cases"),
            "best": F.row_number().over(rank_window) == 1,
        }
    )


def _weighted_scores(
    model_weight: Column | float, questionnaire_weight: Column | float
) -> Column:
    def weighted_sum(_: Column, score: Column, share: Column) -> Column:
        return (
            null_to_zero(score) * model_weight
            + null_to_zero(share) * questionnaire_weight
        )

    return F.map_zip_with("scores", "shares", weighted_sum)
