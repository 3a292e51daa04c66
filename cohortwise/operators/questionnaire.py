"""Aggregate answer events into scored questionnaire sittings.

Each sitting is reduced to one row by a single aggregation with fixed-size state. Item scores, totals, shares and
ranks are then computed within that row, without a join or another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.arrays import array_sum, vector_sum, zeros
from cohortwise.functions.columns import constant, is_true
from cohortwise.functions.statistics import COMPARISON_DECIMALS, top_entry
from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.operators.rubric import ScoringKey

SITTING_KEY = ("student_id", "rubric_version", "wave")
RECENCY_ORDER = ("wave", "rubric_version")


def get_final_answers(events_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Return one row per sitting of a known version, with the latest answer to each question in ``answers``.

    Duplicate and out-of-order events do not affect the result. ``events_df`` may be a streaming DataFrame.
    """
    question_index = (
        F.array_position(
            constant(scoring_key.question_ids, "array<string>"), F.col("question_id")
        )
        - 1
    )
    known_events_df = events_df.filter(
        F.col("rubric_version").isin(scoring_key.versions)
    ).select(
        *SITTING_KEY,
        question_index.alias("slot"),
        F.struct("answered_at", "event_id", "answer_id").alias("event"),
    )
    answer_exprs = (
        f"max(event) FILTER (WHERE slot = {index}).answer_id"
        for index in range(len(scoring_key.question_ids))
    )
    return known_events_df.groupBy(*SITTING_KEY).agg(
        F.expr(f"array({', '.join(answer_exprs)})")
        .cast("array<string>")
        .alias("answers")
    )


def score_sittings(
    sittings_df: DataFrame,
    scoring_key: ScoringKey,
    version_column: str = "rubric_version",
) -> DataFrame:
    """Score the output of ``get_final_answers`` using the rubric version in ``version_column``.

    Adds the rubric's ``departments`` and ``question_ids``; ``given`` (the answer to each question); ``items``
    (points by question and department); ``totals`` and ``shares`` (maps keyed by department); ``answered``
    (the number of questions with a valid answer) and ``complete``.
    """
    rubric = scoring_key.version(F.col(version_column))
    num_departments = F.size("departments")

    def get_answer(question: Column) -> Column:
        return F.get("answers", question["slot"])

    def compute_share(_: Column, total: Column) -> Column:
        return F.when(F.col("overall") > 0, total / F.col("overall")).otherwise(
            1 / num_departments
        )

    lookup_columns = {
        "departments": rubric["departments"],
        "question_ids": rubric["questions"]["id"],
        "given": F.transform(rubric["questions"], get_answer),
        "items": F.transform(
            rubric["questions"],
            lambda question: question["points"][get_answer(question)],
        ),
    }
    department_totals = F.transform(
        vector_sum(F.array_compact("items"), num_departments),
        lambda total: F.round(total, COMPARISON_DECIMALS),
    )
    score_columns = {
        "answered": F.size(F.array_compact("items")),
        "items": F.transform(
            "items", lambda item: F.coalesce(item, zeros(num_departments))
        ),
        "totals": F.map_from_arrays("departments", department_totals),
    }
    return (
        sittings_df.withColumns(lookup_columns)
        .withColumns(score_columns)
        .withColumn(
            "overall", F.round(array_sum(F.map_values("totals")), COMPARISON_DECIMALS)
        )
        .withColumn("shares", F.transform_values("totals", compute_share))
        .withColumn("complete", F.col("answered") == F.size("question_ids"))
        .drop("overall")
    )


def score_events(events_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Aggregate events into sittings and score each one using its own rubric version."""
    return score_sittings(get_final_answers(events_df, scoring_key), scoring_key)


def keep_latest(sittings_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Return each student's latest sitting, by wave and then version, among the versions that produce totals."""
    return get_latest_per_key(
        _filter_ranking_versions(sittings_df, scoring_key),
        ["student_id"],
        RECENCY_ORDER,
    )


def latest_sittings(events_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Return each student's latest sitting with its scores."""
    return score_sittings(
        keep_latest(get_final_answers(events_df, scoring_key), scoring_key), scoring_key
    )


def flag_latest(sittings_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Add ``is_latest`` to flag the sittings that ``keep_latest`` returns. Only aggregated sittings are shuffled."""
    recency = F.when(
        F.col("rubric_version").isin(scoring_key.ranking_versions),
        F.struct(*RECENCY_ORDER),
    )
    return sittings_df.withColumn(
        "is_latest",
        is_true(recency == F.max(recency).over(Window.partitionBy("student_id"))),
    )


def explode_item_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row per sitting, question and department, with the final answer and its points."""
    questions = F.inline(F.arrays_zip("question_ids", "given", "items")).alias(
        "question_id", "answer_id", "item"
    )
    departments = F.inline(F.arrays_zip("departments", "item")).alias(
        "department", "points"
    )
    return (
        scored_df.select(*SITTING_KEY, "complete", "departments", questions)
        .select("*", departments)
        .select(
            *SITTING_KEY, "question_id", "department", "answer_id", "points", "complete"
        )
    )


def explode_department_totals(
    scored_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per sitting and ``department``, with its ``total`` and the given columns."""
    # With a plain explode, Catalyst would infer a non-empty filter and evaluate the scoring expression twice.
    return scored_df.select(
        *columns, F.explode_outer("totals").alias("department", "total")
    ).dropna(subset="department")


def explode_department_scores(scored_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per sitting and ``department``, with its ``total``, its ``share`` and the given columns."""
    share = F.col("shares")[F.col("department")]
    totals_df = explode_department_totals(scored_df, *SITTING_KEY, *columns, "shares")
    return totals_df.select(
        *SITTING_KEY, "department", "total", share.alias("share"), *columns
    )


def rescore(sittings_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Rescore the output of ``get_final_answers`` under each ranking version and count top-department transitions."""
    top_department = top_entry(F.col("totals"))["key"]
    baseline_df = score_sittings(
        _filter_ranking_versions(sittings_df, scoring_key), scoring_key
    ).select("rubric_version", "answers", top_department.alias("old_top"))
    per_version_df = baseline_df.withColumn(
        "scored_as", F.explode(constant(scoring_key.ranking_versions, "array<string>"))
    )
    return (
        score_sittings(per_version_df, scoring_key, "scored_as")
        .groupBy(
            "rubric_version", "scored_as", "old_top", top_department.alias("new_top")
        )
        .agg(F.count("*").alias("sittings"))
    )


def _filter_ranking_versions(
    sittings_df: DataFrame, scoring_key: ScoringKey
) -> DataFrame:
    return sittings_df.filter(
        F.col("rubric_version").isin(scoring_key.ranking_versions)
    )
