"""Department fit tiers and statistics, computed from students' raw questionnaire totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import MODERATE_FIT_THRESHOLD, STRONG_FIT_THRESHOLD
from cohortwise.functions.columns import named, once, null_to_zero
from cohortwise.functions.statistics import ranked_entries
from cohortwise.operators.questionnaire import SITTING_KEY, explode_department_totals
from cohortwise.operators.ranking import quantile_from_counts, with_running_total
from cohortwise.session import broadcast_if_small

TIERS = ("strong", "moderate", "lower")

_BUCKETS_PER_POINT = 64


def tier(total: Column) -> Column:
    """Map a total to its fit tier."""
    return (
        F.when(total >= STRONG_FIT_THRESHOLD, TIERS[0])
        .when(total >= MODERATE_FIT_THRESHOLD, TIERS[1])
        .otherwise(TIERS[2])
    )


def compute_cumulative_counts(
    totals_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the ``count``, cumulative count (``running``) and ``group_total`` per group and distinct ``total``.

    Percentiles, quartiles and ranks can all be derived from this table, which avoids sorting student rows.
    """
    counts_df = totals_df.groupBy(*group_columns, "total").count()
    bucket = F.floor(F.col("total") * _BUCKETS_PER_POINT)
    return with_running_total(
        counts_df, "running", F.col("count"), "total", bucket, group_columns
    )


def assign_tiers(scored_df: DataFrame) -> DataFrame:
    """Return each department's rank within its sitting, its tier, and its percentile for that version and wave."""
    group_columns = ("rubric_version", "wave", "department")
    total = F.col("total")
    rank = (
        F.size(
            F.filter(F.map_values("totals"), lambda other_total: other_total > total)
        )
        + 1
    )
    ranked_df = explode_department_totals(scored_df, *SITTING_KEY, "totals").select(
        *SITTING_KEY, "department", total, rank.alias("rank")
    )
    percentile = null_to_zero(
        F.try_divide(F.col("running") - F.col("count"), F.col("group_total") - 1)
    )
    percentiles_df = broadcast_if_small(
        compute_cumulative_counts(ranked_df, group_columns).select(
            *group_columns, total, percentile.alias("percentile")
        )
    )
    return ranked_df.join(percentiles_df, [*group_columns, "total"]).select(
        *ranked_df.columns, tier(total).alias("tier"), "percentile"
    )


def summarize_distribution(
    latest_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Compute summary statistics, exact quartiles and tier counts of the totals per cohort and department."""
    students_df = latest_df.join(
        declarations_df.select("student_id", "cohort"), "student_id", "left"
    )
    counts_df = compute_cumulative_counts(
        explode_department_totals(students_df, null_to_zero("cohort").alias("cohort")),
        ("cohort", "department"),
    )
    total, count = F.col("total"), F.col("count")
    num_students = F.sum(count)
    mean = F.sum(total * count) / num_students
    sum_of_squares = F.when(
        F.min(total) < F.max(total),
        F.sum(total * total * count) - num_students * mean * mean,
    )
    quartiles = {
        name: quantile_from_counts(
            total, count, F.col("running"), F.col("group_total"), probability
        )
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    }
    return counts_df.groupBy("cohort", "department").agg(
        num_students.alias("students"),
        mean.alias("mean"),
        F.sqrt(
            F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), num_students - 1)
        ).alias("sd"),
        F.min(total).alias("minimum"),
        *named(quartiles),
        F.max(total).alias("maximum"),
        *named(
            {
                name: F.sum(F.when(tier(total) == name, count).otherwise(0))
                for name in TIERS
            }
        ),
    )


def find_multiple_fits(
    latest_df: DataFrame, threshold: float = STRONG_FIT_THRESHOLD
) -> DataFrame:
    """Return students who reach ``threshold`` in two or more departments, listed by descending total."""
    strong_fits = ranked_entries(
        F.map_filter("totals", lambda _, total: total >= threshold)
    )
    top_total, second_total = (F.get("strong", index)["value"] for index in (0, 1))
    return (
        latest_df.withColumn("strong", once(strong_fits))
        .filter(F.size("strong") >= 2)
        .select(
            *SITTING_KEY,
            F.size("strong").alias("strong_count"),
            F.array_join("strong.key", ",").alias("departments"),
            top_total.alias("top_total"),
            (top_total - second_total).alias("gap"),
        )
    )
