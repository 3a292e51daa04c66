"""Measure how well the questionnaire predicts students' declared departments and later satisfaction.

``latest_sittings`` holds each student's latest scored sitting, and ``declarations`` holds declarations
with department codes.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.domain import STRONG_FIT_THRESHOLD, METRIC_TARGETS
from cohortwise.functions.columns import constant, is_true, once, null_to_zero
from cohortwise.functions.statistics import (
    COMPARISON_DECIMALS,
    pearson,
    meets_target,
    top_entry,
)
from cohortwise.operators import reliability
from cohortwise.operators.fit import compute_cumulative_counts
from cohortwise.operators.questionnaire import (
    SITTING_KEY,
    explode_department_totals,
    keep_latest,
)
from cohortwise.operators.rubric import ScoringKey
from cohortwise.session import broadcast_if_small, create_small_df


def compute_agreement_rates(
    latest_sittings: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Compute how often the top department matches the declared one and the advised one, and compare with the targets."""
    top_departments = latest_sittings.select(
        "student_id", "rubric_version", top_entry(F.col("totals"))["key"].alias("top")
    )
    outcome_columns = ["declared", F.col("advised").alias("advisor")]
    return (
        top_departments.join(declarations, "student_id")
        .unpivot(["rubric_version", "top"], outcome_columns, "outcome", "code")
        .filter(F.col("code").isNotNull())
        .groupBy("rubric_version", "outcome")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("top") == F.col("code")).alias("matches"),
        )
        .withColumns(
            {
                "rate": F.col("matches") / F.col("students"),
                "target": _metric_target(_match_metric_name()),
            }
        )
        .withColumn("passed", F.col("rate") >= F.col("target"))
    )


def summarize_satisfaction_by_match(
    latest_sittings: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Summarize satisfaction and regret by strength of match with the declared department: high, lower and all."""
    match_score = F.col("match")
    satisfaction = F.col("satisfaction")
    joined = latest_sittings.join(declarations, "student_id").withColumn(
        "match", once(F.try_element_at("totals", "declared"))
    )
    match_groups = F.array(
        F.when(match_score >= STRONG_FIT_THRESHOLD, "high").otherwise("lower"),
        F.lit("all"),
    )
    return (
        joined.filter(match_score.isNotNull())
        .withColumn("match_group", F.explode(match_groups))
        .groupBy("rubric_version", "match_group")
        .agg(
            F.count("*").alias("students"),
            F.count(satisfaction).alias("rated"),
            F.avg(satisfaction).alias("mean_satisfaction"),
            F.avg(F.col("regret").cast("int")).alias("regret_rate"),
            pearson(match_score, satisfaction).alias("correlation"),
        )
    )


def compute_item_satisfaction(
    latest_sittings: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Correlate each question's points for the declared department with later satisfaction."""
    rated = latest_sittings.join(
        declarations.filter(F.col("satisfaction").isNotNull()), "student_id"
    )
    with_position = rated.withColumn(
        "place", F.array_position("departments", F.col("declared")).cast("int")
    )
    items = with_position.filter(F.col("place") > 0).select(
        "rubric_version",
        "satisfaction",
        "place",
        F.inline(F.arrays_zip("question_ids", "items")),
    )
    points = F.get("items", F.col("place") - 1)
    return items.groupBy(
        "rubric_version", F.col("question_ids").alias("question_id")
    ).agg(
        F.count("*").alias("students"),
        F.avg(points).alias("mean_points"),
        pearson(points, F.col("satisfaction")).alias("correlation"),
    )


def compute_answer_distribution(
    latest_sittings: DataFrame, declarations: DataFrame, scoring_key: ScoringKey
) -> DataFrame:
    """Compute how often each rubric answer is chosen, and how often those students declare a department it favours.

    An answer favours the departments to which it gives its highest positive score.
    """
    answer_rows = [
        {
            "rubric_version": version,
            "question_id": question_id,
            "answer_id": answer_id,
            "favours": [
                code
                for code, score in zip(scoring_key.departments[version], points)
                if score == max(points) > 0
            ],
        }
        for version, questions in scoring_key.points.items()
        for question_id, answers in questions.items()
        for answer_id, points in answers.items()
    ]
    schema = "rubric_version string, question_id string, answer_id string, favours array<string>"
    join_keys = ["rubric_version", "question_id", "answer_id"]
    count = F.col("count")
    answer_counts = (
        latest_sittings.join(declarations, "student_id", "left")
        .select(
            "rubric_version",
            "declared",
            F.inline(F.arrays_zip("question_ids", "given")).alias(*join_keys[1:]),
        )
        .groupBy(*join_keys, "declared")
        .count()
    )
    declared_count = null_to_zero(F.sum(F.when(F.col("declared").isNotNull(), count)))
    hit_count = null_to_zero(
        F.sum(F.when(F.array_contains("favours", F.col("declared")), count))
    )
    share = F.try_divide(
        "chosen",
        F.sum("chosen").over(Window.partitionBy("rubric_version", "question_id")),
    )
    return (
        create_small_df(latest_sittings.sparkSession, answer_rows, schema)
        .join(answer_counts, join_keys, "left")
        .groupBy(*join_keys, F.array_join("favours", ",").alias("favoured"))
        .agg(
            null_to_zero(F.sum(count)).alias("chosen"),
            declared_count.alias("declared"),
            F.try_divide(hit_count, declared_count).alias("hit_rate"),
        )
        .withColumn("share", share)
    )


def compute_annual_regret(declarations: DataFrame) -> DataFrame:
    """Compute the regret rate per department and declaration year, alongside the previous year's rate."""
    answered_count = F.count("regret")
    regret_count = F.count_if("regret")
    annual_rates = (
        declarations.dropna(subset=["declared", "declared_at"])
        .groupBy(
            F.col("declared").alias("department"), F.year("declared_at").alias("year")
        )
        .agg(
            F.count("*").alias("declared"),
            answered_count.alias("answered"),
            regret_count.alias("regrets"),
            F.try_divide(regret_count, answered_count).alias("regret_rate"),
        )
    )
    previous_year_window = (
        Window.partitionBy("department").orderBy("year").rangeBetween(-1, -1)
    )
    return annual_rates.withColumn(
        "previous_rate", F.max("regret_rate").over(previous_year_window)
    )


def compute_department_correlation(
    latest_sittings: DataFrame, scoring_key: ScoringKey
) -> DataFrame:
    """Compute Spearman's correlation between the totals of each pair of departments, per version.

    Average ranks are derived from the counts of each total, which avoids sorting students. Each department
    pair is a separate aggregate expression, which avoids exploding pairs into rows per student.
    """
    totals = explode_department_totals(latest_sittings, "student_id", "rubric_version")
    join_keys = [*reliability.SCALE, "total"]
    centred_rank = F.col("running") - (F.col("count") + F.col("group_total")) / 2
    ranks = broadcast_if_small(
        compute_cumulative_counts(totals, reliability.SCALE).select(
            *join_keys, centred_rank.alias("rank")
        )
    )
    codes = sorted(set().union(*scoring_key.departments.values()))
    student_ranks = F.array(
        *(F.max(F.when(F.col("department") == code, F.col("rank"))) for code in codes)
    )
    rank_by_code = {code: F.col("ranks")[index] for index, code in enumerate(codes)}

    def correlate(a: str, b: str) -> Column:
        x, y = rank_by_code[a], rank_by_code[b]
        rho = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y)))
        return F.struct(F.lit(a), F.lit(b), F.count(x * y), rho)

    pairs = F.array(*(correlate(a, b) for a, b in combinations(codes, 2))).cast(
        "array<struct<department_a: string, department_b: string, students: bigint, rho: double>>"
    )
    return (
        totals.join(ranks, join_keys)
        .groupBy("student_id", "rubric_version")
        .agg(student_ranks.alias("ranks"))
        .groupBy("rubric_version")
        .agg(pairs.alias("pairs"))
        .select("rubric_version", F.inline("pairs"))
        .filter(F.col("students") > 0)
        .withColumn(
            "flagged",
            is_true(
                F.round("rho", COMPARISON_DECIMALS) > METRIC_TARGETS["max_overlap"]
            ),
        )
    )


def build_version_report(
    scored: DataFrame, declarations: DataFrame, scoring_key: ScoringKey
) -> DataFrame:
    """Report each rubric version's metrics against their targets, using the first version as the baseline.

    ``scored`` holds all sittings and is read several times, so it should be materialized.
    """
    latest_sittings = keep_latest(scored.select(*SITTING_KEY, "totals"), scoring_key)
    version_rows = ({"rubric_version": version} for version in scoring_key.versions)
    versions = create_small_df(
        scored.sparkSession, version_rows, "rubric_version string"
    )
    metric_sources = [
        (
            compute_agreement_rates(latest_sittings, declarations),
            _match_metric_name(),
            "rate",
        ),
        (
            reliability.alphas(reliability.item_covariances(scored)),
            F.lit("min_alpha"),
            "alpha",
        ),
        (reliability.retest_stability(scored), F.lit("min_retest"), "correlation"),
        (
            compute_department_correlation(latest_sittings, scoring_key),
            F.lit("max_overlap"),
            "rho",
        ),
        # Add a null placeholder per version and metric so that metrics that can't be computed still get a row.
        (
            versions,
            F.explode(constant(list(METRIC_TARGETS), "array<string>")),
            F.lit(None),
        ),
    ]
    metrics = reduce(
        DataFrame.union,
        (
            df.select("rubric_version", metric, value)
            for df, metric, value in metric_sources
        ),
    )
    is_upper_limit = F.col("metric") == "max_overlap"
    value = F.col("value")
    target = F.col("target")
    worst_values = (
        metrics.toDF("rubric_version", "metric", "value")
        .groupBy("rubric_version", "metric")
        .agg(
            F.when(is_upper_limit, F.max(value)).otherwise(F.min(value)).alias("value")
        )
    )
    return worst_values.withColumns(
        {
            "baseline": F.first(value).over(
                Window.partitionBy("metric").orderBy("rubric_version")
            ),
            "target": _metric_target(F.col("metric")),
        }
    ).withColumn(
        "passed",
        F.when(is_upper_limit, meets_target(-value, -target)).otherwise(
            meets_target(value, target)
        ),
    )


def _match_metric_name() -> Column:
    return F.concat("outcome", F.lit("_match"))


def _metric_target(metric: Column) -> Column:
    return constant(METRIC_TARGETS, "map<string, double>")[metric]
