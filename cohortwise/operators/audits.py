"""Data preparation audits: course feature selection, row counts per stage and target leakage."""

from __future__ import annotations

from itertools import pairwise, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import constant, named, null_to_zero
from cohortwise.functions.marks import is_marked
from cohortwise.functions.text import normalize_text
from cohortwise.operators.catalog import (
    flag_pre_specialization,
    is_humanities,
    is_pre_specialization,
)
from cohortwise.operators.ranking import with_row_number_by_text
from cohortwise.operators.transcripts import get_enrolments, is_training_program


def audit_course_filters(transcripts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """List the courses selected as features under each combination of the two filters, with enrolment counts."""
    enrolment_counts_df = (
        get_enrolments(transcripts_df)
        .groupBy("code")
        .agg(F.count("*").alias("students"))
    )
    filter_cols = ("pre_specialization", "exclude_hu")
    filter_combinations = constant(
        [dict(zip(filter_cols, values)) for values in product((False, True), repeat=2)],
        "array<struct<pre_specialization: boolean, exclude_hu: boolean>>",
    )
    retained_df = (
        flag_pre_specialization(enrolment_counts_df, catalog_df, "early")
        .select(F.inline(filter_combinations), "*")
        .filter(
            (F.col("early") | ~F.col("pre_specialization"))
            & ~(F.col("exclude_hu") & is_humanities())
        )
    )
    return with_row_number_by_text(retained_df, "position", "code", filter_cols).select(
        *filter_cols, "code", "position", "students"
    )


def count_rows_by_stage(transcripts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the rows read, kept and removed at each stage of building the leakage-free training table."""
    is_eligible = is_training_program()
    non_empty_codes = F.filter("courses.code", lambda code: code != "")
    is_latest_attempt = F.array_position("newest_first", F.col("code")) + F.col(
        "index"
    ) == F.size("newest_first")
    latest_attempts_df = (
        transcripts_df.filter(is_eligible)
        .withColumn("newest_first", F.reverse("courses.code"))
        .select("newest_first", F.posexplode("courses").alias("index", "entry"))
        .withColumn("code", F.col("entry.code"))
        .filter((F.col("code") != "") & is_latest_attempt)
    )
    is_early_non_humanities = F.col("early") & ~is_humanities()
    count_dfs = [
        catalog_df.agg(
            F.count("*").alias("listed"),
            F.count_if(is_pre_specialization()).alias("catalog"),
        ),
        transcripts_df.agg(
            F.count("*").alias("transcripts"),
            F.count_if(is_eligible).alias("students"),
            F.sum(F.when(is_eligible, F.size("courses.code"))).alias("attempts"),
            F.sum(F.when(is_eligible, F.size(non_empty_codes))).alias("coded"),
        ),
        flag_pre_specialization(latest_attempts_df, catalog_df, "early").agg(
            F.count("*").alias("latest"),
            F.count_if("early").alias("pre_specialization"),
            F.count_if(is_early_non_humanities).alias("without_hu"),
            F.count_if(is_early_non_humanities & is_marked(F.col("entry"))).alias(
                "marked"
            ),
        ),
    ]
    unioned_df = (
        count_dfs[0].unionByName(count_dfs[1], True).unionByName(count_dfs[2], True)
    )
    totals_df = unioned_df.agg(
        *named({name: null_to_zero(F.sum(name)) for name in unioned_df.columns})
    )

    funnels = (
        ("listed", "catalog"),
        ("transcripts", "students"),
        ("attempts", "coded", "latest", "pre_specialization", "without_hu", "marked"),
    )
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(prev_stage).alias("rows_read"),
            F.col(stage).alias("rows_kept"),
        )
        for funnel in funnels
        for prev_stage, stage in pairwise(funnel)
    ]
    return totals_df.select(F.inline(F.array(*stages))).withColumn(
        "rows_removed", F.col("rows_read") - F.col("rows_kept")
    )


def audit_leakage(transcripts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Measure how strongly enrolment in each course predicts a program, and flag courses the leakage filter keeps."""
    program_counts_df = (
        transcripts_df.filter(is_training_program())
        .groupBy(normalize_text("program").alias("program"))
        .count()
    )
    base_rates_df = program_counts_df.select(
        F.col("program").alias("top_program"),
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("base_rate"),
    )
    course_stats_df = (
        get_enrolments(transcripts_df)
        .groupBy("code", "program")
        .count()
        .groupBy("code")
        .agg(
            F.sum("count").alias("takers"),
            F.min_by("program", F.struct(-F.col("count"), "program")).alias(
                "top_program"
            ),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )
    return flag_pre_specialization(
        course_stats_df.join(base_rates_df, "top_program"),
        catalog_df,
        "pre_specialization",
    ).select(
        "code",
        "takers",
        "top_program",
        "top_share",
        (F.col("top_share") / F.col("base_rate")).alias("lift"),
        "pre_specialization",
    )
