"""Jobs that import, validate and revise the questionnaire's scoring rubric."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortwise.learning.rubric_refit import (
    PRIOR_STUDENTS,
    build_revised_rubric,
    refit_points,
)
from cohortwise.operators import rubric
from cohortwise.operators.departments import DepartmentCodes, encode_declarations
from cohortwise.operators.questionnaire import get_final_answers, keep_latest
from cohortwise.plans.stages import Report, reported
from cohortwise.session import collect_bounded
from cohortwise.sources import schemas, versions
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    write_json,
    write_parquet,
)

log = logging.getLogger(__name__)


def import_rubric(
    spark: SparkSession, document: str, version: str, output: str
) -> Report:
    """Upsert a questionnaire JSON document into the rubrics table at ``output``, keyed by ``version``."""
    reader = spark.read.schema(schemas.RUBRIC_DOCUMENT).options(
        multiLine=True, mode="FAILFAST"
    )
    rubrics_df = rubric.parse_rubric_document(
        reader.json(versions.resolve(spark, document)), version
    )
    if versions.get_current_version(spark, output):
        other_versions_df = read_records(spark, output, schemas.RUBRIC).filter(
            F.col("rubric_version") != version
        )
        rubrics_df = rubrics_df.unionByName(other_versions_df)
    write_stats = write_json(rubrics_df, output, schemas.RUBRIC)
    return reported(
        "import_rubric", versions=write_stats["rows"], **check_rubric(spark, output)
    )


def check_rubric(spark: SparkSession, rubrics: str) -> Report:
    """Report rubric entries that scoring ignores: scores for undeclared departments and duplicate answer ids."""
    problems_df = rubric.problems(read_records(spark, rubrics, schemas.RUBRIC))
    problems = [row.asDict() for row in collect_bounded(problems_df, "keyEntries")]
    if problems:
        log.warning(
            "The rubric has %d entries that scoring ignores, such as %s.",
            len(problems),
            problems[0],
        )
    return reported("check_rubric", problems=problems)


def revise_rubric(
    spark: SparkSession,
    answers: str,
    rubrics: str,
    declarations: str,
    output: str,
    prior_students: float = PRIOR_STUDENTS,
) -> Report:
    """Fit the next rubric version, writing the old and new point values to ``points`` and the nested rubric to ``rubric``."""
    rubrics_df = read_records(spark, rubrics, schemas.RUBRIC)
    scoring_key = rubric.ScoringKey.of(rubrics_df)
    sittings_df = keep_latest(
        get_final_answers(read_records(spark, answers, schemas.ANSWER), scoring_key),
        scoring_key,
    )
    declarations_df = encode_declarations(
        read_records(spark, declarations, schemas.DECLARATION),
        DepartmentCodes.of(rubrics_df),
    )
    points_df = refit_points(sittings_df, declarations_df, scoring_key, prior_students)
    write_stats = write_parquet(
        points_df,
        f"{output}/points",
        changed=F.count_if(F.col("points") != F.col("old_points")),
    )
    revised_df = build_revised_rubric(
        read_parquet(spark, f"{output}/points", points_df),
        rubrics_df,
        scoring_key.versions[-1],
    )
    write_json(revised_df, f"{output}/rubric", schemas.RUBRIC)
    return reported(
        "revise_rubric",
        points=write_stats["rows"],
        points_changed=write_stats["changed"],
    )
