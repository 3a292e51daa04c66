"""Jobs that build, filter and export the course catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import catalog as courses
from cohortwise.operators.responses import COURSE_ONLY_SCHEMA, Parser, parse
from cohortwise.operators.transcripts import is_catalog_program
from cohortwise.plans.stages import Report, reported
from cohortwise.sources import schemas
from cohortwise.sources.descriptions import write_description_parts, write_descriptions
from cohortwise.sources.records import read_records, write_json

REFRESHED_CATALOG_SCHEMA = f"{schemas.CATALOG}, action string, changed_fields int"


def build_catalog(
    spark: SparkSession, responses: str, output: str, parser: Parser = parse
) -> Report:
    """Build the catalog from stored portal responses and write it as JSON, sorted by code."""
    write_stats = write_json(
        _build_catalog_from_responses(spark, responses, parser).orderBy("code"),
        output,
        schemas.CATALOG,
    )
    return reported("build_catalog", courses=write_stats["rows"])


def extract_catalog(spark: SparkSession, transcripts: str, output: str) -> Report:
    """Extract the catalog of the five programs from transcripts and write it as JSON, sorted by code."""
    transcripts_df = read_records(spark, transcripts, schemas.TRANSCRIPT)
    write_stats = write_json(
        courses.build_catalog_from_transcripts(transcripts_df).orderBy("code"),
        output,
        schemas.CATALOG,
    )
    return reported(
        "extract_catalog",
        courses=write_stats["rows"],
        students=transcripts_df.filter(is_catalog_program()).count(),
    )


def reduce_catalog(spark: SparkSession, catalog: str, output: str) -> Report:
    """Filter a catalog to its pre-specialization courses and write them as JSON."""
    catalog_df = read_records(spark, catalog, schemas.CATALOG)
    observation = Observation()
    pre_specialization_df = catalog_df.observe(
        observation, F.count("*").alias("rows")
    ).filter(courses.is_pre_specialization())
    rows_written = write_json(pre_specialization_df, output, schemas.CATALOG)["rows"]
    rows_read = observation.get["rows"]
    return reported(
        "reduce_catalog",
        courses_read=rows_read,
        courses_kept=rows_written,
        courses_removed=rows_read - rows_written,
    )


def simplify_catalog(spark: SparkSession, catalog: str, output: str) -> Report:
    """Write the code and name of each faculty course as JSON."""
    catalog_df = read_records(spark, catalog, schemas.CATALOG)
    write_stats = write_json(
        courses.list_faculty_courses(catalog_df), output, schemas.COURSE_LIST
    )
    return reported(
        "simplify_catalog",
        courses_read=catalog_df.count(),
        courses_kept=write_stats["rows"],
    )


def export_descriptions(
    spark: SparkSession, catalog: str, output: str, parts: bool = False
) -> Report:
    """Write the faculty's courses and their descriptions as a single JSON document.

    A single file cannot be written in parallel. For a large catalog, set ``parts`` to write sorted JSON Lines
    part files instead.
    """
    write_fn = write_description_parts if parts else write_descriptions
    descriptions_df = courses.get_faculty_descriptions(
        read_records(spark, catalog, schemas.CATALOG)
    )
    return reported(
        "export_descriptions", courses_saved=write_fn(descriptions_df, output)
    )


def refresh_catalog(
    spark: SparkSession, responses: str, catalog: str, output: str
) -> Report:
    """Upsert courses from stored responses into an existing catalog. ``output`` may be the same path as ``catalog``."""
    merged_df = courses.upsert_catalog(
        read_records(spark, catalog, schemas.CATALOG),
        _build_catalog_from_responses(spark, responses),
    )
    action_counts = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated", "unchanged", "unseen")
    }
    return reported(
        "refresh_catalog",
        **write_json(
            merged_df.orderBy("code"), output, REFRESHED_CATALOG_SCHEMA, **action_counts
        ),
    )


def _build_catalog_from_responses(
    spark: SparkSession, responses: str, parser: Parser = parse
) -> DataFrame:
    return courses.build_catalog_from_responses(
        parser(
            read_records(spark, responses, schemas.RESPONSE, spread=True),
            COURSE_ONLY_SCHEMA,
        )
    )
