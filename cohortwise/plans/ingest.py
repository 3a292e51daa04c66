"""Jobs that convert stored portal responses and raw registrations into transcripts."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.responses import (
    COUNT_ONLY_SCHEMA,
    TRANSCRIPTS_SCHEMA,
    Parser,
    to_transcripts,
    deduplicate_by_student,
    parse,
    get_rejected_responses,
)
from cohortwise.operators.transcripts import (
    nest,
    apply_surrogate_ids,
    assign_surrogate_ids,
)
from cohortwise.plans.stages import Report, reported
from cohortwise.sources import schemas
from cohortwise.sources.records import read_records, write_json, write_parquet


def classify_responses(spark: SparkSession, responses: str, output: str) -> Report:
    """Split stored responses into an ``accepted`` table, which retains the response bodies, and a ``rejects`` table."""
    responses_df = read_records(spark, responses, schemas.RESPONSE, spread=True)
    parsed_df = parse(responses_df, COUNT_ONLY_SCHEMA, keep_bodies=True).drop(
        "records", "student"
    )
    accepted_stats = write_parquet(parsed_df.filter("accepted"), f"{output}/accepted")
    rejected_stats = write_parquet(
        get_rejected_responses(parsed_df), f"{output}/rejects"
    )
    return reported(
        "classify_responses",
        accepted=accepted_stats["rows"],
        rejected=rejected_stats["rows"],
    )


def ingest_transcripts(
    spark: SparkSession, responses: str, output: str, parser: Parser = parse
) -> Report:
    """Write one JSON transcript per student, with a surrogate id, to ``transcripts``, and failed responses to ``rejects``."""
    surrogate_ids = assign_surrogate_ids(
        read_records(spark, responses, schemas.RESPONSE)
    )
    parsed_df = parser(
        read_records(spark, responses, schemas.RESPONSE, spread=True),
        TRANSCRIPTS_SCHEMA,
    )
    observation = Observation()
    rejected_stats = write_parquet(
        get_rejected_responses(
            parsed_df.observe(observation, F.count("*").alias("rows"))
        ),
        f"{output}/rejects",
    )
    transcripts_df = apply_surrogate_ids(
        deduplicate_by_student(to_transcripts(parsed_df).drop("raw_text")),
        surrogate_ids,
    )
    transcript_stats = write_json(
        transcripts_df,
        f"{output}/transcripts",
        schemas.TRANSCRIPT,
        failed=F.count("error"),
    )
    return reported(
        "ingest_transcripts",
        responses_read=observation.get["rows"],
        responses_rejected=rejected_stats["rows"],
        transcripts=transcript_stats["rows"],
        failed_transcripts=transcript_stats["failed"],
    )


def nest_registrations(spark: SparkSession, registrations: str, output: str) -> Report:
    """Group flat registration rows into a table of nested transcripts."""
    write_stats = write_parquet(
        nest(read_records(spark, registrations, schemas.REGISTRATION)), output
    )
    return reported("nest_registrations", transcripts=write_stats["rows"])


def export_transcripts(spark: SparkSession, transcripts: str, output: str) -> Report:
    """Write nested transcripts as JSON Lines."""
    transcripts_df = read_records(spark, transcripts, schemas.TRANSCRIPT, spread=True)
    return reported(
        "export_transcripts",
        transcripts=write_json(transcripts_df, output, schemas.TRANSCRIPT)["rows"],
    )
