"""Validate, parse and deduplicate stored portal responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import MARKS
from cohortwise.functions.columns import is_true, named
from cohortwise.functions.documents import (
    NUMBER_OR_ZERO,
    TEXT,
    JsonField,
    schema_to_shape,
    with_parsed_json,
)
from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.operators.registrations import attempt_fields, profile_fields
from cohortwise.sources import schemas

MAX_RAW_TEXT_LENGTH = 1000

# When deduplicating a student's responses, prefer accepted ones, then the most recent.
DEDUP_ORDER = ("accepted", "fetched_at", "response_id")

# Per-job record schemas. Fields outside the schema are never converted.
ATTEMPTS_SCHEMA = f"""
    {schemas.MARKS_AND_TERM},
    course struct<
        code: string, name: string, numOfHours: int,
        level: struct<name: string>, term: struct<name: string>, type: struct<name: string>>"""
TRANSCRIPTS_SCHEMA = f"{ATTEMPTS_SCHEMA}, student {schemas.STUDENT}"
COURSE_ONLY_SCHEMA = f"course {schemas.COURSE}"
TRANSCRIPTS_AND_COURSES_SCHEMA = (
    f"{schemas.MARKS_AND_TERM}, {COURSE_ONLY_SCHEMA}, student {schemas.STUDENT}"
)
COUNT_ONLY_SCHEMA = "grade string"

# Takes responses and a record schema and returns the same output as ``parse``, though records may have extra fields.
Parser = Callable[[DataFrame, str], DataFrame]


def parse(
    responses: DataFrame,
    record_fields: str = TRANSCRIPTS_SCHEMA,
    keep_bodies: bool = False,
) -> DataFrame:
    """Parse each response body once and classify the response as accepted or by failure type.

    Adds ``outcome``, ``accepted``, ``records`` (objects from the root array, falling back to ``content``, then
    ``data``), ``record_count``, ``student`` (the root-level profile, for responses without records) and
    ``raw_text`` (the truncated body, if invalid). Multiple actions on a batch result reuse the same parse.
    """
    status = F.col("status")
    request_failed = F.col("transport_error").isNotNull() | status.isNull()
    json_fields = {
        "records": JsonField(
            [schema_to_shape(record_fields)], (None, "content", "data")
        ),
        "student": JsonField(schema_to_shape(schemas.STUDENT), ["student"]),
    }
    body = F.when(~request_failed & (status == 200), F.col("body"))
    drop_columns = [] if keep_bodies else ["body"]
    with_raw_text = responses.withColumn("raw_text", _truncated_body())
    documents = with_parsed_json(
        with_raw_text,
        "document",
        body,
        json_fields,
        trim=lambda df: df.drop(*drop_columns),
    )
    is_invalid = F.col("document").isNull()
    has_records = F.size("records") > 0
    has_student = F.col("document.student").isNotNull()
    outcome = (
        F.when(request_failed, "request-exception")
        .when(status != 200, F.concat(F.lit("http-"), status.cast("string")))
        .when(is_invalid, "invalid-json")
        .when(has_records, "records")
        .when(has_student, "profile-only")
        .otherwise("unexpected-structure-or-empty")
    )
    return documents.withColumn(
        "records", F.array_compact(F.coalesce("document.records", F.array()))
    ).select(
        *responses.drop(*drop_columns).columns,
        outcome.alias("outcome"),
        (has_records | has_student).alias("accepted"),
        F.size("records").alias("record_count"),
        F.when(~request_failed & is_invalid, F.col("raw_text")).alias("raw_text"),
        "records",
        F.when(~has_records, F.col("document.student")).alias("student"),
    )


def get_parse_outcomes(parsed: DataFrame) -> DataFrame:
    """Return the parse outcome of each response, without its records."""
    return parsed.select(
        "response_id", "source_id", "outcome", "accepted", "record_count", "raw_text"
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the parse outcomes of rejected responses."""
    return get_parse_outcomes(parsed).filter(~F.col("accepted"))


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per nested ``record``, with its 1-based position in the response as ``seq``."""
    records = parsed.select(
        "response_id", "source_id", F.posexplode("records").alias("index", "record")
    )
    return records.select(
        "response_id", (F.col("index") + 1).alias("seq"), "source_id", "record"
    )


def flatten_attempts(parsed: DataFrame) -> DataFrame:
    """Flatten parsed responses to one row per course attempt."""
    return (
        explode_records(parsed)
        .withColumns(attempt_fields(F.col("record")))
        .drop("record")
    )


def to_transcripts(parsed: DataFrame) -> DataFrame:
    """Return each response's parse outcome, ``fetched_at``, student profile and array of flattened ``courses``."""
    student = F.aggregate(
        "records.student", "student", lambda acc, x: F.coalesce(acc, x)
    )
    courses = F.transform(
        "records", lambda record: F.struct(*named(attempt_fields(record)))
    )
    return parsed.withColumn("student", student).select(
        *get_parse_outcomes(parsed).columns,
        "fetched_at",
        *named(profile_fields(F.col("student"))),
        courses.alias("courses"),
    )


def deduplicate_by_student(responses: DataFrame, **aggregations: Column) -> DataFrame:
    """Return each student's latest accepted response, or their latest response if none was accepted."""
    return get_latest_per_key(responses, ["source_id"], DEDUP_ORDER, **aggregations)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads, accepting only non-empty top-level arrays of objects. Unparseable marks default to zero."""
    record_shape = {
        "student": schema_to_shape(schemas.STUDENT),
        "course": {"code": TEXT},
        "grade": TEXT,
    }
    json_fields = {
        "records": JsonField([record_shape | dict.fromkeys(MARKS[1:], NUMBER_OR_ZERO)])
    }
    parsed = with_parsed_json(uploads, "document", F.col("body"), json_fields).select(
        "response_id", "body", "document.records"
    )
    is_accepted = is_true(
        (F.size("records") > 0) & F.forall("records", lambda record: record.isNotNull())
    )
    return parsed.withColumn("accepted", is_accepted).select(
        "response_id",
        "accepted",
        F.when(F.col("accepted"), F.col("records")).alias("records"),
        F.when(~F.col("accepted"), _truncated_body()).alias("raw_text"),
    )


def uploads_to_registrations(uploads: DataFrame) -> DataFrame:
    """Explode accepted uploads into registrations, treating each upload as one student."""
    return uploads.select(
        F.col("response_id").alias("student_id"),
        F.posexplode("records").alias("registration_id", "record"),
    ).select("student_id", "registration_id", "record.*")


def _truncated_body() -> Column:
    return F.substring("body", 1, MAX_RAW_TEXT_LENGTH)
