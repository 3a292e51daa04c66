"""Streaming jobs for portal responses and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.statistics import top_entry
from cohortwise.learning.model import ProgramModel
from cohortwise.learning.prediction import score_students
from cohortwise.operators import responses
from cohortwise.operators.departments import DepartmentCodes
from cohortwise.plans.stages import Report, reported
from cohortwise.session import cached
from cohortwise.sources import schemas
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.records import read_records
from cohortwise.streaming.runner import (
    Arrivals,
    BatchId,
    revision_table,
    make_revision_sink,
)


def transcripts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each student's best response as a nested transcript, with fetch and failure counts."""

    def merge(df: DataFrame) -> DataFrame:
        return responses.deduplicate_by_student(
            df, fetches=F.sum("fetches"), failures=F.sum("failures")
        )

    return KeyedTable(spark, f"{output}/transcripts", merge)


def rejects_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table with one row per failed response or rejected upload."""
    return KeyedTable(spark, f"{output}/rejects")


def follow_transcripts(spark: SparkSession, arrivals: Arrivals, output: str) -> Report:
    """Maintain one current transcript per student. A failed or older refetch never overwrites a valid one."""
    transcripts = transcripts_table(spark, output)
    rejects = rejects_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        count_columns = {
            "fetches": F.lit(1).cast("bigint"),
            "failures": (~F.col("accepted")).cast("bigint"),
        }
        with cached(batch_df):
            rejects.upsert(responses.get_rejected_responses(batch_df), batch_id)
            transcripts.upsert(
                batch_df.drop("raw_text").withColumns(count_columns), batch_id
            )

    stream_df = responses.to_transcripts(
        responses.parse(arrivals.read(spark, schemas.RESPONSE))
    )
    return reported(
        "follow_transcripts",
        **arrivals.run(stream_df, output, write_batch, transcripts),
    )


def follow_crawl_health(spark: SparkSession, arrivals: Arrivals, output: str) -> Report:
    """Count responses and records per hour and outcome.

    No watermark is set, so late responses always count toward their window. Each window needs only a few state rows.
    """
    parsed_df = responses.parse(
        arrivals.read(spark, schemas.RESPONSE), responses.COUNT_ONLY_SCHEMA
    )
    hourly_counts_df = parsed_df.groupBy(
        F.window("fetched_at", "1 hour"), "outcome"
    ).agg(F.count("*").alias("responses"), F.sum("record_count").alias("records"))
    stream_df = hourly_counts_df.select(
        F.col("window.start").alias("window_start"), "outcome", "responses", "records"
    )
    return reported(
        "follow_crawl_health",
        **arrivals.run(
            stream_df, output, make_revision_sink(_hourly_counts_table(spark, output))
        ),
    )


def read_crawl_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored hourly counts, adding each outcome's ``share`` of that hour's responses."""
    share = F.col("responses") / F.sum("responses").over(
        Window.partitionBy("window_start")
    )
    return (
        _hourly_counts_table(spark, output)
        .read()
        .drop("revision")
        .withColumn("share", share)
    )


def upload_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table with each upload's ``accepted`` flag, ``gpa``, ``department`` and ``confidence``."""
    return KeyedTable(spark, f"{output}/scores")


def score_uploads(
    spark: SparkSession, arrivals: Arrivals, model: str, rubrics: str, output: str
) -> Report:
    """Validate uploaded registration documents, and score each accepted one with a saved model."""
    program_model = ProgramModel.load(spark, model)
    department_codes = DepartmentCodes.of(read_records(spark, rubrics, schemas.RUBRIC))
    results = upload_scores_table(spark, output)
    rejects = rejects_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(~F.col("accepted"))
            rejects.upsert(rejected_df.select("response_id", "raw_text"), batch_id)
            predictions_df = score_students(
                responses.uploads_to_registrations(batch_df),
                program_model,
                department_codes,
            )
            scored_df = predictions_df.withColumn(
                "top", top_entry(F.col("scores"))
            ).select(
                F.col("student_id").alias("response_id"),
                F.lit(True).alias("accepted"),
                "gpa",
                F.col("top.key").alias("department"),
                F.col("top.value").alias("confidence"),
            )
            unscored_df = rejected_df.select("response_id", "accepted")
            results.upsert(
                scored_df.unionByName(unscored_df, allowMissingColumns=True), batch_id
            )

    stream_df = responses.parse_uploads(arrivals.read(spark, schemas.RESPONSE))
    with program_model:
        return reported("score_uploads", **arrivals.run(stream_df, output, write_batch))


def _hourly_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    return revision_table(spark, f"{output}/hours", ["window_start", "outcome"])
