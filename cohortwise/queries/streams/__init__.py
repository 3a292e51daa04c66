"""Backfill queries that replay a stored table through a streaming job in micro-batches and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.queries.advice import train_advising_model
from cohortwise.session import new_work_dir
from cohortwise.sources.records import table_path
from cohortwise.streaming import listings, portal, questionnaire, registrations
from cohortwise.streaming.runner import Arrivals, replay_table


def stream_transcript_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's current response and profile, with fetch and failure counts."""
    source, output_dir = _replay(spark, data_dir, "portal_responses")
    portal.follow_transcripts(spark, source, output_dir)
    transcripts_df = portal.transcripts_table(spark, output_dir).read()
    return transcripts_df.select(
        "source_id",
        "response_id",
        "outcome",
        "record_count",
        "program",
        "gpa",
        "fetches",
        "failures",
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and records per hour and outcome."""
    source, output_dir = _replay(spark, data_dir, "portal_responses")
    portal.follow_crawl_health(spark, source, output_dir)
    return portal.read_crawl_health(spark, output_dir)


def stream_upload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded document's validation outcome and, if accepted, its predicted department."""
    model_path = train_advising_model(spark, data_dir)
    source, output_dir = _replay(spark, data_dir, "portal_responses")
    portal.score_uploads(
        spark, source, model_path, table_path(data_dir, "rubrics"), output_dir
    )
    return portal.upload_scores_table(spark, output_dir).read()


def stream_latest_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest grades for each student and course."""
    source, output_dir = _replay(spark, data_dir, "registrations")
    registrations.follow_marks(spark, source, output_dir)
    return registrations.marks_table(spark, output_dir).read()


def stream_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course catalog incrementally from the registration stream."""
    source, output_dir = _replay(spark, data_dir, "registrations")
    registrations.follow_catalog(spark, source, output_dir)
    catalog_df = registrations.catalog_table(spark, output_dir).read()
    return catalog_df.withColumnRenamed("seen", "first_registration_id").drop(
        "term_seen"
    )


def stream_questionnaire_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress and department scores of each questionnaire attempt."""
    source, output_dir = _replay(spark, data_dir, "questionnaire_answers")
    questionnaire.follow_sittings(
        spark, source, table_path(data_dir, "rubrics"), output_dir
    )
    return questionnaire.read_live_scores(spark, output_dir)


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing feed into a copy of the online courses table and return the result."""
    source, output_dir = _replay(spark, data_dir, "listing_feed")
    listings.follow_listings(
        spark, source, output_dir, initial=table_path(data_dir, "online_courses")
    )
    return listings.listings_table(spark, output_dir).read().drop("position")


def _replay(spark: SparkSession, data_dir: str, table: str) -> tuple[Arrivals, str]:
    work_dir = new_work_dir(spark, "stream")
    return (
        replay_table(spark, table_path(data_dir, table), f"{work_dir}/arrivals"),
        f"{work_dir}/tables",
    )
