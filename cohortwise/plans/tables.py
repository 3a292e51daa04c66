"""Jobs that build and sample the wide training table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.operators.catalog import is_pre_specialization
from cohortwise.operators.responses import TRANSCRIPTS_AND_COURSES_SCHEMA, Parser, parse
from cohortwise.operators.sampling import sample
from cohortwise.operators.training_table import pivot, get_retained_codes
from cohortwise.plans.catalog import build_catalog, reduce_catalog
from cohortwise.plans.ingest import ingest_transcripts
from cohortwise.plans.stages import Report, StageRunner, reported
from cohortwise.sources import schemas
from cohortwise.sources.records import read_records
from cohortwise.sources.sheets import read_sheet, write_sheet


def build_training_table(
    spark: SparkSession,
    transcripts: str,
    output: str,
    catalog: str | None = None,
    exclude_hu: bool = False,
    with_standing: bool = False,
) -> Report:
    """Pivot transcripts into the wide CSV training table.

    If ``catalog`` is given, only its pre-specialization courses are kept. ``exclude_hu`` drops humanities courses.
    ``with_standing`` adds each student's totals and the level of their latest registration.
    """
    catalog_df = None
    if catalog is not None:
        catalog_df = read_records(spark, catalog, schemas.CATALOG).filter(
            is_pre_specialization()
        )
    codes = get_retained_codes(
        read_records(spark, transcripts, schemas.TRANSCRIPT_MARKS),
        catalog_df,
        exclude_hu,
    )
    schema = schemas.TRANSCRIPT if with_standing else schemas.TRANSCRIPT_MARKS
    transcripts_df = read_records(spark, transcripts, schema, spread=True)
    observation = Observation()
    validated_df = transcripts_df.withColumn(
        "id",
        F.coalesce("id", F.raise_error(f"A transcript in {transcripts} has no id.")),
    )
    wide_df = pivot(
        validated_df.observe(observation, F.count("*").alias("rows")),
        codes,
        with_standing,
    )
    rows_written = write_sheet(wide_df, output)
    return reported(
        "build_training_table",
        pre_specialization_only=catalog is not None,
        exclude_hu=exclude_hu,
        students_read=observation.get["rows"],
        students_kept=rows_written,
        codes=codes,
        width=len(wide_df.columns),
    )


def sample_table(
    spark: SparkSession,
    table: str,
    output: str,
    fraction: float = 0.05,
    seed: int = SEED,
) -> Report:
    """Write a reproducible sample of a training table as CSV, keeping all columns."""
    return reported(
        "sample_table",
        rows_drawn=write_sheet(
            sample(read_sheet(spark, table), fraction, seed), output
        ),
    )


def prepare_training_table(spark: SparkSession, responses: str, output: str) -> Report:
    """Run the pipeline from stored responses to the leakage-free ``training_table``, skipping up-to-date stages."""
    stages = StageRunner(spark, output)
    shared_parser = _make_shared_parser(stages, responses)
    ingest_path = stages.run(
        "ingest",
        partial(ingest_transcripts, parser=shared_parser),
        {"responses": responses},
    )
    parser = parse if stages.reports["ingest"]["reused"] else shared_parser
    catalog_path = stages.run(
        "catalog", partial(build_catalog, parser=parser), {"responses": responses}
    )
    reduced_catalog_path = stages.run(
        "reduced_catalog", reduce_catalog, {"catalog": catalog_path}
    )
    stages.run(
        "training_table",
        build_training_table,
        {"transcripts": f"{ingest_path}/transcripts", "catalog": reduced_catalog_path},
    )
    return stages.reports


def _make_shared_parser(stages: StageRunner, responses: str) -> Parser:
    """Return a memoized parser that reuses one result for transcripts and catalog while ``responses`` is unchanged."""
    initial_fingerprint, parsed_df = stages.state(responses), None

    def parse_once(responses_df: DataFrame, record_fields: str) -> DataFrame:
        nonlocal parsed_df
        if stages.state(responses) != initial_fingerprint:
            return parse(responses_df, record_fields)
        if parsed_df is None:
            parsed_df = parse(responses_df, TRANSCRIPTS_AND_COURSES_SCHEMA)
        return parsed_df

    return parse_once
