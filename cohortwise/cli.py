"""Command-line interface. Each job is a subcommand whose options are generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from cohortwise.plans import (
    catalog,
    ingest,
    listings,
    monitoring,
    questionnaire,
    recommendation,
    tables,
    training,
)
from cohortwise.plans.backtest import backtest_retraining
from cohortwise.plans.exports import convert_exports
from cohortwise.plans.stages import Report, reported
from cohortwise.plans.weighting import compare_weightings
from cohortwise.queries import discover_queries
from cohortwise.session import create_session
from cohortwise.sources.records import write_parquet
from cohortwise.streaming.listings import follow_listings
from cohortwise.streaming.portal import (
    follow_crawl_health,
    follow_transcripts,
    score_uploads,
)
from cohortwise.streaming.questionnaire import follow_sittings
from cohortwise.streaming.registrations import follow_catalog, follow_marks
from cohortwise.streaming.runner import Arrivals


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Report:
    """Run a predefined query against a warehouse directory and write the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}."
        )
    return reported(name, **write_parquet(queries[name](spark, data_dir), output))


JOBS: Sequence[Callable[..., Report]] = (
    ingest.classify_responses,
    ingest.ingest_transcripts,
    ingest.nest_registrations,
    ingest.export_transcripts,
    convert_exports,
    catalog.build_catalog,
    catalog.extract_catalog,
    catalog.reduce_catalog,
    catalog.simplify_catalog,
    catalog.export_descriptions,
    catalog.refresh_catalog,
    tables.build_training_table,
    tables.sample_table,
    tables.prepare_training_table,
    training.select_columns,
    training.split_table,
    training.select_features,
    training.train_model,
    training.tune_families,
    training.compare_families,
    compare_weightings,
    training.train_best_model,
    training.measure_leakage,
    backtest_retraining,
    recommendation.recommend_by_model,
    recommendation.explain_model,
    recommendation.recommend_combined,
    recommendation.train_and_recommend,
    monitoring.export_comparison,
    monitoring.fit_calibration,
    questionnaire.import_rubric,
    questionnaire.check_rubric,
    questionnaire.revise_rubric,
    listings.load_listings,
    listings.merge_listings,
    listings.track_listings,
    listings.restore_listings,
    listings.publish_listings,
    listings.suggest_listings,
    follow_transcripts,
    follow_crawl_health,
    follow_marks,
    follow_catalog,
    follow_sittings,
    follow_listings,
    score_uploads,
    run_query,
)

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "dict": {"type": json.loads, "metavar": "JSON"},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cohortwise", description="Run a job and print its report as JSON."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and print its report. Exit with an error message if the input is missing or invalid."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "arrivals" in inspect.signature(job).parameters:
        options["arrivals"] = Arrivals(
            **{field.name: options.pop(field.name) for field in fields(Arrivals)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    try:
        report = job(spark or create_session(f"cohortwise {job.__name__}"), **options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"cohortwise: {exc}") from exc
    print(json.dumps(report, ensure_ascii=False, indent=2, default=str))


def _add_options(subparser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "arrivals":
            _add_options(subparser, Arrivals)
        elif name not in ("spark", "parser"):
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else default_kwargs
            )
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **type_kwargs, **option_kwargs
            )
