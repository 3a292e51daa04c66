"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import pytest

from cohortwise.operators import responses, training_table
from cohortwise.queries import discover_queries
from cohortwise.queries.features import align_scoring_features
from cohortwise.queries.ingest import latest_attempt, unwrap_payloads
from cohortwise.queries.questionnaire import score_answers
from cohortwise.session import broadcast_if_small, session_settings
from cohortwise.sources.records import read_table
from tests.support import executed_plans


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield explain


@pytest.mark.parametrize("query", [latest_attempt, align_scoring_features])
def test_registrations_are_pruned_and_aggregated_without_windows_or_joins(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and "course:struct<code:string>" in plan
    assert "partial_max_by" in plan and "Window" not in plan and "Join" not in plan


def test_questionnaire_scoring_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(score_answers(spark, small_dir))
    assert plan.count("Exchange") == 1 and "PushedFilters: [In(rubric_version" in plan


def test_pivot_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(
        training_table.pivot(read_table(spark, small_dir, "transcripts"), ["CS1104"])
    )


def test_response_body_is_parsed_once_when_filtered(spark, small_dir):
    with executed_plans(spark) as plans:
        unwrap_payloads(spark, small_dir).filter("code = 'CS1104'").collect()
    assert "".join(plans).count("parseJson") == 1


def test_parsed_response_size_is_not_underestimated(spark, small_dir):
    raw_df = read_table(spark, small_dir, "portal_responses")
    raw_size, parsed_size = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        for df in (raw_df, responses.parse(raw_df))
    )
    assert parsed_size > raw_size / 2


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, rows, join):
    assert join in plan_of(
        spark.range(100).join(broadcast_if_small(spark.range(rows), max_rows=10), "id")
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("score_questionnaire", "questionnaire_answers"),
        ("scoring_rule_gap", "registrations"),
    ],
)
def test_large_table_is_scanned_once(spark, small_dir, plan_of, name, source):
    with executed_plans(spark) as plans:
        discover_queries()[name](spark, small_dir).collect()
    assert "".join(plans).count(f"{source}.parquet") == 1


def test_ingest_parses_each_body_once_without_caching(spark, small_dir):
    with executed_plans(spark) as plans:
        discover_queries()["ingest_transcripts"](spark, small_dir)
    assert "".join(plans).count("parseJson") == 1 and "InMemoryRelation" not in "".join(
        plans
    )
