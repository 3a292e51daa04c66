"""Tests that approximate profiles stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortwise.operators.registrations import approximate_course_stats
from cohortwise.queries.audits import approx_course_profile, approx_gpa_quantiles
from cohortwise.queries.definitions import build_sql
from tests.support import connect_duckdb


def assert_near_quantiles(estimates, probabilities, values, relative_error):
    if not values:
        assert set(estimates) == {None}
        return
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            sum(value < estimate for value in values)
            <= (probability + relative_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - relative_error) * len(values) - 1
        )


@pytest.mark.parametrize("warehouse", ["data_dir", "odd_dir"])
def test_course_profiles_are_within_error_bounds(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    attempts = connect_duckdb(warehouse_dir).sql(build_sql("coded_attempts"))
    exact_stats = {
        code: stats
        for code, *stats in attempts.aggregate(
            "code, count(DISTINCT student_id), list(result)"
        ).fetchall()
    }
    profiles = approx_course_profile(spark, warehouse_dir).collect()
    assert sorted(row["code"] for row in profiles) == sorted(exact_stats)
    for row in profiles:
        student_count, results = exact_stats[row["code"]]
        results = [result for result in results if result is not None]
        assert row["graded"] == len(results)
        assert abs(row["students"] - student_count) <= max(2, 0.05 * student_count)
        assert_near_quantiles(row[-3:], (0.1, 0.5, 0.9), results, 0.01)


def test_high_cardinality_course_stats_are_within_error_bounds(spark):
    registrations = spark.range(200_000).select(
        F.col("id").alias("registration_id"),
        (F.col("id") % 80_000).alias("student_id"),
        F.struct(F.lit("TR1").alias("code")).alias("course"),
        F.sqrt("id").alias("result"),
    )
    profile = approximate_course_stats(registrations).first()
    assert profile["students"] == pytest.approx(80_000, rel=0.05)
    assert_near_quantiles(
        profile[-3:], (0.1, 0.5, 0.9), [number**0.5 for number in range(200_000)], 0.01
    )


@pytest.mark.parametrize("warehouse", ["data_dir", "odd_dir"])
def test_gpa_quartiles_are_within_error_bounds(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    labels = dict(
        connect_duckdb(warehouse_dir).sql(build_sql("sheet_labels")).fetchall()
    )
    observed_gpas = defaultdict(list)
    for student_id, gpa, imputed in (
        connect_duckdb(warehouse_dir).sql(build_sql("impute_gpa_median")).fetchall()
    ):
        for group in set() if imputed else {"", labels.get(student_id, "")}:
            observed_gpas[group].append(gpa)
    quantile_rows = approx_gpa_quantiles(spark, warehouse_dir).collect()
    assert {row["program"]: row["known"] for row in quantile_rows} == {
        group: len(values) for group, values in observed_gpas.items()
    }
    for row in quantile_rows:
        assert_near_quantiles(
            row[-3:], (0.25, 0.5, 0.75), observed_gpas[row["program"]], 0.001
        )
