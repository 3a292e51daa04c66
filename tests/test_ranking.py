"""Tests that distributed row numbers and medians match the results of a local sort."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from cohortwise.operators.ranking import (
    exact_median,
    with_row_number_by_value,
    with_sampled_range_bucket,
    with_row_number_by_text,
)
from tests.support import table, collect_tuples


def test_row_number_by_value_handles_clustered_and_extreme_ids(spark):
    numbers = [-(2**63), -1, 0, *range(10**6, 10**6 + 300), *range(2**63 - 50, 2**63)]
    df = table(
        spark, "number bigint", *({"number": number} for number in numbers)
    ).repartition(5)
    assert collect_tuples(
        with_row_number_by_value(df, "place", "number"), "place", "number"
    ) == list(enumerate(numbers, start=1))


def test_row_number_by_text_orders_by_code_point(spark):
    codes = [
        "",
        " CS1",
        "CS",
        "CS1",
        "CS10",
        "CS100",
        "CS1000",
        "CS11",
        "cs1",
        "é",
        "\uff21",
        "\U0001f4d8",
    ]
    df = table(spark, "code string", *({"code": code} for code in codes)).repartition(3)
    assert collect_tuples(
        with_row_number_by_text(df, "place", "code"), "place", "code"
    ) == list(enumerate(codes, start=1))


def test_codes_with_common_prefix_are_bucketed_evenly_and_numbered_in_order(spark):
    number = F.col("id") * 7919 % 10**6
    df = spark.range(10**6).select(
        number.alias("number"), F.concat(F.lit("CS1000-"), 10**6 + number).alias("code")
    )
    bucket_sizes = [
        count
        for _, count in with_sampled_range_bucket(df, "range", "code")
        .groupBy("range")
        .count()
        .collect()
    ]
    assert len(bucket_sizes) == 4 and max(bucket_sizes) < 1.5 * 10**6 / 4
    numbered_df = with_row_number_by_text(df, "place", "code")
    assert numbered_df.filter(F.col("place") == F.col("number") + 1).count() == 10**6


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 4.0],
        [7.0],
        [*map(float, range(200))],
        [2.5] * 150 + [random.Random(seed).gauss(3, 1) for seed in range(301)],
        [-5.0] * 60 + [float(number) for number in range(60)],
    ],
)
def test_median_is_exact_regardless_of_input_size(spark, values):
    df = table(spark, "value double", {}, *({"value": value} for value in values))
    assert exact_median(df, F.col("value"), max_values=16) == statistics.median(values)


def test_median_of_all_null_column_is_none(spark):
    assert exact_median(table(spark, "value double", {}), F.col("value")) is None
