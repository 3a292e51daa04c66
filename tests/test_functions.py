"""Tests for text, numeric, JSON and mark column expressions."""

from __future__ import annotations

import sys

import pytest
from pyspark.sql import functions as F

from cohortwise.functions import documents, text
from cohortwise.functions.marks import impute_marks
from cohortwise.functions.statistics import pearson, top_entry
from tests.support import table


def evaluate(spark, function, values):
    df = table(spark, "value string", *({"value": value} for value in values))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {
            chr(codepoint)
            for codepoint in range(sys.maxunicode)
            if chr(codepoint).isspace()
        }
        - separators
    )


@pytest.mark.parametrize("function", [text.strip, text.strip_field])
def test_strip_removes_only_leading_and_trailing_whitespace(spark, function):
    values = [
        template.format(space)
        for space in text.WHITE_SPACE
        for template in ("{0}", "{0}a", "a{0}", "a{0}b", "{0}é{0}")
    ]
    values += ["", "~", "~a ", "!", "à", "\x1fa"]
    assert evaluate(spark, function, [*values, None]) == [
        *(value.strip(text.WHITE_SPACE) for value in values),
        None,
    ]


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "3": 3.0,
        "4.": 4.0,
        ".5": 0.5,
        "\xa0-1.5e1\n": -15.0,
        "+2": 2.0,
        "1" + "0" * 30: 1e30,
    }
    invalid = [
        "",
        ".",
        "27,5",
        "1.2.3",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "\u0663",
        "1 2",
        None,
    ]
    assert evaluate(spark, text.to_number, valid) == list(valid.values())
    assert evaluate(spark, text.to_number, invalid) == [None] * len(invalid)


def test_document_must_be_exactly_one_json_value(spark):
    valid = ["[]", " null\n", "7", '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "[1] x",
        "1,2",
        "[1],[2]",
        "1]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        None,
    ]
    df = table(spark, "body string", *({"body": body} for body in valid + invalid))
    parsed_df = documents.with_parsed_json(
        df,
        "document",
        F.col("body"),
        {"a": documents.JsonField(documents.INTEGER, ["a"])},
    )
    assert dict(parsed_df.collect()) == dict(
        zip(valid, [(None,), (None,), (None,), (2,)])
    ) | dict.fromkeys(invalid)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_parsers_agree_on_type_coercion(spark):
    values = """[12, -3.7, 1.0, 1e2, 1e999, 2147483648, 100000000000000000000, true, null, [1], {"a": 1}, "", "x",
        "true", "3.7", " 12\\u00a0", "+4", "4.", ".5", "12d", "0x1p3", "1_0", "NaN", "1e999", "\\u0663", "\\ud800"]"""
    leaf_types = (
        documents.TEXT,
        documents.NUMBER,
        documents.COUNT,
        documents.INTEGER,
        documents.NUMBER_OR_ZERO,
    )
    shapes = [*leaf_types, {"a": documents.TEXT}, [documents.NUMBER]]
    fields = {
        f"part{i}": documents.JsonField([shape], ["values"])
        for i, shape in enumerate(shapes)
    }
    bodies = (
        f'{{{duplicate_keys} "values": {values}}}'
        for duplicate_keys in ("", '"twice": 1, "twice": 2,')
    )
    df = table(spark, "body string", *({"body": body} for body in bodies))
    first, second = (
        documents.with_parsed_json(df, "document", F.col("body"), fields)
        .select("document.*")
        .collect()
    )
    assert first == second and len(first["part0"]) == 26


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            documents.json_text,
            ["12", None, None, "3.7", " 12 ", None, None, None, "1" + "0" * 20],
        ),
        (documents.json_number, [12.0, 3.7, 1.0, 3.7, 12.0, None, None, None, 1e20]),
        (documents.json_count, [12.0, 3.7, 1.0, None, 12.0, None, None, None, 1e20]),
    ],
)
def test_json_values_are_converted_by_type(spark, function, expected):
    values = [
        "12",
        "3.7",
        "1.0",
        '"3.7"',
        '" 12 "',
        "true",
        "null",
        '{"a": 1}',
        "1" + "0" * 20,
    ]
    assert (
        evaluate(spark, lambda value: function(F.parse_json(value)), values) == expected
    )


def test_imputes_missing_marks(spark):
    df = table(
        spark,
        "grade string, points double, termwork double, examwork double, result double",
        {"grade": " B+", "termwork": 30.0},
        {
            "grade": "B+",
            "points": 3.1,
            "termwork": 30.0,
            "examwork": 40.0,
            "result": 75.0,
        },
        {"grade": "P"},
        {"grade": "b+"},
        {},
    )
    imputed_df = df.select(*impute_marks(*map(F.col, df.columns)).values())
    assert list(map(tuple, imputed_df.collect())) == [
        (10, 3.3, 30, 0, 30),
        (10, 3.1, 30, 40, 75),
        (8, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_floating_point_error_does_not_affect_tie_breaking(spark):
    scores = F.create_map(F.lit("IT"), F.lit(0.1 + 0.2), F.lit("AI"), F.lit(0.3))
    assert spark.range(1).select(top_entry(scores)["key"]).first()[0] == "AI"


def test_correlation_ignores_incomplete_pairs_and_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 0.1), (2.0, 3.0, 0.1), (3.0, 2.0, 0.1), (None, 9.0, 5.0)],
        ["x", "y", "z"],
    )
    assert tuple(df.agg(pearson(df.x, df.y), pearson(df.x, df.z)).first()) == (
        pytest.approx(0.5),
        None,
    )
