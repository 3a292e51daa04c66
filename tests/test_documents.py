"""Tests that the Spark and Python JSON parsers agree and that the Python fallback runs only when needed."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.functions import large_documents
from cohortwise.functions.documents import (
    COUNT,
    INTEGER,
    NUMBER,
    NUMBER_OR_ZERO,
    TEXT,
    JsonField,
    with_parsed_json,
)
from cohortwise.queries import discover_queries
from tests.support import executed_plans, table

LEAF_TYPES = {
    "text": TEXT,
    "number": NUMBER,
    "count": COUNT,
    "integer": INTEGER,
    "mark": NUMBER_OR_ZERO,
}
SHAPES = {**LEAF_TYPES, "objects": {"a": TEXT, "B": [NUMBER]}, "arrays": [{"a": COUNT}]}
PARTS = {name: JsonField([shape], ["values"]) for name, shape in SHAPES.items()}

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,17})(\.[0-9]{1,45})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
EDGE_CASE_LITERALS = st.sampled_from(
    [
        "-0",
        "-0.0",
        "2147483647.5",
        "-2147483648.5",
        "-2147483649",
        "true",
        "false",
        "null",
    ]
)
NUMERIC_STRINGS = st.text(" \xa0\t+-.0159eEdx", max_size=6) | NUMBERS
STRINGS = st.builds(
    json.dumps, NUMERIC_STRINGS | st.text(st.characters(codec=None), max_size=5)
)
VALUES = st.recursive(
    NUMBERS | EDGE_CASE_LITERALS | STRINGS,
    lambda children: st.lists(children, max_size=3).map(
        lambda items: f"[{' , '.join(items)}]"
    )
    | st.dictionaries(st.sampled_from("aAbB"), children).map(
        lambda fields: "{"
        + ",\n".join(f'"{key}":{value}' for key, value in fields.items())
        + "}"
    ),
    max_leaves=6,
)


def draw_examples(strategy, count):
    examples = []
    options = {
        "database": None,
        "deadline": None,
        "phases": [Phase.generate],
        "suppress_health_check": HealthCheck,
    }

    @settings(max_examples=count, derandomize=True, **options)
    @given(strategy)
    def collect_example(example):
        examples.append(example)

    collect_example()
    return examples


def parse(spark, bodies, fields=PARTS, **options):
    df = table(
        spark,
        "place int, body string",
        *({"place": i, "body": body} for i, body in enumerate(bodies)),
    )
    parsed_df = with_parsed_json(df, "document", F.col("body"), fields, **options)
    return [row["document"] for row in sorted(parsed_df.collect())]


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_parsers_agree_on_generated_documents(spark):
    bodies = [
        f'"values": [{",".join(values)}]'
        for values in draw_examples(st.lists(VALUES, max_size=8), 600)
    ]
    with executed_plans(spark) as plans:
        spark_results = parse(spark, [f"{{{body}}}" for body in bodies])
    assert "Python" not in "".join(plans) and None not in spark_results
    assert (
        parse(spark, [f'{{"twice": 1, "twice": 2, {body}}}' for body in bodies])
        == spark_results
    )


def test_parsers_reject_same_malformed_documents(spark):
    # Corrupt valid documents by deleting or replacing one character.
    mutations = st.tuples(
        VALUES, st.integers(0, 999), st.sampled_from(["", *"[]{}\",:\\'0-e. \n\0﻿/N"])
    )
    bodies = [
        text[: i % len(text)] + char + text[i % len(text) + 1 :]
        for text, i, char in draw_examples(mutations, 1500)
    ]
    assert [document is not None for document in parse(spark, bodies)] == list(
        map(is_json, bodies)
    )
    assert 0.1 < sum(map(is_json, bodies)) / len(bodies) < 0.9


@pytest.mark.parametrize("store", [True, False])
def test_parsed_values_are_independent_of_document_size_and_depth(spark, store):
    values = [
        "-0",
        "1" + "0" * 20,
        "1" + "0" * 20 + ".0",
        "7" * 40,
        "-" + "3" * 5000,
        "0." + "5" * 2000,
    ]
    paddings = [
        "0",
        f'"{"x" * 21_000_000}"',
        '{"a":[' * 25_000 + '"]}"' + "]}" * 25_000,
    ]
    bodies = [
        f'{{"padding": {padding}, "values": [{value}]}}'
        for padding in paddings[:1]
        for value in values
    ]
    bodies += [
        f'{{"padding": {padding}, "values": [{",".join(values)}]}}'
        for padding in paddings
    ]
    *single_value_docs, small, large, deep = parse(spark, bodies, store=store)
    assert (
        small
        == large
        == deep
        == tuple([doc[name][0] for doc in single_value_docs] for name in SHAPES)
    )
    assert small["text"] == ["0", values[1], None, values[3], values[4], None]


@pytest.mark.parametrize("store", [True, False])
def test_document_with_simple_values_is_cast_directly(spark, store):
    sentinel_type = TEXT._replace(from_spark=lambda _: F.lit("by rule"))
    fields = {
        "course": JsonField(
            {"code": sentinel_type, "numOfHours": INTEGER, "result": NUMBER}
        )
    }
    bodies = [
        '{"code": "CS1", "numOfHours": 3, "result": 80.5}',
        '{"code": 7, "numOfHours": null}',
        "{}",
        "7",
    ]
    bodies += [
        '{"code": "CS1", "numOfHours": "3"}',
        '{"code": "CS1", "result": "withheld"}',
    ]
    courses = [
        document["course"] for document in parse(spark, bodies, fields, store=store)
    ]
    assert courses[:4] == [
        ("CS1", 3, 80.5),
        ("7", None, None),
        (None, None, None),
        None,
    ]
    assert courses[4:] == [("by rule", 3, None), ("by rule", None, None)]


@pytest.mark.parametrize("shape", SHAPES.values(), ids=SHAPES)
def test_parsed_value_is_unaffected_by_mistyped_sibling_field(spark, shape):
    values = (
        draw_examples(VALUES, 300)
        + make_boundary_numbers()
        + ['""', '"1."', "0", "2147483647", "2147483648", "{}", "[null]"]
    )
    bodies = [
        f'{{"value": {value}, "odd": {sibling}}}'
        for sibling in ("null", "true")
        for value in values
    ]
    documents = parse(
        spark,
        bodies,
        {"value": JsonField(shape, ["value"]), "odd": JsonField(TEXT, ["odd"])},
    )
    assert documents[: len(values)] == documents[len(values) :]


def make_boundary_numbers():
    """Return numeric literals around the long and decimal limits, and just past the midpoint of adjacent doubles."""
    integers = [
        digit * length for length in (19, 20, 35, 38, 39, 400) for digit in "19"
    ]
    integers += [str(10**power) for power in (18, 19, 37, 38)]
    integers += [
        str(2**power + 2 ** (power - 53) + 1) for power in (62, 70, 120, 125, 200)
    ]
    return [
        sign + digits + suffix
        for digits in integers
        for sign in ("", "-")
        for suffix in ("", ".0", ".5", "e-18")
    ]


@pytest.mark.parametrize("store", [True, False])
def test_parsers_agree_on_large_numbers(spark, store):
    bodies = [
        f'"values": [{value}]'
        for number in make_boundary_numbers()
        for value in (number, f'null, {{"a": {number}}}')
    ]
    python_results = parse(
        spark, [f'{{"twice": 1, "twice": 2, {body}}}' for body in bodies], store=store
    )
    assert (
        parse(spark, [f"{{{body}}}" for body in bodies], store=store) == python_results
    )


def test_large_numbers_skip_python_fallback_unless_read_as_text(spark):
    fields = {name: field for name, field in PARTS.items() if name != "text"} | {
        "id": JsonField(TEXT, ["id"])
    }
    bodies = [
        f'"id": "a", "unread": {number}, "values": [{number}]'
        for number in make_boundary_numbers()
    ]
    with executed_plans(spark) as plans:
        *spark_results, empty, missing = parse(
            spark, [*(f"{{{body}}}" for body in bodies), "", None], fields
        )
    assert "Python" not in "".join(plans) and empty is missing is None
    assert (
        parse(spark, [f'{{"twice": 1, "twice": 2, {body}}}' for body in bodies], fields)
        == spark_results
    )


@pytest.mark.parametrize("depth", [1, 62, 63, 64, 127, 128, 5000])
@pytest.mark.parametrize(
    "core",
    [
        "",
        "1",
        '"\\"]"',
        "[],{}",
        "1,",
        "[}",
        "[] []",
        "1]",
        "\\]",
        '"]',
        "{[]:1}",
        "NaN",
    ],
)
def test_syntax_is_validated_at_any_nesting_depth(depth, core):
    nested_json = "[" * depth + core + "]" * depth
    if is_json(f"[{core}]"):
        assert isinstance(large_documents.load(nested_json), list)
    else:
        with pytest.raises(ValueError):
            large_documents.load(nested_json)


@pytest.mark.parametrize("store", [True, False])
def test_only_rows_rejected_by_spark_use_python_fallback(spark, monkeypatch, store):
    def make_stub_parser(_, schema):
        return lambda text: F.from_json(
            F.arrow_udf(lambda texts: texts, "string")(F.lit('{"id": "Python"}')),
            schema,
        )

    monkeypatch.setattr(large_documents, "parser", make_stub_parser)
    bodies = [
        '{"id": 1}',
        '{"id": 1, "id": 2}',
        '{"id": "cut',
        "<html></html>",
        "",
        None,
    ]
    with executed_plans(spark) as plans:
        assert parse(spark, bodies, {"id": JsonField(TEXT, ["id"])}, store=store) == [
            ("1",),
            ("Python",),
            *[None] * 4,
        ]
    native_branch, fallback_branch = re.search(
        r"Union.*\n((?: *:.*\n)+)((?:.+\n)+)", plans[-1]
    ).groups()
    assert "Python" not in native_branch and re.search(
        "(?s)ArrowEvalPython.*Filter", fallback_branch
    )


@pytest.mark.parametrize("name", ["classify_payloads", "unwrap_payloads"])
def test_sample_payloads_skip_python_fallback(spark, data_dir, name):
    with executed_plans(spark) as plans:
        assert discover_queries()[name](spark, data_dir).collect()
    assert "Python" not in "".join(plans)
