"""Strict parsing of JSON documents of any size, with type coercion for values whose JSON type varies.

A shape describes what to extract: a ``LeafType``, a dict of shapes for an object, or a one-shape list for an array.
A value that doesn't match its shape becomes null without affecting the rest of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cohortwise.functions import large_documents
from cohortwise.functions.columns import is_true, named, once
from cohortwise.functions.text import is_plain_decimal, to_number, to_whole_number
from cohortwise.session import materialize

# Integers beyond 64 bits are typed as decimals of 19 to 38 digits.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))"
_NUMBER_TYPE_PATTERN = r"^(BIGINT|DECIMAL|DOUBLE)"

# At 19 or more digits, Spark's parser may round an integer, or treat a number with a zero fraction as an integer.
# This only matters when the number is read as a string; its value as a double is unaffected.
_LONG_NUMBER_PATTERN = r"[:,\[]\s*+-?[0-9]{19}"

_REJECTED_ROW_COLUMN = "_refused_row"
_IRREGULAR, _CAST = "_irregular", "_cast"
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UNQUOTED_CHARS_PATTERN = r"\A[-+.,:0-9\[\]{}Eaeflnrstu \t\r\n]++\z"


def json_text(value: Column) -> Column:
    """Convert a JSON string or integer to a string. Return null for anything else."""
    variant_type = F.schema_of_variant(value)
    return F.when(
        (variant_type == "STRING") | variant_type.rlike(_INTEGER_TYPE_PATTERN),
        value.try_cast("string"),
    )


def json_number(value: Column) -> Column:
    """Convert a finite JSON number or numeric string to a double. Return null for anything else."""
    return to_number(value.try_cast("string"))


def json_count(value: Column) -> Column:
    """Convert any JSON number or an integer string to a double. Return null for anything else."""
    variant_type = F.schema_of_variant(value)
    return F.when(
        variant_type.rlike(_NUMBER_TYPE_PATTERN), value.try_cast("double")
    ).when(variant_type == "STRING", to_whole_number(value.try_cast("string")))


def _is_plain_text(value: Column) -> Column:
    return F.schema_of_variant(value).isin("STRING", "BIGINT", "VOID")


def _is_plain_count(value: Column) -> Column:
    return F.schema_of_variant(value).isin("BIGINT", "VOID")


class LeafType(NamedTuple):
    """Converters to ``data_type`` for a scalar from Spark's parser (read as ``raw_type``) or from Python's.

    If the raw value is null or satisfies ``is_plain``, a simple cast is equivalent to ``from_spark``.
    """

    data_type: str
    raw_type: str
    from_spark: Callable[[Column], Column]
    from_python: Callable[[Any], Any]
    is_plain: Callable[[Column], Column]


JsonShape = LeafType | dict | list

TEXT = LeafType("string", "variant", json_text, large_documents.text, _is_plain_text)
NUMBER = LeafType(
    "double", "string", json_number, large_documents.number, is_plain_decimal
)
COUNT = LeafType(
    "double", "variant", json_count, large_documents.count, _is_plain_count
)
INTEGER = LeafType(
    "int",
    "variant",
    lambda value: json_count(value).try_cast("int"),
    large_documents.integer,
    _is_plain_count,
)
NUMBER_OR_ZERO = LeafType(
    "double",
    "string",
    lambda value: F.when(value.isNotNull(), F.coalesce(json_number(value), F.lit(0.0))),
    large_documents.number_or_zero,
    is_plain_decimal,
)


class JsonField(NamedTuple):
    """A field to extract: the first value matching ``shape`` among the top-level ``keys`` (None means the root)."""

    shape: JsonShape
    keys: Sequence[str | None] = (None,)


def schema_to_shape(schema: str | DataType) -> JsonShape:
    """Convert a Spark schema of structs, strings, doubles and ints to a shape."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(schema, StructType):
        return {field.name: schema_to_shape(field.dataType) for field in schema}
    return {"string": TEXT, "double": NUMBER, "int": INTEGER}[schema.simpleString()]


def with_parsed_json(
    rows: DataFrame,
    name: str,
    text: Column,
    parts: Mapping[str, JsonField],
    trim: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    store: bool = True,
) -> DataFrame:
    """Add a struct column of the ``parts`` parsed from ``text``; null unless ``text`` is exactly one JSON value.

    Keys are matched case-sensitively and become lowercase fields; for duplicate keys, the last value is used. Spark's
    parser can't handle duplicate keys, very long numbers and strings, or very deep nesting. Only the affected rows
    are routed to a Python fallback parser, which follows the same rules. They are appended after the other rows.

    With ``store``, the output of Spark's parser is materialized in the shared directory so that both branches and any
    later action reuse one parse; ``trim`` first drops or clears the columns that the struct makes redundant. Without
    ``store``, or for a streaming DataFrame, nothing is written and each branch parses the input separately.
    """
    # Spark's parser stops after the first value and would accept ``[1] junk``. To detect trailing content, wrap the
    # text in an array that ends with the text's own hash as a sentinel, which must parse as the second element.
    sentinel = F.xxhash64(text)
    document = F.col(name)
    shape = {key: field.shape for key, field in parts.items()}
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',"'), sentinel.cast("string"), F.lit('"]')
    )
    is_parsed = is_true(F.try_variant_get(document, "$[1]", "bigint") == sentinel)
    rejected_row = F.col(_REJECTED_ROW_COLUMN)

    def extract_field(field: JsonField) -> Column:
        paths = ("$[0]" if key is None else f"$[0].{key}" for key in field.keys)
        return F.coalesce(
            *(
                F.try_variant_get(document, path, _shape_to_ddl(field.shape, raw=True))
                for path in paths
            )
        )

    raw_struct = F.when(
        is_parsed,
        F.struct(*named({key: extract_field(field) for key, field in parts.items()})),
    )
    parsed_df = rows.withColumn(name, once(F.try_parse_json(wrapped_json))).withColumn(
        name, once(raw_struct)
    )
    has_irregular_value = is_true(
        _any_leaf_matches(document, shape, lambda value, leaf: ~leaf.is_plain(value))
    )
    checked_df = parsed_df.withColumn(_IRREGULAR, once(has_irregular_value))
    is_irregular = F.col(_IRREGULAR)
    # The regex scan costs about as much as parsing, so run it only on the few rows where a long number can matter.
    may_be_misparsed = F.when(
        is_irregular & _any_leaf_matches(document, shape, _is_decimal_in_text_field),
        wrapped_json.rlike(_LONG_NUMBER_PATTERN),
    )
    # Keep this check in its own ``when``: in a combined condition, its common subexpressions would run for every row.
    fallback_row = F.when(_could_be_json(text), F.struct(rows["*"]))
    flagged_df = checked_df.withColumn(
        _REJECTED_ROW_COLUMN, F.when(document.isNull() | may_be_misparsed, fallback_row)
    )
    # The conversion rules are interpreted per value, whereas a cast uses codegen as long as it is outside ``once``.
    # The cast goes in a separate column: replacing the raw values would shrink the table's size estimate enough to
    # trigger a broadcast.
    cast_df = flagged_df.withColumn(
        _CAST, F.when(~is_irregular, document.try_cast(_shape_to_ddl(shape)))
    )
    typed_struct = F.when(is_irregular, _cast_to_shape(document, shape)).otherwise(
        F.col(_CAST)
    )
    native_df = trim(
        cast_df.withColumn(name, once(typed_struct)).drop(_IRREGULAR, _CAST)
    )
    if store and not rows.isStreaming:
        observation = Observation()
        flagged_df = native_df = materialize(
            native_df.observe(observation, F.count(rejected_row).alias("refused"))
        )
        if not observation.get["refused"]:
            return native_df.drop(_REJECTED_ROW_COLUMN)

    parse_udf = large_documents.parser(
        [(_get_python_converters(field.shape), field.keys) for field in parts.values()],
        _shape_to_ddl(shape),
    )
    rejected_df = flagged_df.filter(rejected_row.isNotNull()).select(
        f"{_REJECTED_ROW_COLUMN}.*"
    )
    fallback_df = trim(
        rejected_df.withColumn(name, once(parse_udf(F.make_valid_utf8(text))))
    )
    return (
        native_df.filter(rejected_row.isNull())
        .drop(_REJECTED_ROW_COLUMN)
        .unionByName(fallback_df)
    )


def _could_be_json(text: Column) -> Column:
    """Cheaply screen out truncated JSON and HTML so they skip the fallback parser. Valid JSON always passes."""
    masked_text = F.regexp_replace(text, _JSON_STRING_PATTERN, "0")
    open_count, close_count = (
        F.regexp_count(masked_text, F.lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
    )
    return masked_text.rlike(_UNQUOTED_CHARS_PATTERN) & (open_count == close_count)


def _is_decimal_in_text_field(value: Column, leaf: LeafType) -> Column:
    """Check whether a text field holds a number that is not a 64-bit integer."""
    # DECIMAL and DOUBLE are the only variant types parsed from JSON that start with "D".
    return F.schema_of_variant(value).startswith("D") if leaf is TEXT else F.lit(False)


def _any_leaf_matches(
    value: Column, shape: JsonShape, predicate: Callable[[Column, LeafType], Column]
) -> Column:
    if isinstance(shape, LeafType):
        return predicate(value, shape)
    if isinstance(shape, list):
        return F.exists(
            value, lambda element: _any_leaf_matches(element, shape[0], predicate)
        )
    return reduce(
        or_,
        (
            _any_leaf_matches(value[key], field_shape, predicate)
            for key, field_shape in shape.items()
        ),
    )


def _shape_to_ddl(shape: JsonShape, raw: bool = False) -> str:
    if isinstance(shape, LeafType):
        return shape.raw_type if raw else shape.data_type
    if isinstance(shape, list):
        return f"array<{_shape_to_ddl(shape[0], raw)}>"
    fields = (
        f"{key if raw else key.lower()}: {_shape_to_ddl(field_shape, raw)}"
        for key, field_shape in shape.items()
    )
    return f"struct<{', '.join(fields)}>"


def _cast_to_shape(value: Column, shape: JsonShape) -> Column:
    if isinstance(shape, LeafType):
        return shape.from_spark(value)
    if isinstance(shape, list):
        return F.transform(value, lambda element: _cast_to_shape(element, shape[0]))
    fields = {
        key.lower(): _cast_to_shape(value[key], field_shape)
        for key, field_shape in shape.items()
    }
    return F.when(value.isNotNull(), F.struct(*named(fields)))


def _get_python_converters(shape: JsonShape) -> Any:
    if isinstance(shape, LeafType):
        return shape.from_python
    return (
        [_get_python_converters(shape[0])]
        if isinstance(shape, list)
        else {
            key: _get_python_converters(field_shape)
            for key, field_shape in shape.items()
        }
    )
