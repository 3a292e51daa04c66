"""Python fallback parser for JSON that Spark can't parse. It applies the same coercion rules as ``documents``."""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortwise.functions.text import WHITE_SPACE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL_PATTERN = re.compile(
    r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)
_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
_STRUCTURAL_TOKEN_PATTERN = re.compile(r'[][{}"]|\\.', re.DOTALL)

# Maximum nesting depth passed to Python's JSON decoder in one call. No shape is nested this deeply.
_MAX_NESTING_DEPTH = 64


def parser(
    parts: Sequence[tuple[Any, Sequence[str | None]]], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that parses JSON into a struct of ``parts``, each a (converter shape, keys) pair."""
    data_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(data_type)

    def parse_document(content: str) -> tuple | None:
        try:
            root = load(content)
        except ValueError:
            return None
        values_by_key = (root if isinstance(root, dict) else {}) | {None: root}
        candidates = (
            (_convert_value(values_by_key.get(key), shape) for key in keys)
            for shape, keys in parts
        )
        return tuple(
            next((value for value in values if value is not None), None)
            for values in candidates
        )

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(scalar.as_py()) for scalar in batch], arrow_type
        )

    return F.arrow_udf(parse_batch, data_type)


def load(content: str) -> Any:
    """Parse JSON of any depth. Content nested beyond ``_MAX_NESTING_DEPTH`` is validated and then discarded.

    Integers are kept as strings, so they are converted like their string form and have no length limit.
    """
    decode = json.JSONDecoder(
        parse_int=lambda digits: "0" if digits == "-0" else digits,
        parse_constant=_reject_constant,
    ).decode
    fragment_stack = [[]]
    depth = 0
    start = 0
    in_string = False
    for token in _STRUCTURAL_TOKEN_PATTERN.finditer(content):
        in_string ^= token[0] == '"'
        if in_string:
            continue
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_NESTING_DEPTH == 0:
                fragment_stack[-1].append(content[start : token.start()])
                fragment_stack.append([])
                start = token.start()
        elif token[0] in "]}":
            if depth % _MAX_NESTING_DEPTH == 0 and len(fragment_stack) > 1:
                decode("".join(fragment_stack.pop()) + content[start : token.end()])
                fragment_stack[-1].append("[]")
                start = token.end()
            depth -= 1
    if depth:
        raise ValueError("The brackets don't match.")
    return decode("".join(fragment_stack[0]) + content[start:])


def text(value: Any) -> str | None:
    """Convert a JSON string or integer to a string. Return None for anything else."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def number(value: Any) -> float | None:
    """Convert a finite number or numeric string to a float. Return None for anything else."""
    parsed = _as_float(value, _DECIMAL_PATTERN)
    return parsed if parsed is not None and math.isfinite(parsed) else None


def number_or_zero(value: Any) -> float | None:
    """Convert like ``number``, but return zero for a non-null value that can't be parsed."""
    return None if value is None else number(value) or 0.0


def count(value: Any) -> float | None:
    """Convert any number or an integer string to a float. Return None for anything else."""
    return _as_float(value, _INTEGER_PATTERN)


def integer(value: Any) -> int | None:
    """Convert like ``count`` and truncate toward zero. Return None if the result doesn't fit in 32 bits."""
    parsed = count(value)
    return int(parsed) if parsed is not None and -(2**31) - 1 < parsed < 2**31 else None


def _as_float(value: Any, pattern: re.Pattern) -> float | None:
    if isinstance(value, str) and pattern.fullmatch(
        stripped := value.strip(WHITE_SPACE)
    ):
        return float(stripped)
    return value if isinstance(value, float) else None


def _convert_value(value: Any, shape: Any) -> Any:
    if callable(shape):
        return shape(value)
    if not isinstance(value, type(shape)):
        return None
    if isinstance(shape, list):
        return [_convert_value(element, shape[0]) for element in value]
    return tuple(
        _convert_value(value.get(key), field_shape)
        for key, field_shape in shape.items()
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
