"""General-purpose helpers for column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a literal of any nested type. Catalyst constant-folds it into one plan node, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_literal(mapping: Mapping[str, Any], key: Column, value_type: str) -> Column:
    """Look up a key in a literal map, or return null. The map is hash-bucketed because Spark scans maps linearly."""
    buckets: list[dict[str, Any]] = [{} for _ in range(len(mapping) // 8 + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    return F.try_element_at(
        constant(buckets, f"array<map<string, {value_type}>>")[
            F.crc32(key) % len(buckets)
        ],
        key,
    )


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    but Catalyst never inlines a generator.
    """
    return F.explode(F.array(expr))


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def null_to_zero(column: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(column, F.lit(0))


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp a non-null number to the range ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), column))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
