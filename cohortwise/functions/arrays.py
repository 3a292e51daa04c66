"""Arithmetic on arrays of doubles. Elements are summed in array order, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array, or zero if it is empty."""
    return F.aggregate(values, F.lit(0.0), _add)


def vector_sum(vectors: Column | str, length: Column | int) -> Column:
    """Return the element-wise sum of an array of vectors, each of the given length."""
    return F.aggregate(
        vectors, zeros(length), lambda acc, vector: F.zip_with(acc, vector, _add)
    )


def zeros(length: Column | int) -> Column:
    """Return an array of zeros of the given length."""
    return F.array_repeat(F.lit(0.0), length)


def shares(weights: Column) -> Column:
    """Normalize an array to sum to 1, falling back to uniform weights if its sum is not positive."""

    def normalize(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return F.transform(
                values,
                lambda value: F.when(total > 0, value / total).otherwise(
                    1 / F.size(values)
                ),
            )

        return F.aggregate(values, F.lit(0.0), _add, divide_by_total)

    # Bind the array to a lambda variable so that it is evaluated only once.
    return F.transform(F.array(weights), normalize)[0]


def _add(left: Column, right: Column) -> Column:
    return left + right
