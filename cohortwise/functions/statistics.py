"""Comparisons and aggregates that are robust to floating-point error and constant columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.columns import is_true

COMPARISON_DECIMALS = 9


def quantize_score(score: Column) -> Column:
    """Quantize a score to an integer in units of 1e-9, so that ties don't depend on summation order."""
    return F.floor(score * 10**COMPARISON_DECIMALS + 0.5)


def meets_target(value: Column, target: Column | float) -> Column:
    """Check whether a value, rounded to nine decimals, is at least the target. Return false for null."""
    return is_true(F.round(value, COMPARISON_DECIMALS) >= target)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson's r over the rows where both values are non-null. Return null if either is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def ranked_entries(scores: Column) -> Column:
    """Return a score map's entries as structs with ``key`` and ``value``, by descending score, then ascending key."""
    return F.sort_array(
        F.transform(
            F.map_entries(scores),
            lambda entry: F.struct(
                (-quantize_score(entry["value"])).alias("order"),
                entry["key"].alias("key"),
                entry["value"].alias("value"),
            ),
        )
    )


def top_entry(scores: Column) -> Column:
    """Return the highest-scoring entry from ``ranked_entries``, or null for a null or empty map."""
    return F.get(ranked_entries(scores), 0)
