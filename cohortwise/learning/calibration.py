"""Sigmoid calibration (Platt, 1999) using damped Newton steps (Lin, Lin and Weng, 2007).

Many groups are fitted at once. A histogram of the scores provides a warm start, which limits the number
of exact steps, each of which requires one aggregation over the rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortwise.functions.statistics import COMPARISON_DECIMALS
from cohortwise.session import materialize, create_small_df, new_work_dir

log = logging.getLogger(__name__)

SIGMOIDS_AT_ONCE = 10_000

_FIT_SCHEMA = "positives bigint, negatives bigint, a double, b double, loss double, converged boolean"
_HISTOGRAM_BINS = 512
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-14
_LOSS_TOLERANCE = 1e-12
_RIDGE = 1e-14


def sigmoid(score: Column, a: Column, b: Column) -> Column:
    """Return the calibrated score ``1 / (1 + exp(a * score + b))``."""
    return 1 / (1 + F.exp(a * score + b))


def fit_sigmoids(
    cases: DataFrame, keys: Sequence[str], max_steps: int = _MAX_ITERATIONS
) -> DataFrame:
    """Fit one sigmoid per group to the columns ``score`` (roughly 0 to 1) and ``positive``.

    Returns ``keys``, ``positives``, ``negatives``, ``a``, ``b``, the mean ``loss`` and ``converged``.
    ``a`` is zero if the scores are constant or only one class is present. Supports any number of groups: above
    ``SIGMOIDS_AT_ONCE``, the cases are hash-partitioned on disk by group and fitted one partition at a time.
    """
    spark = cases.sparkSession
    cases = materialize(cases.select(*keys, "score", "positive"))
    histograms = _build_histograms(cases, keys).limit(SIGMOIDS_AT_ONCE + 1).collect()
    if len(histograms) <= SIGMOIDS_AT_ONCE:
        return _fit_sigmoids(_CalibrationGroups(cases, keys, histograms), max_steps)
    num_groups = cases.select(*keys).distinct().count()
    work_dir = new_work_dir(spark, "calibration-cases")
    num_partitions = 2 * num_groups // SIGMOIDS_AT_ONCE
    partition_id = F.pmod(F.xxhash64(F.lit(num_groups), *keys), F.lit(num_partitions))
    cases.withColumn("turn", partition_id).write.parquet(work_dir, partitionBy="turn")
    partitioned_df = spark.read.parquet(work_dir)
    fits = [
        materialize(
            fit_sigmoids(partitioned_df.filter(F.col("turn") == i), keys, max_steps)
        )
        for i in range(num_partitions)
    ]
    return reduce(DataFrame.union, fits)


def recalibrate(
    scores: DataFrame, fits: DataFrame, keys: Sequence[str], case_keys: Sequence[str]
) -> DataFrame:
    """Apply each group's sigmoid, if any, to ``probability`` and normalise each case to sum to 1."""
    raw_probability = F.col("probability")
    case_window = Window.partitionBy(*case_keys)
    adjusted_df = scores.join(fits.select(*keys, "a", "b"), list(keys), "left").select(
        *scores.columns,
        F.coalesce(
            sigmoid(raw_probability, F.col("a"), F.col("b")), raw_probability
        ).alias("adjusted"),
    )
    normalised = F.coalesce(
        F.try_divide("adjusted", F.sum("adjusted").over(case_window)),
        1 / F.count("*").over(case_window),
    )
    other_columns = [column for column in scores.columns if column != "probability"]
    return adjusted_df.select(
        *other_columns,
        raw_probability.alias("raw_probability"),
        normalised.alias("probability"),
    )


def _fit_sigmoids(groups: _CalibrationGroups, max_steps: int) -> DataFrame:
    prior = np.log((groups.negatives + 1) / (groups.positives + 1))
    warm_start, _, _ = _minimise_loss(
        groups.binned_moments,
        np.column_stack([np.zeros_like(prior), prior]),
        _MAX_ITERATIONS,
    )
    weights, loss, converged = _minimise_loss(
        groups.exact_moments, warm_start, max_steps
    )
    for i in np.flatnonzero(~converged):
        log.warning(
            "The sigmoid for %s did not converge.", ", ".join(map(str, groups.names[i]))
        )
    a = np.where(groups.scale > 0, weights[:, 0] * groups.scale, 0.0)
    b = weights[:, 1] - a * groups.centre
    counts = {
        "positives": groups.positives.astype(int),
        "negatives": groups.negatives.astype(int),
    }
    return groups.table(_FIT_SCHEMA, **counts, a=a, b=b, loss=loss, converged=converged)


class _CalibrationGroups:
    """Statistics of the groups to fit, stored as arrays with one entry per group.

    A group's ``weights`` are a slope and an intercept on its scores after applying ``centre`` and ``scale``,
    which keeps the Newton systems well conditioned. A scale of zero fixes the slope at zero.
    """

    def __init__(self, cases: DataFrame, keys: Sequence[str], groups: Sequence[Row]):
        self._cases, self._keys = cases, list(keys)
        self.names = [group[: len(keys)] for group in groups]
        bins = [
            (i, *bin_stats)
            for i, group in enumerate(groups)
            for bin_stats in group["bins"]
        ]
        group_indices, self._scores, self._rows, self._hits = np.reshape(
            bins, (-1, 4)
        ).T
        self._owner = group_indices.astype(int)

        self.positives, self.negatives = self._total(self._hits), self._total(
            self._rows - self._hits
        )
        self._high_target, self._low_target = (self.positives + 1) / (
            self.positives + 2
        ), 1 / (self.negatives + 2)
        low, high = (
            np.round([group[bound] for group in groups], COMPARISON_DECIMALS)
            for bound in ("low", "high")
        )
        has_slope = (low < high) & (self.positives > 0) & (self.negatives > 0)
        self.centre = self._mean(self._scores)
        self.scale = has_slope / np.where(has_slope, high - low, 1)

    def binned_moments(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-group means of ``_newton_terms``, approximating each score by the mean of its bin."""
        group_indices = self._owner
        positive_rate = self._hits / self._rows
        x = (self._scores - self.centre[group_indices]) * self.scale[group_indices]
        z = weights[group_indices, 0] * x + weights[group_indices, 1]
        target = (
            positive_rate * self._high_target[group_indices]
            + (1 - positive_rate) * self._low_target[group_indices]
        )
        return np.array(
            [
                self._mean(term)
                for term in _newton_terms(x, z, target, np.logaddexp(0, z), np.exp)
            ]
        )

    def exact_moments(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-group means of ``_newton_terms`` over all cases."""
        columns = {
            "slope": weights[:, 0],
            "intercept": weights[:, 1],
            "centre": self.centre,
            "scale": self.scale,
            "high_target": self._high_target,
            "low_target": self._low_target,
        }
        params_df = self.table(
            ", ".join(f"{name} double" for name in columns), **columns
        )
        x = (F.col("score") - F.col("centre")) * F.col("scale")
        z = F.col("slope") * x + F.col("intercept")
        target = F.when(F.col("positive"), F.col("high_target")).otherwise(
            F.col("low_target")
        )
        terms = _newton_terms(
            x, z, target, F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))), F.exp
        )
        means_df = (
            self._cases.join(F.broadcast(params_df), self._keys)
            .groupBy(*self._keys)
            .agg(*map(F.avg, terms))
        )
        means_by_group = {
            row[: len(self._keys)]: row[len(self._keys) :] for row in means_df.collect()
        }
        return np.reshape(
            [means_by_group[name] for name in self.names], (-1, len(terms))
        ).T

    def table(self, schema: str, **columns: np.ndarray) -> DataFrame:
        """Build a DataFrame with one row per group: its keys, followed by the given columns."""
        key_schema = ", ".join(
            " ".join(column) for column in self._cases.select(*self._keys).dtypes
        )
        rows = (
            dict(zip([*self._keys, *columns], (*name, *values)))
            for name, *values in zip(self.names, *columns.values())
        )
        return create_small_df(
            self._cases.sparkSession, rows, f"{key_schema}, {schema}"
        )

    def _total(self, per_bin: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, per_bin)

    def _mean(self, per_bin: np.ndarray) -> np.ndarray:
        return self._total(self._rows * per_bin) / self._total(self._rows)


def _build_histograms(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    bins_df = cases.groupBy(*keys, F.floor(F.col("score") * _HISTOGRAM_BINS)).agg(
        F.struct(F.avg("score"), F.count("*"), F.count_if("positive")).alias("bin"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    )
    return bins_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("bin")).alias("bins"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _newton_terms(x, z, target, softplus, exp: Callable) -> tuple:
    """Return a case's loss, gradient (2 terms) and Hessian (3 terms). Accepts NumPy arrays or Spark columns."""
    p = exp(-softplus)
    residual, curvature = target - p, p * (1 - p)
    return (
        softplus - (1 - target) * z,
        residual * x,
        residual,
        curvature * x * x,
        curvature * x,
        curvature,
    )


def _minimise_loss(
    compute_moments: Callable, weights: np.ndarray, max_steps: int
) -> tuple[np.ndarray, ...]:
    """Run Newton's method, vectorised across groups. A step that increases a group's loss is halved."""
    loss = np.full(len(weights), np.inf)
    step = np.zeros_like(weights)
    converged = np.zeros(len(weights), bool)
    for _ in range(max_steps):
        trial_loss, g_a, g_b, h_aa, h_ab, h_bb = compute_moments(weights + step)
        hessian = np.array([[h_aa + _RIDGE, h_ab], [h_ab, h_bb + _RIDGE]]).transpose(
            2, 0, 1
        )
        gradient = np.column_stack([g_a, g_b])
        newton_step = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        improved = trial_loss <= loss + _LOSS_TOLERANCE
        weights = np.where(improved[:, None], weights + step, weights)
        loss = np.where(improved, trial_loss, loss)
        step = np.where(improved[:, None], newton_step, step / 2)
        converged = improved & (
            -(gradient * newton_step).sum(axis=1) < _CONVERGENCE_TOLERANCE
        )
        if converged.all():
            break
    return weights + step * converged[:, None], loss, converged
