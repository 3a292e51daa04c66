"""Seeded samples, splits and folds with exact sizes.

Rows are ordered by a seeded hash of their ``id``, which is collision-free for 64-bit ids. A few
passes over ids and labels find the boundary hashes between splits. Each row is then assigned by comparing
its hash to them, so feature columns are never shuffled and results are independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.functions.columns import constant, lookup_literal
from cohortwise.session import collect_bounded

SPLITS = ("train", "validation", "test")
MIN_FOLDS, MAX_FOLDS = 2, 4

_BUCKET_BITS = 16
_ROWS_PER_SORT = 2**18


class ShuffledClasses:
    """A seeded random ordering of the rows in each class. ``salt`` keeps different uses of a seed independent."""

    def __init__(self, rows: DataFrame, label: Column, salt: str, seed: int = SEED):
        self._label = label
        self._key = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col("id"))
        self._keys = rows.select(label.alias("label"), self._key.alias("key"))
        self.sizes: dict[str, int] = dict(
            sorted(collect_bounded(self._keys.groupBy("label").count(), "classes"))
        )

    def cut(self, split_sizes: Mapping[str, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given the per-class row count of every split."""
        boundary_ranks = {
            label: [rank for rank in accumulate(sizes[:-1]) if rank < self.sizes[label]]
            for label, sizes in split_sizes.items()
        }
        keys = self._keys_at(
            lookup_literal(boundary_ranks, F.col("label"), "array<bigint>")
        )
        boundary_keys = {
            label: [keys[label, rank] for rank in ranks]
            for label, ranks in boundary_ranks.items()
        }
        return F.size(
            F.filter(
                lookup_literal(boundary_keys, self._label, "array<bigint>"),
                lambda bound: bound <= self._key,
            )
        )

    def _keys_at(self, target_ranks: Column) -> dict[tuple[str, int], int]:
        """Return each class's hash keys at ``target_ranks``. For large classes, sort only the buckets containing them."""
        rows = self._keys.withColumns({"bucket": F.lit(0), "start": F.lit(0)})
        if max(self.sizes.values(), default=0) > _ROWS_PER_SORT:
            rows = self._keys.withColumn(
                "bucket", F.shiftright("key", 64 - _BUCKET_BITS)
            )
            start, size = F.col("start"), F.col("count")
            buckets = (
                rows.groupBy("label", "bucket")
                .count()
                .withColumn(
                    "start",
                    F.sum(size).over(Window.partitionBy("label").orderBy("bucket"))
                    - size,
                )
                .filter(
                    F.exists(
                        target_ranks, lambda rank: rank.between(start, start + size - 1)
                    )
                )
            )
            # Safe to broadcast: there is at most one bucket per target rank, and the number of ranks is already bounded.
            rows = rows.join(F.broadcast(buckets), ["label", "bucket"])
        rank = (
            F.col("start")
            + F.row_number().over(Window.partitionBy("label", "bucket").orderBy("key"))
            - 1
        )
        matched = rows.select("label", rank.alias("rank"), "key").filter(
            F.array_contains(target_ranks, F.col("rank"))
        )
        return {(label, rank): key for label, rank, key in matched.collect()}


def sample(rows: DataFrame, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounding the count half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A sample's fraction lies between 0 and 1, not at {fraction}."
        )
    shuffled = ShuffledClasses(rows, F.lit("all"), "sample", seed)
    sample_sizes = {
        label: round(size * _to_exact_fraction(fraction))
        for label, size in shuffled.sizes.items()
    }
    return rows.filter(
        shuffled.cut(
            {
                label: (size, shuffled.sizes[label] - size)
                for label, size in sample_sizes.items()
            }
        )
        == 0
    )


def stratified_sample(
    rows: DataFrame, label: Column, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer: one per class, with the rest allocated proportionally."""
    shuffled = ShuffledClasses(rows, label.cast("string"), "stratified sample", seed)
    remaining = {name: count - 1 for name, count in shuffled.sizes.items()}
    allocated = _apportion(
        remaining,
        min(
            Fraction(max(size - len(remaining), 0), sum(remaining.values()) or 1),
            Fraction(1),
        ),
    )
    return rows.filter(
        shuffled.cut(
            {
                name: (1 + count, remaining[name] - count)
                for name, count in allocated.items()
            }
        )
        == 0
    )


def compute_split_sizes(
    class_sizes: Mapping[str, int], validation: float = 0.15, test: float = 0.2
) -> dict[str, tuple[int, ...]]:
    """Return per-class train, validation and test row counts. Test is allocated first; both holdout sizes round up."""
    if not (validation >= 0 and test >= 0 and validation + test < 1):
        raise ValueError(
            "The validation and test shares have to leave rows for training."
        )
    test_sizes = _apportion(class_sizes, _to_exact_fraction(test))
    remaining = {label: size - test_sizes[label] for label, size in class_sizes.items()}
    val_sizes = _apportion(
        remaining, _to_exact_fraction(validation) / (1 - _to_exact_fraction(test))
    )
    return {
        label: (size - val_sizes[label], val_sizes[label], test_sizes[label])
        for label, size in remaining.items()
    }


def compute_fold_sizes(class_sizes: Mapping[str, int]) -> dict[str, tuple[int, ...]]:
    """Return per-class row counts for each fold. Remainders are assigned round-robin, which also balances fold totals."""
    num_folds = choose_fold_count(class_sizes)
    fold_sizes, offset = {}, 0
    for label, size in class_sizes.items():
        base_size, remainder = divmod(size, num_folds)
        fold_sizes[label] = tuple(
            base_size + ((fold - offset) % num_folds < remainder)
            for fold in range(num_folds)
        )
        offset += remainder
    return fold_sizes


def choose_fold_count(class_sizes: Mapping[str, int]) -> int:
    """Return the size of the smallest class, clamped between ``MIN_FOLDS`` and ``MAX_FOLDS``."""
    return max(MIN_FOLDS, min(MAX_FOLDS, min(class_sizes.values(), default=0)))


def plan_split(
    rows: DataFrame, seed: int = SEED, validation: float = 0.15, test: float = 0.2
) -> tuple[Column, dict[str, tuple[int, ...]]]:
    """Plan a split stratified by ``program``. Return the split name expression and the per-class split sizes."""
    shuffled = ShuffledClasses(rows, F.col("program"), "split", seed)
    split_sizes = compute_split_sizes(shuffled.sizes, validation, test)
    return (
        F.get(constant(SPLITS, "array<string>"), shuffled.cut(split_sizes)),
        split_sizes,
    )


def plan_folds(
    rows: DataFrame, seed: int = SEED
) -> tuple[Column, dict[str, tuple[int, ...]]]:
    """Plan folds stratified by ``program``. Return the fold index expression and the per-class fold sizes."""
    shuffled = ShuffledClasses(rows, F.col("program"), "folds", seed)
    fold_sizes = compute_fold_sizes(shuffled.sizes)
    return shuffled.cut(fold_sizes), fold_sizes


def _apportion(class_sizes: Mapping[str, int], fraction: Fraction) -> dict[str, int]:
    """Allocate ``fraction`` of the rows across classes by the largest remainder method; ties go to the lower label."""
    total = sum(class_sizes.values())
    target_size = math.ceil(total * fraction)
    quotas = {
        label: divmod(size * target_size, total or 1)
        for label, size in class_sizes.items()
    }
    unallocated = target_size - sum(base_size for base_size, _ in quotas.values())
    rounded_up = set(
        sorted(quotas, key=lambda label: (-quotas[label][1], label))[:unallocated]
    )
    return {
        label: base_size + (label in rounded_up)
        for label, (base_size, _) in quotas.items()
    }


def _to_exact_fraction(value: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))
