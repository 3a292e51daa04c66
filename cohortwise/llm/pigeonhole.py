"""Link 64-bit fingerprints within a small Hamming distance, using the general pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t[i] >= -1, with sum(t[i] + 1) = distance + 1.
Two fingerprints within the distance then differ in at most t[i] bits of some partition i. Any such allocation
finds every neighbour, so each fingerprint uses its lowest-cost thresholds. See Qin, Wang, Xiao, Wang, Lin
and Ishikawa, "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import constant
from cohortwise.session import broadcast_if_small

FINGERPRINT_BITS = 64
BUCKET_LIMIT = 256
_HISTOGRAM_BITS = 12
_COMPARISONS_PER_PROBE = 4
_PROBES_PER_BATCH = 2**18


def find_near_duplicate_links(
    fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must hold distinct longs in ``fingerprint`` and is read several times. Each probe is compared
    with at most ``bucket_limit`` fingerprints. Oversized buckets do not reduce recall: fingerprints that are in them
    or probe them are linked through shared midpoints, at a fixed cost per fingerprint.
    """
    plan = SearchPlan.of(fingerprints, distance, bucket_limit)
    bucket_keys = ["partition", "value"]
    values = F.array(
        *(
            F.col("fingerprint").bitwiseAND(_build_bitmask(bits))
            for bits in plan.partitions
        )
    )
    index = fingerprints.select(
        F.posexplode(values).alias(*bucket_keys), F.col("fingerprint").alias("right")
    )
    probes = fingerprints.select("fingerprint").mapInArrow(
        plan.probes, "partition int, value long, left long"
    )
    oversized_buckets = broadcast_if_small(
        index.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > bucket_limit)
        .select(bucket_keys)
    )
    verified_links = (
        probes.join(oversized_buckets, bucket_keys, "left_anti")
        .join(index.join(oversized_buckets, bucket_keys, "left_anti"), bucket_keys)
        .filter(
            (F.col("left") < F.col("right"))
            & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance)
        )
        .select("left", "right")
    )
    if oversized_buckets.isEmpty():
        return verified_links
    skewed_fingerprints = (
        probes.union(index)
        .join(oversized_buckets, bucket_keys, "left_semi")
        .select("left")
        .distinct()
    )
    return verified_links.union(
        _link_by_midpoints(skewed_fingerprints.toDF("fingerprint"), distance)
    )


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and the statistics used to estimate the number of candidates per probe.

    Each partition is split into slices narrow enough for a histogram. ``shares[i][j][d, v]`` is the fraction of
    all fingerprints that differ from the value v in exactly d bits of slice j of partition i.
    """

    distance: int
    count: int
    partitions: Sequence[Sequence[int]]
    shares: Sequence[Sequence[np.ndarray]]

    @classmethod
    def of(
        cls, fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
    ) -> SearchPlan:
        """Build a plan from fingerprint statistics. Larger inputs get fewer, wider partitions to keep buckets small."""
        count = max(fingerprints.count(), 1)
        min_width = max(math.ceil(math.log2(4 * count / bucket_limit)), 1)
        cooccurrence = (
            _sum_count_vectors(fingerprints, _count_bit_pairs).reshape(
                FINGERPRINT_BITS, FINGERPRINT_BITS
            )
            / count
        )
        partitions = group_correlated_bits(
            cooccurrence, min(distance + 1, max(FINGERPRINT_BITS // min_width, 2))
        )
        slices = [
            bit_slice for bits in partitions for bit_slice in _split_into_slices(bits)
        ]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(
                        _extract_bits(values, bit_slice), minlength=2**_HISTOGRAM_BITS
                    )
                    for bit_slice in slices
                ]
            )

        frequencies = dict(
            zip(
                slices,
                _sum_count_vectors(fingerprints, compute_histograms).reshape(
                    len(slices), -1
                )
                / count,
            )
        )
        shares = [
            [
                _frequencies_by_distance(
                    frequencies[bit_slice], len(bit_slice), distance
                )
                for bit_slice in _split_into_slices(bits)
            ]
            for bits in partitions
        ]
        return cls(distance, count, partitions, shares)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the cost of candidates and probes, indexed by partition, threshold + 1 and fingerprint."""
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(values)))
        for cost, bits, shares in zip(costs, self.partitions, self.shares):
            distance_pmf, *other_pmfs = (
                share[:, _extract_bits(values, bit_slice)]
                for bit_slice, share in zip(_split_into_slices(bits), shares)
            )
            for slice_pmf in other_pmfs:
                distance_pmf = np.array(
                    [
                        (distance_pmf[: radius + 1] * slice_pmf[radius::-1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            probe_counts = np.array(
                [[math.comb(len(bits), radius)] for radius in radii]
            )
            cost[1:] = np.cumsum(
                self.count * distance_pmf + _COMPARISONS_PER_PROBE * probe_counts,
                axis=0,
            )
        return costs

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the buckets to probe for each fingerprint."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for partition_index, thresholds in enumerate(
                allocate_thresholds(self.costs(values))
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from self._probe(
                        values[thresholds == threshold], partition_index, threshold
                    )

    def _probe(
        self, values: np.ndarray, partition_index: int, threshold: int
    ) -> Iterator[pa.RecordBatch]:
        bits = self.partitions[partition_index]
        flip_masks = _build_flip_masks(bits, range(threshold + 1))
        for chunk in np.array_split(
            values, math.ceil(len(values) * len(flip_masks) / _PROBES_PER_BATCH)
        ):
            probe_values = (
                (chunk & _build_bitmask(bits))[:, None] ^ flip_masks
            ).ravel()
            partition = np.full(len(probe_values), partition_index, np.int32)
            yield pa.record_batch(
                {
                    "partition": partition,
                    "value": probe_values,
                    "left": chunk.repeat(len(flip_masks)),
                }
            )


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Correlated bits have poor selectivity.
    Grouping them keeps the other groups selective and lets threshold allocation skip the correlated group.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev_product = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    affinity = np.abs(covariance) / np.where(
        stddev_product > 0, stddev_product, 1
    ) + np.outer(is_constant, is_constant)
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(sorted(group))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds by partition and fingerprint, given ``SearchPlan.costs`` output."""
    num_partitions, num_budgets, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.full((num_partitions, num_fingerprints), num_budgets - 1)
    for partition_index in range(num_partitions - 1, 0, -1):
        allocation[partition_index] = choices[partition_index - 1][
            allocation[0], np.arange(num_fingerprints)
        ]
        allocation[0] -= allocation[partition_index]
    return allocation - 1


def _link_by_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint, which happens if and only if they are within ``distance`` bits.

    All fingerprints around a midpoint are linked to an anchor within half the distance of it, rounded down. The
    size of the Hamming ball around a midpoint bounds its window partition: 65 rows for a distance of 2.
    """
    flip_masks = constant(
        _build_flip_masks(
            range(FINGERPRINT_BITS), range(math.ceil(distance / 2) + 1)
        ).tolist(),
        "array<long>",
    )
    fingerprint = F.col("fingerprint")
    flip_mask = F.col("flip")
    anchor_candidate = F.when(F.bit_count(flip_mask) <= distance // 2, fingerprint)
    anchor = F.min(anchor_candidate).over(
        Window.partitionBy(fingerprint.bitwiseXOR(flip_mask))
    )
    exploded = fingerprints.select(fingerprint, F.explode(flip_masks).alias("flip"))
    return exploded.select(anchor.alias("left"), fingerprint.alias("right")).filter(
        "left != right"
    )


def _sum_count_vectors(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length count vectors that ``statistic`` returns over all fingerprints."""
    totals = statistic(np.zeros(0, np.int64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (statistic(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(1, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "cell long, count long"
    )
    for cell, count in partial_sums.groupBy("cell").sum("count").collect():
        totals[cell] = count
    return totals


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _frequencies_by_distance(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(2**width)[:, None]
    return np.array(
        [
            frequencies[values ^ _build_flip_masks(range(width), [radius])].sum(axis=1)
            for radius in range(distance + 1)
        ]
    )


def _split_into_slices(bits: Sequence[int]) -> list[tuple[int, ...]]:
    return [
        tuple(bit_slice.tolist())
        for bit_slice in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    ]


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_flip_masks(bits: Sequence[int], flip_counts: Sequence[int]) -> np.ndarray:
    return np.array(
        [
            _build_bitmask(flipped_bits)
            for flip_count in flip_counts
            for flipped_bits in combinations(bits, flip_count)
        ],
        np.int64,
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)
