"""Test SimHash fingerprints and the pigeonhole search against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortwise.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    group_correlated_bits,
    find_near_duplicate_links,
)
from cohortwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import table, collect_tuples


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def slow_fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            2**bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def make_fingerprints_df(spark, values):
    return table(
        spark, "fingerprint long", *({"fingerprint": value} for value in values)
    )


def make_skewed_fingerprints():
    """Generate one large cluster and many small ones. Half of the cluster centres have their low 24 bits zeroed."""
    rng, values = random.Random(0), set()
    for cluster_id, size in enumerate([250, *[6] * 80]):
        centre = rng.getrandbits(64) >> 24 * (cluster_id % 2) << 24 * (cluster_id % 2)
        for _ in range(size):
            values.add(
                to_signed_int64(
                    centre
                    ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 3)))
                )
            )
    return sorted(values)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint(b"One\tTWO  three", 3)
        == spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    )


def test_groups_match_brute_force(spark):
    originals = [random_text(seed, 1500) for seed in range(4)]
    variants = [
        f"{text} {random_text(extra, extra)}"
        for text in originals
        for extra in (1, 2, 4, 8, 300)
    ]
    texts = [
        *variants,
        *EDGE_CASE_TEXTS,
        *originals,
        originals[0].upper(),
        random_text(9, 70_000),
    ]
    fingerprints = list(map(slow_fingerprint, texts))
    links = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(*(fingerprints[i] for i in pair)) <= 2
    ]
    components = reference_connected_components(range(len(texts)), links)
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in components.items()
    )

    df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    assert collect_tuples(group_near_duplicates(df)) == [
        (doc_id, fingerprints[doc_id], root_id)
        for doc_id, root_id in components.items()
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(components.values()))
    ]


def test_handles_null_ids_and_duplicate_rows(spark):
    df = documents(
        spark,
        [
            (None, "a b c"),
            (4, "a b c"),
            (4, "a b c"),
            (4, "x y z"),
            *[(None, "k l m")] * 2,
        ],
    )
    groups = collect_tuples(group_near_duplicates(df), "doc_id", "component_id")
    assert groups == [(None, None), (None, None), (None, 4), (4, 4), (4, 4), (4, 4)]
    assert collect_tuples(drop_near_duplicates(df), "doc_id", "text") == [
        (None, "k l m"),
        (4, "a b c"),
        (4, "x y z"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 256), (2, 256), (2, 3), (3, 256), (3, 40), (5, 256)],
)
def test_connected_components_match_all_pairs_search(spark, distance, bucket_limit):
    values = make_skewed_fingerprints()
    links = collect_tuples(
        find_near_duplicate_links(
            make_fingerprints_df(spark, values), distance, bucket_limit
        )
    )
    assert all(hamming_distance(*link) <= distance for link in links)
    expected_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= distance
    ]
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(values, expected_pairs)
    assert bucket_limit < 256 or set(links) == set(expected_pairs)


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    rng = random.Random(3)
    values = [to_signed_int64(rng.getrandbits(43) << 21) for _ in range(500)]
    values = sorted({*values, *(value ^ 2**30 ^ 2**50 for value in values[:50])})
    plan = SearchPlan.of(make_fingerprints_df(spark, values), 2)
    thresholds = allocate_thresholds(plan.costs(np.array(values)))
    assert plan.partitions[0] == list(range(21))
    assert set(thresholds[0]) == {-1} and set(thresholds.sum(axis=0)) == {0}
    assert (
        find_near_duplicate_links(
            make_fingerprints_df(spark, values), 2, bucket_limit=1000
        )
        .distinct()
        .count()
        == 50
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 5, 50))
    allocations = allocate_thresholds(costs) + 1
    valid_allocations = [
        choice for choice in product(range(5), repeat=4) if sum(choice) == 4
    ]
    for query, allocation in enumerate(allocations.T):
        assert tuple(allocation) == min(
            valid_allocations, key=lambda choice: costs[range(4), choice, query].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (rng.random((2000, 4)) < 0.5)[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.1
    )
    groups = group_correlated_bits(bits.T.astype(float) @ bits / 2000, 4)
    assert sorted(groups) == [list(range(first_bit, 64, 4)) for first_bit in range(4)]
