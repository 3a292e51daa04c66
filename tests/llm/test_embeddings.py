"""Tests for random-projection near-duplicate search, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import embeddings
from cohortwise.llm.embeddings import ProjectionSearch, group_near_vectors
from cohortwise.session import session_settings
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support import table, collect_tuples


def make_embeddings_df(spark, rows):
    fields = ("vec_id", "embedding", "label")
    return table(
        spark,
        "vec_id bigint, embedding array<double>, label int",
        *(dict(zip(fields, row)) for row in rows),
    )


@pytest.fixture(scope="module")
def planted():
    """Return labeled random vectors with pairs just above and below the threshold, a tight and a loose cluster, and exact duplicates."""
    rng = np.random.default_rng(0)

    def normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def rotate(matrix, cosine):
        noise = rng.standard_normal(matrix.shape)
        return cosine * matrix + math.sqrt(1 - cosine**2) * normalize(
            noise - (noise * matrix).sum(1)[:, None] * matrix
        )

    base = normalize(rng.standard_normal((1500, 32)))
    base_indices = [
        np.arange(100),
        np.arange(100, 150),
        np.full(700, 200),
        np.full(200, 201),
        np.full(30, 202),
    ]
    neighbors = [
        rotate(base[indices], cosine)
        for indices, cosine in zip(base_indices, (0.931, 0.929, 0.99, 0.962))
    ]
    cluster_boundary = rotate(base[np.full(20, 200)], 0.94)
    matrix = np.concatenate(
        [base, *neighbors, base[base_indices[-1]], cluster_boundary]
    )
    labels = np.concatenate([np.arange(1500), *base_indices, np.full(20, 200)]) % 2
    return matrix, labels


def test_links_and_components_match_brute_force_when_clusters_exceed_window(
    spark, planted
):
    matrix, labels = planted
    adjacency = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    df = make_embeddings_df(
        spark, zip(range(len(matrix)), (3 * matrix).tolist(), labels.tolist())
    )
    result_df = group_near_vectors(
        df.repartition(3), ProjectionSearch(window=32, block_rows=128)
    )
    assert collect_tuples(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def make_correlated_pairs(n_pairs, cosine, mean=0.8):
    """Return unit vectors with average cosine similarity ``mean``, where rows i and i + ``n_pairs`` have similarity ``cosine``."""
    base, orthogonal = np.random.default_rng(0).standard_normal((2, n_pairs, 63))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(1)[:, None] * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    angle = math.acos((cosine - mean) / (1 - mean))
    residuals = np.concatenate(
        [base, math.cos(angle) * base + math.sin(angle) * orthogonal]
    )
    return np.column_stack(
        [np.full(2 * n_pairs, math.sqrt(mean)), math.sqrt(1 - mean) * residuals]
    )


def test_finds_isolated_pairs_in_dense_label(spark):
    df = make_embeddings_df(
        spark,
        (
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(make_correlated_pairs(3000, 0.935).tolist())
        ),
    )
    duplicates = collect_tuples(group_near_vectors(df).filter("NOT kept"))
    assert all(
        (n_links, component_id) == (1, vec_id - 3000)
        for vec_id, n_links, component_id, _ in duplicates
    )
    assert len(duplicates) >= ProjectionSearch().recall * 3000


def get_prefix_plan_stats(spark, matrix, search):
    """Return the hash prefix length chosen for unclustered vectors and the resulting candidate pairs per vector per pass."""
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(matrix)), "vector": matrix.tolist()})
    )
    empty_components_df = nodes_df.selectExpr("node", "node AS component").filter(
        "false"
    )
    entries_df = embeddings._build_hash_entries(
        nodes_df.selectExpr("*", "0 AS scope"), empty_components_df, search, range(16)
    )
    prefix_bits = embeddings._choose_prefix_length(
        entries_df, search.prefix_bits(len(matrix)), search
    )
    return prefix_bits, embeddings._bucket_pairs_per_entry(
        entries_df, prefix_bits, search
    )


@pytest.mark.parametrize("mean", [0.5, 0.8])
def test_comparisons_per_vector_stay_bounded_when_dense_input_grows_tenfold(
    spark, mean
):
    search = ProjectionSearch(window=8, pass_cost=32)
    (_, small_cost), (_, large_cost) = (
        get_prefix_plan_stats(
            spark, make_correlated_pairs(n_pairs, 0.935, mean), search
        )
        for n_pairs in (500, 5000)
    )
    assert large_cost < 1.5 * small_cost and large_cost < 2 * search.pass_cost


def test_prefix_is_not_extended_when_extra_bits_do_not_reduce_cost(spark):
    search = ProjectionSearch()
    noise = 1e-3 * np.random.default_rng(1).standard_normal((4000, 64))
    uniform = make_correlated_pairs(2000, 0.935, mean=0)
    near_identical = np.eye(64)[0] + noise
    for matrix in (uniform, near_identical):
        assert get_prefix_plan_stats(spark, matrix, search)[0] == search.prefix_bits(
            4000
        )


def test_extra_passes_preserve_recall_when_buckets_are_split(spark):
    matrix = make_correlated_pairs(2000, 0.9301)
    search = ProjectionSearch(window=16, recall=0.99, pass_cost=16)
    assert (
        get_prefix_plan_stats(spark, matrix, search)[0]
        >= search.prefix_bits(len(matrix)) + 6
    )
    df = make_embeddings_df(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist()))
    )
    actual = np.array(
        [
            component_id
            for _, component_id, _ in collect_tuples(
                group_near_vectors(df, search, count_links=False)
            )
        ]
    )
    edges = np.argwhere(np.triu(matrix @ matrix.T >= 0.93, 1))
    expected = reference_connected_components(range(len(matrix)), edges.tolist())
    assert all(
        expected[vec_id] == expected[component_id]
        for vec_id, component_id in enumerate(actual)
    )
    assert (actual[edges[:, 0]] == actual[edges[:, 1]]).mean() >= search.recall


def test_finds_all_pairs_in_bucket_spanning_many_tiles_and_a_large_cluster(spark):
    dense = make_correlated_pairs(400, 0.935)
    search = ProjectionSearch(window=8, passes=3, block_rows=8)
    clustered = dense[np.arange(10).repeat(40)] + 1e-4 * np.random.default_rng(
        1
    ).standard_normal((400, 64))
    matrix = np.concatenate([dense, clustered])
    hashes = b"".join(
        embeddings._hash_vectors(pa.array(dense.tolist()), search, range(3)).to_pylist()
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(2, 400, 3, -1)
    differing_bits = bits[0] != bits[1]
    is_candidate = ~differing_bits[..., : search.prefix_bits(len(matrix))].any(2) & (
        differing_bits.sum(2) <= search.max_differing_bits
    )
    df = make_embeddings_df(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist()))
    )
    components = {
        vec_id: component_id
        for vec_id, component_id, _ in collect_tuples(
            group_near_vectors(df, search, count_links=False)
        )
    }
    expected = np.flatnonzero(is_candidate.any(1)).tolist()
    assert (
        len(expected) > 200
        and [components[vec_id + 400] for vec_id in expected] == expected
    )


def test_single_narrow_pass_misses_pairs_but_has_no_false_positives(spark, planted):
    matrix, labels = (array[:1650] for array in planted)
    df = make_embeddings_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )
    result_df = group_near_vectors(
        df, ProjectionSearch(window=1, passes=1), count_links=False
    )
    duplicates = collect_tuples(result_df.filter("NOT kept"))
    assert 0 < len(duplicates) < 100 and all(
        vec_id == component_id + 1500 < 1600 for vec_id, component_id, _ in duplicates
    )


def test_windows_span_small_partitions_and_arrow_batches(spark, planted):
    matrix = planted[0][np.r_[:100, 1500:1600]]
    df = make_embeddings_df(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist()))
    )
    search = ProjectionSearch(window=12, passes=1, block_rows=16)
    baseline = collect_tuples(group_near_vectors(df, search, count_links=False))
    assert 50 < sum(not kept for _, _, kept in baseline) < 100
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, small_batch_conf):
        assert (
            collect_tuples(group_near_vectors(df, search, count_links=False))
            == baseline
        )


def test_later_passes_skip_singletons_and_already_merged_clusters(
    spark, planted, monkeypatch
):
    matrix = planted[0][np.r_[300:1500, 1650:2350]]
    original_verify = embeddings._verify
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(embeddings, "_verify", verify_spy)
    df = make_embeddings_df(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist()))
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        result_df = group_near_vectors(
            df, ProjectionSearch(window=32, passes=19, hash_bits=256), count_links=False
        )
    assert result_df.filter("kept").count() == 1200 + 1
    initial_passes_count, later_passes_count = candidate_counts
    assert initial_passes_count < 3 * 800 and later_passes_count < 700


def test_hamming_filter_rarely_rejects_pairs_at_threshold():
    search = ProjectionSearch()
    hamming_distances = np.random.default_rng(0).binomial(
        search.hash_bits, math.acos(0.93) / math.pi, 10**6
    )
    assert 0 < (hamming_distances > search.max_differing_bits).mean() < 1.2e-4
    assert ProjectionSearch(threshold=1).max_differing_bits == 0


def test_pass_count_grows_with_input_size():
    search = ProjectionSearch()
    assert [
        search.passes_for(n_vectors) for n_vectors in (0, 64, 10**4, 10**9)
    ] == [1, 1, 14, 143]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    cluster_rows = [
        (None, [1e-200, 1e-200], 1),
        (30, [1e200, 1e200], 1),
        (31, [1.0, 1.1], 1),
        (31, [1.0, 1.1], 1),
    ]
    assert collect_tuples(
        group_near_vectors(
            with_conflicting_columns(
                make_embeddings_df(spark, singleton_rows + cluster_rows)
            )
        )
    ) == [
        (None, 3, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows),
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = make_embeddings_df(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], 1)]
    )
    for threshold, n_links in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        assert (
            collect_tuples(
                group_near_vectors(df, ProjectionSearch(threshold)), "n_links"
            )
            == [(n_links,)] * 2
        )


def test_negative_zero_is_treated_as_zero(spark):
    df = make_embeddings_df(
        spark, [(1, [-0.0, 1.0], 1), (2, [0.0, 1.0], 1), (3, [1.0, -0.0], 1)]
    )
    assert collect_tuples(group_near_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_empty_output(spark):
    assert group_near_vectors(make_embeddings_df(spark, [])).isEmpty()
