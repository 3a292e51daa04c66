"""Near-duplicate vector detection with sorted random-projection LSH (Charikar, 2002).

Each pass sorts the vectors by a signature of random-hyperplane hash bits and compares them within a sliding window.
Pairs whose cosine similarity reaches the threshold become edges, which are merged into connected components.
In dense regions, a bucket (the vectors sharing a hash prefix) can exceed the window. Such buckets are measured and
split with a longer prefix, and extra passes compensate for the lost recall. Buckets that still exceed the window are
compared exhaustively, so the probability of finding a pair doesn't depend on the distribution of the other vectors.

Only the signatures are sorted. A vector is fetched for cosine verification only if its window contains a similar
signature from another component, so isolated vectors and large clusters are not reshuffled on every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import is_true
from cohortwise.llm.columns import quoted_col
from cohortwise.llm.components import min_reachable_nodes, merge_components
from cohortwise.llm.storage import join_skewed_totals, checkpoint_and_release
from cohortwise.session import broadcast_if_small

_INITIAL_PASSES = 3
_PASSES_PER_ROUND = 16
_ROUNDING_TOLERANCE = 1e-9
_PREFIX_BYTES = 7
_PREFIX_STEP = 2
_BLOCKS_PER_SIDE = 4
_STRIP_ROWS = 64
_BUCKET_KEYS = ("scope", "prefix")
_BUCKET_TILE_KEYS = (*_BUCKET_KEYS, "low", "high")

# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


@dataclass(frozen=True)
class ProjectionSearch:
    """Search parameters for finding pairs with a cosine similarity of at least ``threshold``.

    A pass compares each vector with the next ``window`` vectors and with all that share its hash prefix. Unless
    ``passes`` is set, enough passes run to find a pair exactly at the threshold with probability ``recall``,
    regardless of density; more similar pairs have higher recall. Dense data then gets a longer prefix and more passes
    as long as that lowers the total cost, where one pass over one vector counts as ``pass_cost`` comparisons. More
    ``hash_bits`` reduce false-positive vector fetches. A task holds at most a small multiple of ``block_rows`` rows.
    """

    threshold: float = 0.93
    window: int = 64
    recall: float = 0.999
    passes: int | None = None
    block_rows: int = 1024
    seed: int = 42
    hash_bits: int = 128
    pass_cost: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.window <= self.block_rows
        ):
            raise ValueError(
                "The threshold and recall must lie between 0 and 1, and the window must fit a block."
            )
        if self.hash_bits not in range(64, 1025, 64):
            raise ValueError("The hash bits must be a multiple of 64, up to 1,024.")

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length that splits this many uniformly distributed vectors into window-sized buckets."""
        return math.ceil(math.log2(max(vectors / self.window, 1)))

    def passes_for(self, vectors: int) -> int:
        """Return the number of passes needed for the given number of comparable vectors.

        A pair becomes a candidate if it shares the prefix that yields window-sized buckets and the Hamming distance
        between its signatures is at most ``max_differing_bits``.
        """
        prefix_length = math.log2(max(vectors / self.window, 1))
        collision_prob = (1 - self._flip_chance) ** prefix_length * (
            1 - self._oversight
        )
        return self.passes or math.ceil(
            math.log(1 - self.recall) / math.log(1 - collision_prob)
        )

    def work(self, bits: int, pairs_per_entry: float) -> float:
        """Estimate the comparisons per vector for each ``bits``-bit prefix collision of a pair at the threshold."""
        return (self.pass_cost + pairs_per_entry) / (1 - self._flip_chance) ** bits

    @cached_property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance at which a pair's cosine similarity is computed."""
        bits = self.hash_bits
        flip_prob = self._flip_chance
        binomial_pmf = (
            math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
            for k in range(bits)
        )
        return sum(cdf < 1 - self._oversight for cdf in accumulate(binomial_pmf))

    @property
    def _flip_chance(self) -> float:
        """The probability that a hash bit differs for a pair exactly at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def _oversight(self) -> float:
        """The allowed per-pass false-negative rate of the Hamming distance filter for a pair at the threshold."""
        return (1 - self.recall) / 10


def group_near_vectors(
    rows: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    *,
    count_links: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if the row has that id.
    Only vectors with the same dimension and label are compared, in double precision; the threshold is inclusive.
    ``n_links`` is the exact, uncapped number of other rows in the component that are within the threshold. This is
    cheap for tight clusters of any size. For a large, loose component the cost is its number of outer members times
    its size; ``count_links=False`` omits the column.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite element, have no links.
    Duplicate rows link to each other. A null id is never chosen as a component id and is never kept. Empty input
    gives an empty result, and other columns are ignored.
    """
    label = quoted_col(label_column) if label_column else F.lit(0)
    rows = rows.select(
        quoted_col(id_column).alias("id"),
        label.alias("label"),
        quoted_col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: is_true(F.abs(x) < math.inf))
    is_valid = is_true(
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    # Identify exact duplicates by a 128-bit hash, so results can be joined back without shuffling the vectors.
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    valid_rows = rows.filter(is_valid).withColumn("digest", digest)
    distinct = checkpoint_and_release(
        valid_rows.groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        .withColumns({"node": F.monotonically_increasing_id(), "digest": digest})
    )
    components = _find_components(distinct, search)
    members = checkpoint_and_release(
        distinct.join(broadcast_if_small(components), "node")
    )
    component_ids = members.groupBy("component").agg(F.min("first").alias("name"))
    linked_nodes = join_skewed_totals(components, component_ids, "component")
    if count_links:
        linked_nodes = linked_nodes.join(_count_neighbours(members, search), "node")
    n_links = F.coalesce("neighbours", "copies") - 1 if count_links else F.lit(0)
    assignments = distinct.join(linked_nodes, "node", "left").select(
        "digest",
        n_links.alias("n_links"),
        F.coalesce("name", "first").alias("component_id"),
    )
    assigned_rows = valid_rows.join(assignments, "digest").select(
        "id", "n_links", "component_id"
    )
    result = assigned_rows.union(
        rows.filter(~is_valid).select("id", F.lit(0), "id")
    ).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        is_true(F.expr("id = component_id")).alias("kept"),
    )
    return result if count_links else result.drop("n_links")


def _find_components(distinct: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return the ``component`` of each linked ``node``. Passes run in rounds to bound the signatures stored on disk.

    Each round skips pairs that are already connected. The first round is short: one pass leaves a large cluster
    fragmented, and two more merge it. Buckets that exceed the window are deferred until the pairs inside large clusters
    can be skipped. Their sizes then determine how many passes to add to those needed for uniformly distributed vectors.
    """
    vectors = distinct.select(
        "node", "vector", F.xxhash64("label", F.size("vector")).alias("scope")
    )
    bits = search.prefix_bits(
        vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    base_passes = search.passes_for(search.window * 2**bits)
    components = vectors.select("node", F.col("node").alias("component")).filter(
        F.lit(False)
    )
    for round_bounds in pairwise(
        [0, *range(_INITIAL_PASSES, base_passes, _PASSES_PER_ROUND), base_passes]
    ):
        entries = _build_hash_entries(vectors, components, search, range(*round_bounds))
        components = merge_components(
            components, _verify(_select_candidates(entries, search), vectors, search)
        )
    if not bits:
        return components

    first_round = _build_hash_entries(
        vectors, components, search, range(min(base_passes, _PASSES_PER_ROUND))
    )
    bits = bits if search.passes else _choose_prefix_length(first_round, bits, search)
    total_passes = search.passes_for(search.window * 2**bits)
    round_starts = [
        *range(0, base_passes, _PASSES_PER_ROUND),
        *range(base_passes, total_passes, _PASSES_PER_ROUND),
    ]
    for start, stop in pairwise([*round_starts, total_passes]):
        entries = (
            _build_hash_entries(vectors, components, search, range(start, stop))
            if start
            else first_round
        )
        links = _verify_bucket_tiles(
            _tile_large_buckets(entries, bits, search), vectors, search
        )
        if start >= base_passes:
            links = links.union(
                _verify(_select_candidates(entries, search), vectors, search)
            )
        components = merge_components(components, links)
    return components


def _choose_prefix_length(
    entries: DataFrame, min_bits: int, search: ProjectionSearch
) -> int:
    """Return the prefix length, at least ``min_bits``, that best trades smaller buckets against extra passes.

    An extra bit may happen to split no bucket, so every length that could still be the cheapest is measured.
    """
    pairs_per_entry = _bucket_pairs_per_entry(entries, min_bits, search)
    cost_by_bits = {min_bits: search.work(min_bits, pairs_per_entry)}
    for bits in range(min_bits + _PREFIX_STEP, 8 * _PREFIX_BYTES + 1, _PREFIX_STEP):
        # At best an extra bit roughly halves the pairs, so uniformly distributed vectors need no second count.
        pairs_per_entry /= 2**_PREFIX_STEP
        if search.work(bits, pairs_per_entry) < min(cost_by_bits.values()):
            pairs_per_entry = _bucket_pairs_per_entry(entries, bits, search)
            cost_by_bits[bits] = search.work(bits, pairs_per_entry)
    return min(cost_by_bits, key=cost_by_bits.get)


def _bucket_pairs_per_entry(
    entries: DataFrame, bits: int, search: ProjectionSearch
) -> float:
    """Return the pairs per entry in buckets exceeding the window, excluding those in a bucket's largest component."""
    size = F.col("size").cast("double")
    main_size = F.col("most").cast("double")
    pairs = F.when(
        size > search.window + 1, (size * size - main_size * main_size) / 2
    ).otherwise(0)
    return (
        _summarize_buckets(_with_prefix(entries, bits))
        .agg(F.sum(pairs) / F.sum(size))
        .first()[0]
    )


def _with_prefix(entries: DataFrame, bits: int) -> DataFrame:
    leading_bits = F.conv(F.hex(F.substring("key", 1, _PREFIX_BYTES)), 16, 10).cast(
        "long"
    )
    return entries.withColumn(
        "prefix", F.shiftright(leading_bits, 8 * _PREFIX_BYTES - bits)
    )


def _summarize_buckets(entries: DataFrame) -> DataFrame:
    """Return each bucket's ``size``, its largest component (``main``) and that component's entry count (``most``)."""
    return (
        entries.groupBy(*_BUCKET_KEYS, "component")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("most"),
            F.max_by("component", "count").alias("main"),
        )
    )


def _build_hash_entries(
    vectors: DataFrame, components: DataFrame, search: ProjectionSearch, passes: range
) -> DataFrame:
    """Return a row per ``node`` and pass with its signature (``key``), current ``component`` and per-pass ``scope``."""

    def hash_vectors(batch: pa.Array) -> pa.Array:
        return _hash_vectors(batch, search, passes)

    keys = F.arrow_udf(hash_vectors, "binary")("vector")
    hashed = vectors.select(
        "node", "scope", F.hash("vector").alias("tie"), keys.alias("keys")
    )
    key_width = search.hash_bits // 8
    pass_index = F.col("place")
    return (
        checkpoint_and_release(hashed.join(components, "node", "left"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(passes) - 1))))
        .select(
            F.xxhash64("scope", pass_index).alias("scope"),
            F.substring("keys", pass_index * key_width + 1, key_width).alias("key"),
            "tie",
            "node",
            F.coalesce("component", "node").alias("component"),
        )
    )


def _hash_vectors(
    vectors: pa.Array, search: ProjectionSearch, passes: range
) -> pa.Array:
    """Return each vector's concatenated signatures for the given passes."""
    keys = np.zeros((len(vectors), len(passes), search.hash_bits // 8), np.uint8)
    for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
        for pass_index, pass_number in enumerate(passes):
            rng = np.random.default_rng([search.seed, pass_number])
            hyperplanes = rng.standard_normal((unit_vectors.shape[1], search.hash_bits))
            keys[rows, pass_index] = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
    return pa.array([vector_keys.tobytes() for vector_keys in keys], pa.binary())


def _select_candidates(entries: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Sort the entries and return those whose vectors must be fetched, with their global ``rank``."""
    sort_keys = ("scope", "key", "tie", "node")
    positions = {
        "range": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK),
    }
    ordered = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(positions)
        .drop("tie")
    )
    selected = checkpoint_and_release(
        ordered.mapInArrow(
            partial(_scan_range_partition, search=search), ordered.schema
        )
    )
    # The unpartitioned window sees one row per range partition, whose last entry is always kept and gives its size.
    sizes = selected.groupBy("range").agg((F.max("rank") + 1).alias("size"))
    offsets = sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("start"),
    )
    ranked = selected.join(broadcast_if_small(offsets), "range").withColumn(
        "rank", F.col("start") + F.col("rank")
    )
    return ranked.drop("range", "start")


def _scan_range_partition(
    batches: Iterator[pa.RecordBatch], search: ProjectionSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the entries in any candidate pair, plus one window at each end for pairs that span partitions."""
    buffered = []
    keep_mask = np.ones(search.window, bool)
    for batch in batches:
        entries = pa.Table.from_batches([*buffered, batch])
        keep_mask = np.pad(keep_mask, (0, max(len(entries) - len(keep_mask), 0)))
        for left, right in _candidates(entries, search):
            keep_mask[left] = keep_mask[right] = True
        num_ready = max(len(entries) - search.window, 0)
        yield from entries.slice(0, num_ready).filter(
            keep_mask[:num_ready]
        ).to_batches()
        buffered = entries.slice(num_ready).to_batches()
        keep_mask = keep_mask[num_ready:]
    yield from buffered


def _candidates(
    entries: pa.Table, search: ProjectionSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of unconnected pairs within a window that have similar signatures. Entries must be sorted."""
    scopes, ranks, components = (
        entries[name].to_numpy() for name in ("scope", "rank", "component")
    )
    keys = _keys_to_words(entries, search)
    for step in range(1, min(search.window + 1, len(entries))):
        distances = np.bitwise_count(keys[:, step:] ^ keys[:, :-step]).sum(
            axis=0, dtype=np.uint16
        )
        left = np.flatnonzero(
            (distances <= search.max_differing_bits)
            & (components[step:] != components[:-step])
        )
        left = left[
            (scopes[left] == scopes[left + step])
            & (ranks[left + step] - ranks[left] <= search.window)
        ]
        if len(left):
            yield left, left + step


def _verify(
    shortlist: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Group candidate vectors into blocks of consecutive ranks that overlap by one window, and return their links."""
    rank = F.col("rank")
    block_ids = F.sequence(
        F.floor(rank / search.block_rows),
        F.floor((rank + search.window) / search.block_rows),
    )
    return (
        vectors.select("node", "vector")
        .join(broadcast_if_small(shortlist), "node")
        .withColumn("block", F.explode(block_ids))
        .groupBy("block")
        .applyInArrow(
            lambda block: _compare_windows(block, search), "left long, right long"
        )
    )


def _compare_windows(block: pa.Table, search: ProjectionSearch) -> pa.Table:
    """Verify candidates by cosine similarity and emit one component link per connected vector instead of per pair."""
    block = block.sort_by("rank")
    components = block["component"].to_numpy()
    roots = np.arange(len(block))
    for rows, unit_vectors in _unit_vectors_by_dimension(block["vector"]):
        links = [np.zeros((2, 0), np.int64)]
        for left, right in _candidates(block.drop_columns("vector").take(rows), search):
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= search.threshold
            )
            links.append(np.stack([left[is_match], right[is_match]]))
        roots[rows] = rows[min_reachable_nodes(*np.hstack(links), len(rows))]
    return _build_component_links(components, roots)


def _tile_large_buckets(
    entries: DataFrame, bits: int, search: ProjectionSearch
) -> DataFrame:
    """Split each ``bits``-bit prefix bucket that exceeds the window into shards, and pair the shards into tiles.

    A tile contains the entries whose shard (``side``) equals its ``low`` or ``high``. If a bucket's largest component
    fills a shard, it gets dedicated shards at the end, which are not paired with each other.
    """
    entries = _with_prefix(entries, bits)
    shard_rows = _BLOCKS_PER_SIDE * search.block_rows
    size = F.col("size")
    main_size = F.col("most")
    dedicated_rows = F.when(main_size >= shard_rows, main_size).otherwise(0)
    large_buckets = (
        _summarize_buckets(entries)
        .filter((size > search.window + 1) & (size > main_size))
        .withColumns(
            {
                "mixed": F.ceil((size - dedicated_rows) / shard_rows),
                "own": F.ceil(dedicated_rows / shard_rows),
            }
        )
        .drop("size", "most")
    )
    n_mixed = F.col("mixed")
    n_dedicated = F.col("own")
    salt = F.xxhash64("node")
    is_dedicated = (n_dedicated > 0) & (F.col("component") == F.col("main"))
    return (
        entries.join(broadcast_if_small(large_buckets), list(_BUCKET_KEYS))
        .withColumn(
            "side",
            F.when(is_dedicated, n_mixed + F.pmod(salt, n_dedicated)).otherwise(
                F.pmod(salt, n_mixed)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated) - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("side", "other"), "high": F.greatest("side", "other")}
        )
        .select(*_BUCKET_TILE_KEYS, "side", "key", "node", "component")
    )


def _verify_bucket_tiles(
    tiles: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Compare the signatures in each tile, fetch the candidates' vectors, and return their links."""
    candidates = tiles.groupBy(*_BUCKET_TILE_KEYS).applyInArrow(
        lambda tile: _scan_bucket_tile(tile, search), tiles.drop("key").schema
    )
    return (
        vectors.select("node", "vector")
        .join(broadcast_if_small(checkpoint_and_release(candidates)), "node")
        .groupBy(*_BUCKET_TILE_KEYS)
        .applyInArrow(
            lambda tile: _compare_bucket_tile(tile, search.threshold),
            "left long, right long",
        )
    )


def _scan_bucket_tile(tile: pa.Table, search: ProjectionSearch) -> pa.Table:
    """Return the tile's entries that belong to an unconnected pair with similar signatures."""
    keys = _keys_to_words(tile, search)
    keep_mask = np.zeros(len(tile), bool)
    for left, right, is_unconnected in _iter_pair_strips(tile):
        distances = sum(
            np.bitwise_count(word[left, None] ^ word[right]).astype(np.uint16)
            for word in keys
        )
        is_candidate = (distances <= search.max_differing_bits) & is_unconnected
        keep_mask[left[is_candidate.any(axis=1)]] = keep_mask[
            right[is_candidate.any(axis=0)]
        ] = True
    return tile.drop_columns("key").filter(keep_mask)


def _compare_bucket_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute cosine similarities between a tile's shards and return the resulting component links."""
    ((_, unit_vectors),) = _unit_vectors_by_dimension(tile["vector"])
    roots = np.arange(len(tile))
    for left, right, is_unconnected in _iter_pair_strips(tile):
        rows, columns = np.nonzero(
            (unit_vectors[left] @ unit_vectors[right].T >= threshold) & is_unconnected
        )
        roots = min_reachable_nodes(
            roots[left[rows]], roots[right[columns]], len(tile)
        )[roots]
    return _build_component_links(tile["component"].to_numpy(), roots)


def _iter_pair_strips(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's pairs in small strips, as left row indices, right row indices and a mask of unconnected pairs."""
    shards = tile["side"].to_numpy()
    components = tile["component"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(shards == low)
    right_rows = np.flatnonzero(shards == high)
    for start in range(0, len(left_rows), _STRIP_ROWS):
        left = left_rows[start : start + _STRIP_ROWS]
        right = right_rows[start:] if low == high else right_rows
        yield left, right, components[left, None] != components[right]


def _keys_to_words(entries: pa.Table, search: ProjectionSearch) -> np.ndarray:
    """Return the signatures as an array of 64-bit words with shape (words, entries)."""
    return (
        np.frombuffer(b"".join(entries["key"].to_numpy()), np.uint64)
        .reshape(-1, search.hash_bits // 64)
        .T.copy()
    )


def _build_component_links(components: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Link each row's component to that of its root, the lowest row index it can reach."""
    needs_link = components[roots] != components
    return pa.table(
        {"left": components[roots][needs_link], "right": components[needs_link]}
    )


def _count_neighbours(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Count each ``node``'s ``neighbours``: the rows of its component within the threshold, including its own.

    Inner vectors, those within half the threshold angle of the component's centroid, are all linked to each other and
    only need counting. Outer vectors are compared with the whole component, tile by tile.
    """
    centroids = (
        members.select("component", F.posexplode("vector"))
        .groupBy("component", "pos")
        .agg(F.sum(F.col("col").cast("double")).alias("total"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
    )
    cosine = F.try_divide(
        _dot("vector", "centre"),
        F.sqrt(_dot("vector", "vector")) * F.sqrt(_dot("centre", "centre")),
    )
    is_inner = is_true(
        cosine.between(
            math.cos(math.acos(search.threshold) / 2) + _ROUNDING_TOLERANCE,
            1 + _ROUNDING_TOLERANCE,
        )
    )
    with_centroids = join_skewed_totals(members, centroids, "component")
    inner = F.col("inner")
    flagged = checkpoint_and_release(
        with_centroids.select(
            "component", "node", "vector", "copies", is_inner.alias("inner")
        )
    )
    component_stats = flagged.groupBy("component").agg(
        F.sum(F.when(inner, F.col("copies"))).alias("inner_rows"),
        F.ceil(F.count_if(~inner) / search.block_rows).alias("across"),
        F.ceil(F.count("*") / search.block_rows).alias("down"),
    )
    flagged = join_skewed_totals(flagged, component_stats, "component")
    to_compare = flagged.filter("across > 0")

    def assign_tiles(rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        shard = F.pmod(F.xxhash64("node"), F.col(hash_axis))
        replicas = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        return rows.select(
            "component",
            "node",
            "vector",
            "copies",
            "inner",
            shard.alias(hash_axis),
            replicas.alias(replica_axis),
        )

    tile_keys = ("component", "across", "down")
    tile_counts = (
        assign_tiles(to_compare.filter(~inner), "across", "down")
        .withColumn("asks", F.lit(True))
        .unionByName(
            assign_tiles(to_compare, "down", "across").withColumn("asks", F.lit(False))
        )
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda rows: _count_tile_neighbours(rows, search.threshold),
            "node long, found long",
        )
    )
    inner_counts = flagged.filter(inner).select("node", "inner_rows")
    return (
        tile_counts.union(inner_counts)
        .groupBy("node")
        .agg(F.sum("found").alias("neighbours"))
    )


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, is_inner, is_query = (
        tile[name].to_numpy() for name in ("node", "copies", "inner", "asks")
    )
    ((_, unit_vectors),) = _unit_vectors_by_dimension(tile["vector"])
    is_match = (unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold) | (
        nodes[is_query, None] == nodes[~is_query]
    )
    counts = np.zeros(len(tile), np.int64)
    counts[is_query], counts[~is_query] = (
        is_match @ copies[~is_query],
        copies[is_query] @ is_match * is_inner[~is_query],
    )
    return pa.table({"node": nodes[counts > 0], "found": counts[counts > 0]})


def _unit_vectors_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            pc.list_flatten(vectors.take(rows))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
