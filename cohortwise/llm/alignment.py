"""Token alignment between two tokenizers, A and B, for distillation or vocabulary transfer.

Both encode the text with a leading space. An A token and a B token that end at the same byte offset form a link, and
the links split both sequences into groups that decode to the same bytes. Tasks process whole Arrow batches: the id
lists are flattened, token lengths are cumulatively summed per text, and a hash join on (text, end) finds the links.

Only each task's partial counts of id pairs are shuffled, never texts or tokens. When two tokens end at the same offset,
one is a suffix of the other, so the number of pairs is bounded by the vocabularies regardless of corpus size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.columns import unique_column_name, text_or_empty
from cohortwise.llm.encoders import Encoder, WordCache, load_encoder, to_list_array
from cohortwise.llm.vocabularies import read_vocabulary

ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
)

# A token has one suffix per byte, and at most two ids decode to each suffix, so this covers 4 MB of tokens.
MAX_PAIRS = 2**23

# Approximate chunk sizes for encoding, joining and counting within a task. A text is never split across chunks.
_ENCODE_CHUNK_BYTES = 2**21
_JOIN_CHUNK_TOKENS = 2**15
_COUNT_CHUNK_LINKS = 2**20


def align_tokens(
    documents: DataFrame, a_file: str, b_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Add token alignment columns. Each file is a byte-level ``.json`` vocabulary or a SentencePiece ``.model``.

    The ``n_a`` and ``n_b`` tokens form ``n_groups`` ``groups``, whose ids are serialised as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each link's id pair in order, packed as ``a_id << 32 | b_id``.

    A text has no tokens if it is null or empty, or if it doesn't round-trip through both tokenizers. Special token
    strings are treated as plain text, invalid UTF-8 is replaced with U+FFFD, and texts are never truncated.
    Each input row yields one output row, so duplicates are preserved and empty input gives empty output. Existing
    columns with the same names are overwritten. Encoding is costly, so persist the result before counting and scoring.
    """
    vocabularies = [
        read_vocabulary(documents.sparkSession, path) for path in (a_file, b_file)
    ]
    for vocabulary in vocabularies:
        load_encoder(vocabulary)

    def align_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = None
        for batch in batches:
            cache = cache or WordCache(
                [load_encoder(vocabulary) for vocabulary in vocabularies]
            )
            for text_chunk in _chunk_by_size(
                pc.binary_length(batch), _ENCODE_CHUNK_BYTES
            ):
                a_ids, b_ids = cache.encode(batch[text_chunk])
                join_chunks = _chunk_by_size(
                    pc.list_value_length(a_ids), _JOIN_CHUNK_TOKENS
                )
                yield pa.concat_arrays(
                    [
                        _align_batch(a_ids[chunk], b_ids[chunk], *cache.encoders)
                        for chunk in join_chunks
                    ]
                )

    return _with_struct_fields(
        documents,
        F.arrow_udf(align_partition, ALIGNMENT_SCHEMA)(
            F.make_valid_utf8(text_or_empty(text_column))
        ),
    )


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse serialised groups into an array of structs with ``a_ids`` and ``b_ids`` fields."""

    def parse_ids(group: Column, position: int, name: str) -> Column:
        return (
            F.split(F.substring_index(group, "|", position), ",")
            .cast("array<int>")
            .alias(name)
        )

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_ids(group, 1, "a_ids"), parse_ids(group, -1, "b_ids")
        ),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per (``a_id``, ``b_id``) pair in the ``links`` column, with its ``count`` across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.table(
            {"link": pa.array([], pa.int64()), "count": pa.array([], pa.int64())}
        )
        for batch in batches:
            links = pa.table({"link": pc.list_flatten(batch["links"])})
            batch_counts = links.group_by("link", use_threads=False).aggregate(
                [([], "count_all")]
            )
            combined = pa.concat_tables(
                [totals, batch_counts.rename_columns({"count_all": "count"})]
            )
            totals = combined.group_by("link", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = totals.rename_columns({"count_sum": "count"})
        yield from totals.to_batches()

    partial_df = aligned_df.select("links").mapInArrow(
        count_partition, "link bigint, count bigint"
    )
    counts_df = partial_df.groupBy("link").agg(F.sum("count").alias("count"))
    return counts_df.selectExpr(
        "int(link >> 32) AS a_id", "int(link & 4294967295) AS b_id", "count"
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Add link frequency scores to aligned rows, using the output of ``count_links`` for this corpus or another.

    Of a row's ``n_links``, ``n_best`` have the highest count of any pair with their B id, including ties.
    ``count_sum`` is the sum of the links' counts. A pair missing from ``counts_df`` adds nothing and is never best.
    The counts are broadcast, and more than ``max_pairs`` of them raise a ``ValueError``.
    """
    pairs = (
        counts_df.selectExpr("bigint(a_id) << 32 | b_id AS link", "b_id", "count")
        .limit(max_pairs + 1)
        .toArrow()
    )
    if len(pairs) > max_pairs:
        raise ValueError(
            f"Expected at most {max_pairs:,} linked pairs. Check the counts or raise max_pairs."
        )
    lookup = pairs.join(pairs.group_by("b_id").aggregate([("count", "max")]), "b_id")
    lookup = lookup.select(["link", "count"]).append_column(
        "best", pc.equal(lookup["count"], lookup["count_max"])
    )
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        lookup.combine_chunks()
    )

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_by_size(
                pc.list_value_length(batch), _COUNT_CHUNK_LINKS
            ):
                yield _score_batch(batch[chunk], broadcast_lookup.value)

    return _with_struct_fields(
        aligned_df,
        F.arrow_udf(score_partition, "n_links bigint, n_best bigint, count_sum bigint")(
            "links"
        ),
    )


def _align_batch(
    a_ids: pa.ListArray, b_ids: pa.ListArray, a_encoder: Encoder, b_encoder: Encoder
) -> pa.StructArray:
    """Return one ``ALIGNMENT_SCHEMA`` struct per text."""
    joined = _ends(a_ids, a_encoder, "a").join(
        _ends(b_ids, b_encoder, "b"), "key", join_type="inner", use_threads=False
    )
    # Links never cross, so sorting each side's token indices independently keeps them paired.
    a_ends, b_ends = (np.sort(joined[side].to_numpy()) for side in "ab")
    a_flat = pc.list_flatten(a_ids)
    b_flat = pc.list_flatten(b_ids)
    links = a_flat.to_numpy()[a_ends].astype(np.int64) << 32 | b_flat.to_numpy()[b_ends]
    groups = pc.binary_join_element_wise(
        _written(a_flat, a_ends, a_encoder), _written(b_flat, b_ends, b_encoder), "|"
    )
    n_groups = np.bincount(
        pc.list_parent_indices(a_ids).to_numpy()[a_ends], minlength=len(a_ids)
    )
    n_a, n_b = (pc.list_value_length(ids).cast(pa.int64()) for ids in (a_ids, b_ids))
    serialised = pc.binary_join(to_list_array(groups, n_groups), ";")
    return _make_struct_array(
        n_a=n_a,
        n_b=n_b,
        n_groups=n_groups,
        groups=serialised,
        links=to_list_array(links, n_groups),
    )


def _ends(ids: pa.ListArray, encoder: Encoder, side: str) -> pa.Table:
    """Return each token's flattened index and a join ``key`` that packs its text index and end byte offset."""
    text_indices = pc.list_parent_indices(ids)
    end_offsets = pc.cumulative_sum(encoder.token_lengths.take(pc.list_flatten(ids)))
    text_offsets = pa.concat_arrays([pa.array([0]), end_offsets]).take(
        pc.subtract(ids.offsets, ids.offsets[0])
    )
    join_key = pc.bit_wise_or(
        pc.shift_left(text_indices, 32),
        pc.subtract(end_offsets, text_offsets.take(text_indices)),
    )
    return pa.table({"key": join_key, side: np.arange(len(join_key), dtype=np.int32)})


def _written(ids: pa.Array, group_ends: np.ndarray, encoder: Encoder) -> pa.Array:
    """Serialise one side of each group as comma-separated ids, given the index of each group's last token."""
    return pc.binary_join(
        to_list_array(
            encoder.token_numerals.take(ids), np.diff(group_ends, prepend=-1)
        ),
        ",",
    )


def _score_batch(links: pa.ListArray, lookup: pa.Table) -> pa.StructArray:
    exploded = pa.table(
        {"text": pc.list_parent_indices(links), "link": pc.list_flatten(links)}
    )
    joined = exploded.join(lookup, "link", join_type="inner", use_threads=False)
    sums = joined.group_by("text", use_threads=False).aggregate(
        [("best", "sum"), ("count", "sum")]
    )
    totals = np.zeros((2, len(links)), np.int64)
    totals[:, sums["text"].to_numpy()] = [
        sums[name].cast(pa.int64()).to_numpy() for name in ("best_sum", "count_sum")
    ]
    return _make_struct_array(
        n_links=pc.list_value_length(links).cast(pa.int64()),
        n_best=totals[0],
        count_sum=totals[1],
    )


def _chunk_by_size(sizes: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose start offsets fall in the same ``chunk_size`` interval."""
    starts = np.flatnonzero(
        np.diff(
            (np.cumsum(sizes.to_numpy()) - sizes.to_numpy()) // chunk_size, prepend=-1
        )
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def _make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    temp_column = unique_column_name(df)
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
