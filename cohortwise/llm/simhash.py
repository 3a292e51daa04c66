"""Near-duplicate document detection with SimHash (Charikar, 2002).

All functions in this module handle edge cases the same way:

- Null text and text with no words get fingerprint zero and are matched like any other document.
- Text shorter than the shingle size forms a single shingle. Long text is never truncated.
- A bit set in exactly half of the shingle hashes resolves to 0.
- IDs may be duplicated or null. Nulls sort last, so a cluster's ID is null only if all of its IDs are null.
- Empty input produces empty output, and other columns don't affect matching.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortwise.llm.columns import (
    quoted_col,
    map_texts,
    row_key,
    unique_column_name,
    text_or_empty,
)
from cohortwise.llm.components import connected_components
from cohortwise.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_links
from cohortwise.llm.storage import join_skewed_totals, checkpoint_and_release

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` (a long) and ``component_id``, the smallest ID in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    """
    fingerprints = _compute_fingerprints(
        documents, quoted_col(id_column), text_or_empty(text_column), shingle_words
    )
    members = _assign_components(fingerprints, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("first")["key"]["id"].alias("component_id")
    )
    labels = join_skewed_totals(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(labels, "fingerprint").select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per cluster: the one with the smallest ID, with all its columns."""
    doc_id = quoted_col(id_column)
    text = text_or_empty(text_column)
    join_key = unique_column_name(documents)
    members = _assign_components(
        _compute_fingerprints(documents, doc_id, text, shingle_words), max_distance
    )
    representative_keys = (
        members.groupBy("component")
        .agg(F.min("first")["key"].alias(join_key))
        .select(join_key)
    )
    distinct_rows = documents.withColumn(
        join_key, row_key(doc_id, text)
    ).dropDuplicates([join_key])
    return distinct_rows.join(representative_keys, join_key, "left_semi").drop(join_key)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bitwise majority of all shingles' XXH64 hashes, after lowercasing A-Z."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _compute_fingerprints(
    documents: DataFrame, doc_id: Column, text: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_col = map_texts(
        text, lambda: partial(fingerprint, shingle_words=shingle_words), "long"
    )
    return checkpoint_and_release(
        documents.select(
            row_key(doc_id, text).alias("key"), fingerprint_col.alias("fingerprint")
        )
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its connected ``component``.

    Fingerprints are deduplicated up front, so each is searched only once.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    first_row = F.min(
        F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    ).alias("first")
    distinct_df = checkpoint_and_release(
        fingerprints.groupBy("fingerprint").agg(first_row)
    )
    components = connected_components(
        find_near_duplicate_links(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members = distinct_df.join(components, "fingerprint", "left")
    return checkpoint_and_release(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
