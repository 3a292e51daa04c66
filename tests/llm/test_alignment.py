"""Test cross-tokenizer alignment against full-text library tokenization and a Python reference, using synthetic text."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm.alignment import (
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from cohortwise.llm.encoders import WordCache, load_encoder
from cohortwise.llm.queries import (
    ALIGNED_VOCABULARIES,
    ENCODING_VOCABULARY,
    compute_token_alignments,
)
from cohortwise.llm.vocabularies import vocabulary_path
from cohortwise.sources.records import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    random_text,
    ranked_bytes,
    with_conflicting_columns,
)
from tests.support import (
    executed_plans,
    save,
    get_shuffled_columns,
    table,
    collect_tuples,
)

WHITESPACE = (*"   \n\t\r\x85\xa0\u2003\u3000\x1c\0", "  ")
FRAGMENTS = (*WHITESPACE, *"aZé9.'я日\U0001f4d8", "the", "'s", "<s>", "<|endoftext|>")


def files():
    return [vocabulary_path(name) for name in ALIGNED_VOCABULARIES]


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(model_file=files()[1])


@cache
def forgetful_memory():
    return WordCache(
        [load_encoder(Path(path).read_bytes()) for path in files()],
        remembered_bytes=2000,
    )


def whole_ids(text):
    tokenizer_a, tokenizer_b = libraries()
    return tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text)


def piece_bytes(token):
    piece = libraries()[1].id_to_piece(token)
    return (
        bytes([int(piece[1:-1], 16)])
        if piece.startswith("<0x")
        else piece.replace("\u2581", " ").encode()
    )


def reference_groups(text):
    """Return the A and B token IDs of each alignment group. The rank file has the same tokens as vocabulary A."""
    a_ids, b_ids = whole_ids(text or "")
    token_bytes = [ranked_bytes(ENCODING_VOCABULARY)[token] for token in a_ids], list(
        map(piece_bytes, b_ids)
    )
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    )
    shared_spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in shared_spans
    ]


def reference_report(rows):
    groups_by_doc = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in groups_by_doc for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    report = []
    for doc_id, groups in groups_by_doc:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        link_scores = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        report.append(
            (
                doc_id,
                *sizes,
                *link_scores,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return Counter(report)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=14).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_word_cache_matches_full_text_tokenization(texts):
    a_ids, b_ids = forgetful_memory().encode(pa.array(texts)[1:])
    assert list(zip(a_ids.to_pylist(), b_ids.to_pylist())) == list(
        map(whole_ids, texts[1:])
    )


def test_query_handles_edge_case_and_very_long_rows(spark, tmp_path):
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            "a block \u2581 that B reads as a space",
            " ",
            "end ",
            random_text(1, 400_000),
            "twice",
        ]
    )
    save(
        with_conflicting_columns(documents(spark, rows)), tmp_path / "documents.parquet"
    )
    result = compute_token_alignments(spark, str(tmp_path))
    assert (
        result.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    report = collect_tuples(result)
    assert Counter(report) == reference_report(rows)
    assert [row[1:] for row in report if row[0] in (0, 1, len(EDGE_CASE_TEXTS))] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * 3


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    rows = collect_tuples(read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert Counter(
        collect_tuples(compute_token_alignments(spark, small_dir))
    ) == reference_report(rows)


def test_alignment_preserves_rows_and_shuffles_only_counts(spark):
    rows = make_document_rows(
        [None, "Unbelievable tokenization, 12345 日本語!", random_text(2, 50)]
    )
    input_df = with_conflicting_columns(documents(spark, rows)).withColumnsRenamed(
        {"text": "the.body", "source": "links"}
    )
    with executed_plans(spark) as plans:
        aligned_df = align_tokens(input_df, *files(), text_column="the.body")
        scored_rows = (
            score_links(aligned_df, count_links(aligned_df))
            .withColumn("groups", parse_groups())
            .collect()
        )
    assert get_shuffled_columns(plans) <= {"link", "sum", "b_id", "count"}
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert list(map(tuple, row["groups"])) == reference_groups(
            row["the.body"]
        ) and row["count"] == {"other": 1}
        assert row["links"] == [
            a_ids[-1] << 32 | b_ids[-1] for a_ids, b_ids in row["groups"]
        ]


def test_scores_links_using_external_counts_with_tie_and_missing_pair(spark):
    [([the_a], [the_b]), ([of_a], [of_b]), _] = reference_groups("the of and")
    pairs = [(the_a, the_b, 7), (0, the_b, 7), (of_a, of_b, 2), (0, of_b, 3)]
    counts_df = table(
        spark,
        "a_id int, b_id int, count int",
        *(dict(zip(("a_id", "b_id", "count"), p)) for p in pairs),
    )
    aligned_df = align_tokens(documents(spark, [(1, "the of and the")]), *files())
    assert collect_tuples(
        score_links(aligned_df, counts_df), "n_links", "n_best", "count_sum"
    ) == [(4, 2, 16)]
    with pytest.raises(ValueError, match="max_pairs"):
        score_links(aligned_df, counts_df, max_pairs=3)


def test_link_counts_are_symmetric_when_vocabularies_are_swapped(spark):
    documents_df = documents(spark, [(1, random_text(3, 200))])
    original_df, swapped_df = (
        count_links(align_tokens(documents_df, *paths))
        for paths in (files(), files()[::-1])
    )
    assert (
        collect_tuples(swapped_df, "b_id", "a_id", "count")
        == collect_tuples(original_df)
        != []
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    save(documents(spark, []), tmp_path / "documents.parquet")
    assert compute_token_alignments(spark, str(tmp_path)).isEmpty()


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            documents(spark, []), vocabulary_path("word_bpe_49k.json"), files()[1]
        )
